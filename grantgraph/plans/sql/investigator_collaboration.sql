-- uses: application_investigators
WITH pairs AS (
    SELECT a.pi_id AS pi_a, b.pi_id AS pi_b, count(*) AS n_applications, min(a.fy) AS first_fy
    FROM application_investigators a
    JOIN application_investigators b ON a.application_id = b.application_id AND a.pi_id <> b.pi_id
    GROUP BY 1, 2
), circles AS (
    SELECT pi_a AS pi_id, list(pi_b) AS collaborators FROM pairs GROUP BY pi_a
)
SELECT pairs.*, len(list_intersect(a.collaborators, b.collaborators)) AS n_common
FROM pairs
JOIN circles a ON a.pi_id = pi_a
JOIN circles b ON b.pi_id = pi_b
WHERE pi_a < pi_b
