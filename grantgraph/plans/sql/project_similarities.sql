-- uses: current_projects, application_entities
-- Both orders of every pair.
WITH links AS (
    SELECT application_id, entity_id, core_project_num, count(*) OVER (PARTITION BY application_id) AS n
    FROM application_entities JOIN current_projects USING (application_id)
    QUALIFY n >= 5
)
SELECT a.application_id AS application_a, b.application_id AS application_b, count(*)::INT AS n_shared,
       a.n + b.n - count(*) AS n_either
FROM links a
JOIN links b ON a.entity_id = b.entity_id AND a.core_project_num <> b.core_project_num
GROUP BY 1, 2, a.n, b.n
HAVING 5 * n_shared >= 2 * n_either
