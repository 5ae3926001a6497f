-- uses: application_entities
-- Both orders of every pair.
WITH links AS (SELECT *, count(*) OVER (PARTITION BY entity_id) AS n FROM application_entities)
SELECT a.entity_id AS entity_a, b.entity_id AS entity_b, count(*) AS n_projects, a.n AS n_a, b.n AS n_b,
       (SELECT count(DISTINCT application_id) FROM links) AS n_total
FROM links a
JOIN links b ON a.application_id = b.application_id AND a.entity_id <> b.entity_id
GROUP BY 1, 2, a.n, b.n
