-- uses: current_projects, application_entities
WITH counts AS (
    SELECT entity_id, count(DISTINCT application_id) FILTER (fy BETWEEN 2021 AND 2025) AS n_recent,
           count(DISTINCT application_id) FILTER (fy BETWEEN 2016 AND 2020) AS n_earlier
    FROM application_entities JOIN current_projects USING (application_id)
    GROUP BY ROLLUP (entity_id)
)
SELECT entity_id,
       (row_number() OVER (ORDER BY (n_recent + 1) / (n_earlier + 1) DESC, n_recent DESC, entity_id))::INT AS rank,
       n_recent, n_earlier,
       ((n_recent + 1) / (SELECT n_recent + 1 FROM counts WHERE entity_id IS NULL))
           / ((n_earlier + 1) / (SELECT n_earlier + 1 FROM counts WHERE entity_id IS NULL)) AS growth
FROM counts
WHERE entity_id IS NOT NULL AND n_recent >= 5
QUALIFY rank <= 100
