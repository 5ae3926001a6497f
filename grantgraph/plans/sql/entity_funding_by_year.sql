-- uses: current_projects, application_entities
SELECT entity_id, fy, count(*) AS n_projects, sum(total_cost)::BIGINT AS total_cost,
       sum(total_cost / n_entities) AS shared_cost
FROM (SELECT *, count(*) OVER (PARTITION BY application_id) AS n_entities FROM application_entities)
JOIN current_projects USING (application_id)
GROUP BY entity_id, fy
