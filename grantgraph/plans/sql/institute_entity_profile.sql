-- uses: current_projects, application_entities, load_graph_nodes
SELECT administering_ic, entity_id,
       (row_number() OVER (PARTITION BY administering_ic ORDER BY share DESC, n_projects DESC, entity_id))::INT AS rank,
       name, n_projects, share
FROM (SELECT administering_ic, entity_id, count(*) AS n_projects,
             count(*) / sum(count(*)) OVER (PARTITION BY entity_id) AS share
      FROM application_entities JOIN current_projects USING (application_id)
      WHERE administering_ic IS NOT NULL
      GROUP BY administering_ic, entity_id)
JOIN load_graph_nodes ON id = entity_id
WHERE n_projects >= 5
QUALIFY rank <= 10
