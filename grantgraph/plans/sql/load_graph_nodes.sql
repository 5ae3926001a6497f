-- uses: project_nodes, entity_nodes, outcome_links
SELECT id, label, nullif(name, '') AS name, fiscal_year, total_cost
FROM (SELECT 1 AS file_no, id, label, name, name AS entity_name FROM entity_nodes
      UNION ALL BY NAME SELECT 2 AS file_no, id, label, title AS name, fiscal_year, total_cost FROM project_nodes
      UNION ALL BY NAME SELECT 3 AS file_no, dst AS id, label, name, row_no FROM outcome_links)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no, entity_name, row_no) = 1
