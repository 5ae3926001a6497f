-- uses: load_graph_edges
SELECT e.dst AS entity_id, count(DISTINCT e.src) AS n_projects, count(DISTINCT o.src) AS n_projects_with_outcome,
       count(DISTINCT o.dst) FILTER (o.type = 'has_patent') AS n_patents,
       count(DISTINCT o.dst) FILTER (o.type = 'has_clinical_trial') AS n_trials
FROM load_graph_edges e
LEFT JOIN load_graph_edges o ON o.src = e.src AND o.type IN ('has_patent', 'has_clinical_trial')
WHERE e.type = 'has_grounded_term'
GROUP BY e.dst
