-- uses: project_nodes, entity_nodes, outcome_nodes, term_edges, link_edges
WITH every_row AS (
    SELECT label AS content, id FROM project_nodes
    UNION ALL SELECT label, id FROM entity_nodes
    UNION ALL SELECT label, id FROM outcome_nodes
    UNION ALL SELECT 'term edges', src || ' ' || type || ' ' || dst FROM term_edges
    UNION ALL SELECT 'link edges', src || ' ' || type || ' ' || dst FROM link_edges
)
SELECT file_name, count(content) AS n_rows, count(content) - count(id) AS n_null_ids, count(DISTINCT id) AS n_distinct
FROM (VALUES ('research_project_nodes', 'ResearchProject'), ('bio_entity_nodes', 'BioEntity'),
             ('patent_nodes', 'Patent'), ('clinical_trial_nodes', 'ClinicalTrial'),
             ('publication_nodes', 'Publication'), ('project_entity_edges', 'term edges'),
             ('patent_trial_publink_project_edges', 'link edges')) AS files(file_name, holds)
LEFT JOIN every_row ON content = holds
GROUP BY file_name
