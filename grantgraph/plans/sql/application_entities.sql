-- uses: term_edges
SELECT DISTINCT application_id, dst AS entity_id FROM term_edges WHERE dst IS NOT NULL
