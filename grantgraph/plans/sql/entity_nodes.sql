-- uses: term_edges
SELECT raw_curie, dst AS id, 'BioEntity' AS label, name
FROM term_edges
QUALIFY row_number() OVER (PARTITION BY raw_curie ORDER BY application_id DESC, record_no DESC) = 1
