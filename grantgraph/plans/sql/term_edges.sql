-- uses: best_matches
SELECT application_id, record_no, raw_curie, entry_name AS name, 'nihreporter.project:' || application_id AS src,
       curie AS dst, 'has_grounded_term' AS type
FROM best_matches
QUALIFY row_number() OVER (PARTITION BY application_id, record_no, raw_curie
                           ORDER BY field = 'abstract' DESC, start_pos DESC) = 1
