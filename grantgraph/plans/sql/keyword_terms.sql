-- uses: ranked_entries
SELECT appl_id AS application_id, place, raw_curie, curie, entry_name
FROM (SELECT appl_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
      FROM (SELECT appl_id, string_split(pref_terms, ';') AS pieces FROM project_records))
JOIN ranked_entries ON surface_key = lower(array_to_string(regexp_extract_all(piece, '[\pL\pN]+'), ' '))
WHERE match_rank = 1
