-- uses: normalize_curies
SELECT *, (row_number() OVER (PARTITION BY surface_key ORDER BY weight DESC, db, id, entry_name))::INT AS match_rank
FROM (SELECT DISTINCT lower(array_to_string(regexp_extract_all(surface, '[\pL\pN]+'), ' ')) AS surface_key,
             db, id, entry_name, weight, lower(db) || ':' || id AS raw_curie
      FROM lexicon)
JOIN normalize_curies USING (raw_curie)
WHERE surface_key <> ''
