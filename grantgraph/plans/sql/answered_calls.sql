SELECT *, CASE WHEN http_status < 400 AND json_type(document, '$.results') = 'ARRAY'
               THEN json_extract(document, '$.results[*]') END AS results
FROM (SELECT *, try_cast(body AS JSON) AS document FROM search_calls WHERE http_status IS NOT NULL)
