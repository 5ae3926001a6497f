SELECT call_id, endpoint, coalesce(nullif(request -> 'criteria', 'null'), '{}') AS criteria,
       try_cast(coalesce(request ->> 'offset', '0') AS BIGINT) AS skipped,
       try_cast(coalesce(request ->> 'limit', '10') AS BIGINT) AS kept
FROM (SELECT *, try_cast(payload AS JSON) AS request FROM search_calls WHERE http_status IS NULL)
WHERE json_type(request) = 'OBJECT' AND json_type(criteria) = 'OBJECT' AND skipped >= 0 AND kept BETWEEN 1 AND 500
  AND list_has_all(['ARRAY', 'NULL'], json_type(criteria, '$.*'))
