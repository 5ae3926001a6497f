-- uses: waiting_requests, publication_records
WITH requests AS (
    SELECT *, criteria ->> '$.application_ids[*]' AS ids, criteria ->> '$.pmids[*]' AS pmids,
           criteria ->> '$.core_proj_nums[*]' AS numbers
    FROM waiting_requests
    WHERE endpoint = 'publications/search'
      AND list_has_all(['application_ids', 'pmids', 'core_proj_nums'], json_keys(criteria))
)
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY appl_id, pmid) - 1 AS position,
       core_project_num, pmid, appl_id, count(*) OVER (PARTITION BY call_id) AS total
FROM requests
JOIN publication_records
  ON (len(ids) = 0 OR list_contains(ids, appl_id::VARCHAR))
 AND (len(pmids) = 0 OR list_contains(pmids, pmid::VARCHAR))
 AND (len(numbers) = 0 OR list_contains(numbers, core_project_num))
QUALIFY position - skipped BETWEEN 0 AND kept - 1
