-- uses: waiting_requests
WITH requests AS (
    SELECT *, criteria ->> '$.appl_ids[*]' AS ids, criteria ->> '$.project_nums[*]' AS numbers,
           criteria ->> '$.fiscal_years[*]' AS years, criteria ->> '$.activity_codes[*]' AS codes,
           criteria ->> '$.pi_profile_ids[*]' AS people
    FROM waiting_requests
    WHERE endpoint = 'projects/search'
      AND list_has_all(['appl_ids', 'project_nums', 'fiscal_years', 'activity_codes', 'pi_profile_ids'],
                       json_keys(criteria))
)
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY appl_id) - 1 AS position, appl_id,
       count(*) OVER (PARTITION BY call_id) AS total
FROM requests
JOIN (SELECT *, [p.profile_id::VARCHAR FOR p IN principal_investigators] AS team FROM project_records)
  ON (len(ids) = 0 OR list_contains(ids, appl_id::VARCHAR))
 AND (len(numbers) = 0 OR list_contains(numbers, project_num))
 AND (len(years) = 0 OR list_contains(years, fiscal_year::VARCHAR))
 AND (len(codes) = 0 OR list_contains(codes, activity_code))
 AND (len(people) = 0 OR list_has_any(people, team))
QUALIFY position - skipped BETWEEN 0 AND kept - 1
