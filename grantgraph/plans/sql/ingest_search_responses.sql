-- uses: answered_calls
SELECT call_id, (place - 1)::INT AS position, endpoint,
       try_cast(regexp_extract(result ->> 'appl_id', '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS appl_id,
       result ->> 'core_project_num' AS core_project_num,
       try_cast(regexp_extract(result ->> 'pmid', '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS pmid,
       result ->> 'project_title' AS project_title,
       try_cast(regexp_extract(result ->> 'award_amount', '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS award_amount,
       try_cast(regexp_extract(result ->> 'budget_start', '^\d{4}-\d{2}-\d{2}$') AS DATE) AS budget_start,
       result ->> '$.organization.name' AS org_name,
       CASE WHEN json_type(result, '$.agency_ic_fundings') = 'ARRAY'
            THEN json_array_length(result, '$.agency_ic_fundings')::INT END AS n_fundings
FROM (SELECT call_id, endpoint, unnest(results) AS result, generate_subscripts(results, 1) AS place FROM answered_calls)
