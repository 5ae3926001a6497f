-- uses: current_projects
SELECT DISTINCT application_id, core_project_num, fy, total_cost, try_cast(piece AS BIGINT) AS pi_id
FROM (SELECT *, trim(replace(unnest(string_split(pi_ids, ';')), '(contact)', ''), ' ') AS piece FROM current_projects)
WHERE regexp_full_match(piece, '[0-9]{1,18}')
