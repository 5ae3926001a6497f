SELECT appl_id, (position // 500 + 1)::INT AS page, position, nullif(project_num, '') AS project_num,
       nullif(project_title, '') AS project_title, nullif(abstract_text, '') AS abstract_text, award_amount,
       budget_start, is_active, organization.name AS org_name, len(agency_ic_fundings)::INT AS n_fundings
FROM (SELECT *, row_number() OVER (ORDER BY appl_id) - 1 AS position FROM project_records)
WHERE position < 15000
