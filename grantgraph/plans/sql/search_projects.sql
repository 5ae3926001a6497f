SELECT row_number() OVER (ORDER BY award_amount NULLS LAST, appl_id) - 1 AS position,
       appl_id, project_num, fiscal_year, award_amount, project_title
FROM project_records
WHERE fiscal_year BETWEEN 2015 AND 2025 AND activity_code IN ('R01', 'R21', 'U01') AND subproject_id IS NULL
QUALIFY position BETWEEN 5 AND 504
