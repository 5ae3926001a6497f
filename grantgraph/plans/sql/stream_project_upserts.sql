-- uses: current_projects
SELECT application_id, file_year, row_no, core_project_num, project_title, fy, total_cost, n_versions
FROM current_projects
JOIN (SELECT application_id, count(*) AS n_versions FROM projects GROUP BY ALL) USING (application_id)
