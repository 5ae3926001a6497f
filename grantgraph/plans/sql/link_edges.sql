-- uses: current_projects, outcome_links
SELECT 'nihreporter.project:' || application_id AS src, dst, type
FROM current_projects
JOIN outcome_links USING (core_project_num)
