-- uses: current_projects
SELECT 'nihreporter.project:' || application_id AS id, 'ResearchProject' AS label, activity, administering_ic,
       application_type, project_title AS title, fy AS fiscal_year, project_start, project_end, budget_start, budget_end,
       total_cost, org_name, org_state, core_project_num
FROM current_projects
WHERE project_title IS NOT NULL
