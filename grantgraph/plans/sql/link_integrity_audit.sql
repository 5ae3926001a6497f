-- uses: current_projects, outcome_links
SELECT source,
       CASE WHEN dst IS NULL THEN 'missing_id'
            WHEN core_project_num IS NULL THEN 'missing_project'
            WHEN core_project_num IN (SELECT core_project_num FROM current_projects WHERE project_title IS NOT NULL)
                THEN 'linked'
            WHEN core_project_num IN (SELECT core_project_num FROM current_projects) THEN 'untitled_only'
            WHEN upper(trim(core_project_num, ' ')) IN (SELECT core_project_num FROM current_projects) THEN 'near_match'
            ELSE 'unknown_project' END AS status,
       count(*) AS n_rows, count(DISTINCT core_project_num) AS n_numbers
FROM outcome_links
GROUP BY 1, 2
