-- uses: current_projects
SELECT core_project_num, list(application_id ORDER BY application_id) AS application_ids,
       count(*) AS n_applications, max(application_id) AS latest_application_id
FROM current_projects
WHERE core_project_num IS NOT NULL
GROUP BY core_project_num
