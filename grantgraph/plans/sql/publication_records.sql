-- uses: current_projects
SELECT core_project_num, pmid, max(application_id) AS appl_id
FROM current_projects
JOIN publinks ON project_number = core_project_num
WHERE pmid IS NOT NULL
GROUP BY core_project_num, pmid
