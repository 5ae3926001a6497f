-- uses: current_projects
SELECT administering_ic, fy AS fiscal_year, count(DISTINCT application_id) AS n_projects,
       count(DISTINCT pmid) AS n_publications, count(*) AS n_edges
FROM current_projects
JOIN publinks ON project_number = core_project_num
WHERE project_title IS NOT NULL AND pmid IS NOT NULL
GROUP BY administering_ic, fy
