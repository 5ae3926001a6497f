-- uses: current_projects
SELECT pmid, project_number, publication_year,
       first(application_id ORDER BY fy DESC, application_id) FILTER (fy <= publication_year) AS application_id,
       max(fy) FILTER (fy <= publication_year) AS fy, publication_year - min(fy) AS lag_years
FROM (SELECT pmid, project_number, min(file_year) AS publication_year FROM publinks WHERE pmid IS NOT NULL GROUP BY ALL)
JOIN current_projects ON core_project_num = project_number
GROUP BY pmid, project_number, publication_year
