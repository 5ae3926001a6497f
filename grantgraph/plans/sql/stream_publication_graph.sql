-- uses: current_projects
SELECT 'pubmed:' || pmid AS id, count(DISTINCT link_no) AS n_links, count(application_id) AS n_edges,
       count(DISTINCT application_id) AS n_projects, min(l.file_year) AS first_year
FROM (SELECT *, row_number() OVER () AS link_no FROM publinks WHERE pmid IS NOT NULL) l
LEFT JOIN current_projects ON core_project_num = project_number AND project_title IS NOT NULL
GROUP BY pmid
