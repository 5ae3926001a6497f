-- uses: current_projects
SELECT application_id,
       CASE WHEN row_no IS NULL THEN 'no_project' WHEN project_title IS NULL THEN 'untitled'
            WHEN n IS NULL THEN 'no_abstract' ELSE 'ready' END AS status,
       project_title, coalesce(n, 0) AS n_abstracts, newest_abstract_row
FROM current_projects
FULL JOIN (SELECT application_id, count(*) AS n, last(row_no ORDER BY file_year, row_no) AS newest_abstract_row
           FROM abstracts WHERE abstract_text IS NOT NULL GROUP BY ALL) USING (application_id)
