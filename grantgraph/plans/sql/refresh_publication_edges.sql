-- uses: current_projects
WITH old_projects AS (
    SELECT * FROM projects WHERE file_year < 2025
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY file_year DESC, row_no DESC) = 1
), edges AS (
    SELECT application_id, project_title, pmid, false AS is_new
    FROM old_projects JOIN publinks l ON project_number = core_project_num AND l.file_year < 2025
    UNION ALL
    SELECT application_id, project_title, pmid, true FROM current_projects JOIN publinks ON project_number = core_project_num
)
SELECT application_id, pmid, count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_after
FROM edges
WHERE project_title IS NOT NULL AND pmid IS NOT NULL
GROUP BY application_id, pmid
HAVING n_before <> n_after
