-- uses: project_texts
-- The first run, into an empty folder.
SELECT 'added' AS action, count(*) AS n_records FROM project_texts HAVING count(*) > 0
