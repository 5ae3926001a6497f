-- uses: project_texts
SELECT * FROM project_texts
