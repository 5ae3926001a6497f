-- uses: current_projects
SELECT application_id, (row_number() OVER (PARTITION BY application_id ORDER BY a.row_no))::INT AS record_no,
       project_title, abstract_text,
       coalesce(length(abstract_text) >= 10 AND regexp_matches(abstract_text, '[^\pZ\t-\r\x1c-\x1f\x85]'), false)
           AS annotatable
FROM current_projects
LEFT JOIN (SELECT * FROM abstracts WHERE abstract_text IS NOT NULL) a USING (application_id)
WHERE project_title IS NOT NULL
