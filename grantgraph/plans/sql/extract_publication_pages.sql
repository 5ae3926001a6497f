-- uses: publication_records
SELECT core_project_num, pmid, appl_id, (position // 500 + 1)::INT AS page, position
FROM (SELECT *, row_number() OVER (ORDER BY appl_id, pmid) - 1 AS position FROM publication_records)
WHERE position < 10000
