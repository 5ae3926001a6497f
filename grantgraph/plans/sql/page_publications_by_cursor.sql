-- uses: publication_records
SELECT row_number() OVER (ORDER BY pmid DESC, appl_id) - 1 AS position, core_project_num, pmid, appl_id
FROM publication_records
QUALIFY position - count(*) OVER () // 2 BETWEEN 0 AND 1499
