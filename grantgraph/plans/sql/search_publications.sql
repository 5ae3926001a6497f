-- uses: publication_records
SELECT row_number() OVER (ORDER BY appl_id, pmid) - 1 AS position, core_project_num, pmid, appl_id
FROM publication_records
WHERE core_project_num = 'P30KA00000007'
QUALIFY position BETWEEN 59 AND 558
