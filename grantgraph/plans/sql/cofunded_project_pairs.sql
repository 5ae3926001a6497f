-- uses: publication_records
WITH links AS (SELECT *, count(*) OVER (PARTITION BY core_project_num) AS n FROM publication_records)
SELECT a.core_project_num AS core_a, b.core_project_num AS core_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM links a
JOIN links b ON a.pmid = b.pmid AND a.core_project_num < b.core_project_num
GROUP BY 1, 2, a.n, b.n
HAVING count(*) >= 2
