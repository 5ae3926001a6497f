-- uses: current_projects, publication_records
SELECT pmid, count(*) AS n_core_projects, sum(share) AS attributed_cost
FROM (SELECT pmid, cost / count(*) OVER (PARTITION BY core_project_num) AS share
      FROM publication_records
      JOIN (SELECT core_project_num, coalesce(sum(total_cost), 0) AS cost FROM current_projects GROUP BY ALL)
          USING (core_project_num))
GROUP BY pmid
