-- uses: application_investigators
SELECT *
FROM (SELECT pi_id, count(*) AS n_applications, count(DISTINCT core_project_num) AS n_core_projects,
             min(fy) AS first_fy, max(fy) AS last_fy, sum(coalesce(total_cost, 0) / team_size) AS shared_cost
      FROM (SELECT *, count(*) OVER (PARTITION BY application_id) AS team_size FROM application_investigators)
      GROUP BY pi_id)
JOIN (SELECT pi_id, count(DISTINCT pmid) AS n_publications
      FROM (SELECT DISTINCT pi_id, core_project_num FROM application_investigators)
      LEFT JOIN publinks ON project_number = core_project_num
      GROUP BY pi_id) USING (pi_id)
