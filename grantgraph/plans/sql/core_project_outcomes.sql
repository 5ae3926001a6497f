-- uses: current_projects, outcome_links
SELECT core_project_num, n_applications, first_fy, last_fy, total_cost,
       count(DISTINCT dst) FILTER (source = 'publinks') AS n_publications,
       count(DISTINCT dst) FILTER (source = 'patents') AS n_patents,
       count(DISTINCT dst) FILTER (source = 'trials') AS n_trials,
       total_cost / nullif(n_publications, 0) AS cost_per_publication
FROM (SELECT core_project_num, count(*) AS n_applications, min(fy) AS first_fy, max(fy) AS last_fy,
             sum(total_cost)::BIGINT AS total_cost
      FROM current_projects WHERE core_project_num IS NOT NULL GROUP BY core_project_num)
LEFT JOIN outcome_links USING (core_project_num)
GROUP BY 1, 2, 3, 4, 5
