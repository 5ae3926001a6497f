-- uses: current_projects
SELECT (3 - grouping(administering_ic) - grouping(fy) - grouping(activity))::INT AS level, administering_ic, fy,
       activity, count(*) AS n_applications, count(DISTINCT core_project_num) AS n_core_projects,
       sum(total_cost)::BIGINT AS total_cost, avg(total_cost) AS mean_cost
FROM current_projects
GROUP BY ROLLUP (administering_ic, fy, activity)
HAVING count(*) > 0
