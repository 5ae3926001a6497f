-- uses: current_projects, outcome_links
WITH awards AS (
    SELECT *, upper(trim(regexp_replace(org_name, ' +', ' ', 'g'), ' ')) AS organization
    FROM current_projects
    WHERE organization <> ''
), outcomes AS (
    SELECT organization, count(DISTINCT dst) FILTER (source = 'publinks') AS n_publications,
           count(DISTINCT dst) FILTER (source = 'patents') AS n_patents,
           count(DISTINCT dst) FILTER (source = 'trials') AS n_trials
    FROM awards LEFT JOIN outcome_links USING (core_project_num)
    GROUP BY organization
)
SELECT *, rank() OVER (ORDER BY total_cost DESC) AS cost_rank
FROM (SELECT organization, count(*) AS n_applications, count(DISTINCT core_project_num) AS n_core_projects,
             coalesce(sum(total_cost), 0)::BIGINT AS total_cost
      FROM awards GROUP BY organization)
JOIN outcomes USING (organization)
