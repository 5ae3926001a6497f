-- uses: publication_records
SELECT *, count(*) FILTER (in_cohort) OVER paper AS n_cohort, count(*) FILTER (NOT in_cohort) OVER paper AS n_outside
FROM (SELECT *, EXISTS (SELECT 1 FROM project_records r
                        WHERE funding_mechanism = 'Research Grants' AND r.core_project_num = p.core_project_num)
                    AS in_cohort
      FROM publication_records p)
WINDOW paper AS (PARTITION BY pmid)
QUALIFY n_cohort > 0
