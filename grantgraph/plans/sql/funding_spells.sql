-- uses: project_attributes
WITH periods AS (
    SELECT * FROM project_attributes WHERE core_project_num IS NOT NULL AND budget_start <= budget_end
), starts AS (
    SELECT DISTINCT core_project_num, budget_start AS spell_start
    FROM periods p
    WHERE NOT EXISTS (SELECT 1 FROM periods q
                      WHERE q.core_project_num = p.core_project_num
                        AND p.budget_start - 1 BETWEEN q.budget_start AND q.budget_end)
)
SELECT p.core_project_num, spell_start, max(budget_end) AS spell_end, count(*) AS n_applications,
       coalesce(sum(total_cost), 0)::BIGINT AS total_cost,
       (spell_start - lag(max(budget_end)) OVER (PARTITION BY p.core_project_num ORDER BY spell_start) - 1)::INT
           AS gap_days
FROM periods p
ASOF JOIN starts s ON s.core_project_num = p.core_project_num AND spell_start <= budget_start
GROUP BY p.core_project_num, spell_start
