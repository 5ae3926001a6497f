SELECT search, appl_id, project_num
FROM (SELECT appl_id, project_num,
             project_start_date BETWEEN '2010-01-01' AND '2020-07-01' AND project_end_date <= '2024-06-30' AS period,
             award_notice_date >= '2020-01-01' AND date_added <= '2024-12-31' AS notice,
             award_amount BETWEEN 250000 AND 500000 AS amount,
             NOT is_active AND subproject_id IS NULL AND len(principal_investigators) > 1 AS past_teams,
             subproject_id IS NOT NULL AS subprojects,
             is_new AS newly_added
      FROM project_records)
UNPIVOT (is_match FOR search IN (period, notice, amount, past_teams, subprojects, newly_added))
WHERE is_match
