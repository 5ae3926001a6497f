-- uses: current_projects
SELECT application_id, activity, administering_ic, days[1] AS award_notice_date, days[2] AS budget_end,
       days[3] AS budget_start, core_project_num, direct_cost_amt, fy, org_city, org_country, org_dept, org_district,
       org_name, pi_ids, pi_names, days[4] AS project_end, days[5] AS project_start, project_title, total_cost
FROM (SELECT *, [CASE WHEN contains(d, '0000') THEN NULL
                      WHEN regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(d, '%m/%d/%Y')::DATE
                      WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try_cast(d AS DATE) END
                 FOR d IN [award_notice_date, budget_end, budget_start, project_end, project_start]] AS days
      FROM current_projects)
