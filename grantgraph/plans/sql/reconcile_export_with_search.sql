-- uses: current_projects
SELECT *
FROM (SELECT coalesce(p.application_id, r.appl_id) AS application_id,
             CASE WHEN r.appl_id IS NULL THEN 'export_only'
                  WHEN p.application_id IS NULL THEN 'search_only' ELSE 'differs' END AS status,
             if(status = 'differs', p.total_cost IS DISTINCT FROM r.award_amount, NULL) AS cost_differs,
             if(status = 'differs', p.core_project_num IS DISTINCT FROM r.core_project_num, NULL) AS core_differs,
             if(status = 'differs',
                lower(trim(p.project_title, ' ')) IS DISTINCT FROM lower(trim(r.project_title, ' ')),
                NULL) AS title_differs,
             p.total_cost AS export_cost, r.award_amount AS search_amount
      FROM current_projects p
      FULL JOIN project_records r ON p.application_id = r.appl_id)
WHERE status <> 'differs' OR cost_differs OR core_differs OR title_differs
