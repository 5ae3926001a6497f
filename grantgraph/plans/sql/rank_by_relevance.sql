SELECT appl_id, (n_categories + n_agencies)::INT AS score,
       row_number() OVER (ORDER BY n_categories + n_agencies DESC, appl_id) - 1 AS position
FROM (SELECT appl_id,
             len(list_intersect(spending_categories_desc, ['Aging', 'Tumor Biology', 'Infection', 'Genome Science']))
                 AS n_categories,
             len(list_intersect(list_append([f.code FOR f IN agency_ic_fundings], agency_ic_admin.code), ['KA', 'LU']))
                 AS n_agencies
      FROM project_records)
WHERE n_categories > 0 AND n_agencies > 0
