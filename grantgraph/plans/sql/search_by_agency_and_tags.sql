SELECT search, appl_id, admin_code
FROM (SELECT appl_id, agency_ic_admin.code AS admin_code, [f.code FOR f IN agency_ic_fundings] AS funders,
             admin_code IN ('KA', 'VR') AS admin,
             list_has_any(funders, ['KA', 'VR']) AS funding,
             admin OR funding AS either_role,
             list_has_any(spending_categories_desc, ['Aging', 'Infection']) AS categories,
             list_has_any(covid_response, ['Regular', 'Supplement B']) AS covid
      FROM project_records)
UNPIVOT (is_match FOR search IN (admin, funding, either_role, categories, covid))
WHERE is_match
