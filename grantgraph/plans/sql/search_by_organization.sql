SELECT search, appl_id, org_name
FROM (SELECT appl_id, organization.name AS org_name,
             lower(organization.city) IN ('port velmar', 'dunsorrel') AND lower(organization.state) IN ('ca', 'ny')
                 AND lower(organization.country) = 'united states' AS place,
             lower(organization.city) = 'são brelino' AS abroad,
             lower(organization.department) IN ('medicine', 'genetics')
                 AND lower(organization_type) = 'higher education' AND lower(cong_dist) IN ('ca-01', 'ca-06') AS unit,
             contains(lower(org_name), 'velmarrow') OR contains(lower(org_name), 'children''s') AS name,
             lower(org_name) = 'university of velmarrow' AS exact_name
      FROM project_records)
UNPIVOT (is_match FOR search IN (place, abroad, unit, name, exact_name))
WHERE is_match
