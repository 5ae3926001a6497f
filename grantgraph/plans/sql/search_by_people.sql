SELECT search, appl_id, project_num
FROM (SELECT appl_id, project_num,
             lower(array_to_string([p.full_name FOR p IN principal_investigators], '|')) AS investigators,
             lower(array_to_string([p.full_name FOR p IN program_officers], '|')) AS officers,
             contains(investigators, 'müldrath') OR contains(investigators, 'o''kelvane') AS investigator,
             contains(officers, 'brusketh') AS officer,
             contains(investigators, 'tarvolen') AND contains(officers, 'tarvolen') AS "both"
      FROM project_records)
UNPIVOT (is_match FOR search IN (investigator, officer, "both"))
WHERE is_match
