SELECT 'codes' AS search, appl_id, project_num FROM project_records
WHERE fiscal_year IN (2022, 2023, 2024) AND funding_mechanism IN ('Research Grants', 'Training')
  AND award_type IN ('1', '5')
UNION ALL
SELECT 'opportunity', appl_id, project_num FROM project_records WHERE opportunity_number IN ('OPP-85-001', 'OPP-20-001')
UNION ALL
SELECT 'number_split', appl_id, project_num FROM project_records
WHERE project_num_split.activity_code = 'R01' AND project_num_split.ic_code = 'KA'
  AND project_num_split.support_year = '01'
