SELECT 'publinks' AS source, project_number AS core_project_num, 'pubmed:' || pmid AS dst,
       'has_publication' AS type, 'Publication' AS label, NULL::VARCHAR AS name, 0 AS row_no
FROM publinks
UNION ALL
SELECT 'patents', project_id, 'google.patent:US' || patent_id,
       'has_patent', 'Patent', regexp_replace(patent_title, '[\r\n]', ' ', 'g'), row_no
FROM patents
WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM patents)
UNION ALL
SELECT 'trials', core_project_number, 'clinicaltrials:' || nct_id, 'has_clinical_trial', 'ClinicalTrial', study, row_no
FROM trials
WHERE snapshot_epoch = (SELECT max(snapshot_epoch) FROM trials)
