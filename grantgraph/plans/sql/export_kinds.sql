SELECT *
FROM (VALUES ('project', 'RePORTER_PRJ_C_FY', 'zip'),
             ('abstract', 'RePORTER_PRJABS_C_FY', 'zip'),
             ('publink', 'RePORTER_PUBLINK_C_', 'zip'),
             ('patent', 'Patents_', 'csv'),
             ('clinical_trial', 'ClinicalStudies_', 'csv')) AS kinds(kind, file_prefix, extension)
