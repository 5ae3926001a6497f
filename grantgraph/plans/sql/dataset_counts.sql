WITH every_row AS (
    SELECT 'projects' AS dataset, file_year::BIGINT AS version, application_id::VARCHAR AS id FROM projects
    UNION ALL SELECT 'abstracts', file_year, application_id::VARCHAR FROM abstracts
    UNION ALL SELECT 'publinks', file_year, pmid::VARCHAR FROM publinks
    UNION ALL SELECT 'patents', snapshot_epoch, patent_id FROM patents
    UNION ALL SELECT 'trials', snapshot_epoch, nct_id FROM trials
)
SELECT dataset, count(DISTINCT version) AS n_files, min(version) AS first_version, max(version) AS last_version,
       count(version) AS n_rows, count(DISTINCT id) AS n_ids, count(version) - count(id) AS n_null_ids
FROM (SELECT unnest(['projects', 'abstracts', 'publinks', 'patents', 'trials']) AS dataset)
LEFT JOIN every_row USING (dataset)
GROUP BY dataset
