-- uses: catalog_export_files
SELECT kind, count(*) AS n_files, count(*) FILTER (is_current) AS n_current,
       min(version) AS first_version, max(version) AS last_version
FROM catalog_export_files
GROUP BY kind
