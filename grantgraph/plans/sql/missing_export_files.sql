-- uses: export_kinds, catalog_export_files
SELECT kind, version, file_prefix || version || '.' || extension AS file_name
FROM (SELECT *, unnest(if(extension = 'zip', range(1985, 2026), [1767225600])) AS version FROM export_kinds)
ANTI JOIN catalog_export_files USING (kind, version)
