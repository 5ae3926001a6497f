-- uses: export_kinds
SELECT file_path, kind, name.digits::BIGINT AS version,
       extension = 'zip' OR name.digits::BIGINT = max(name.digits::BIGINT) OVER (PARTITION BY kind) AS is_current,
       count(*) OVER (PARTITION BY kind) AS kind_files
FROM (SELECT file_path,
             regexp_extract(file_path, '(?:^|/)([^/0-9]+)([0-9]{1,18})\.([a-z]+)$', ['head', 'digits', 'tail']) AS name
      FROM export_files)
JOIN export_kinds ON name.head = file_prefix AND name.tail = extension
