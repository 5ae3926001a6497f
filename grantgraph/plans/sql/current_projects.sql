SELECT *
FROM projects
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY file_year DESC, row_no DESC) = 1
