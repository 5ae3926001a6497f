SELECT row_no, application_id,
       regexp_replace(replace(replace(replace(abstract_text, chr(10), '\n'), chr(13), '\r'), '''', '\'''),
                      '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS escaped_text,
       replace(abstract_text, chr(10), '\n') AS newline_escaped
FROM abstracts
