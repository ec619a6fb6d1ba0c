WITH files AS (
  SELECT file_name, regexp_split_to_array(regexp_replace(file_text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
  FROM request_files WHERE file_text <> '')
SELECT row_number() OVER (ORDER BY file_name, line_no) AS request_id, file_name,
       try_cast(regexp_extract(string_split(line, ' ')[1], '^-?[0-9]+$') AS BIGINT) AS source,
       try_cast(regexp_extract(string_split(line, ' ')[2], '^-?[0-9]+$') AS BIGINT) AS target
FROM (SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
