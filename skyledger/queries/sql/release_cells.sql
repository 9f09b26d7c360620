-- Every header, which has no line_id, and every line with content, split into cells.
SELECT file_name, line_id,
    list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
    ) AS cells
FROM (
    SELECT file_name, line_id, line_text FROM release_lines WHERE regexp_matches(line_text, '\S')
    UNION ALL
    SELECT file_name, NULL, coalesce(header_line, '') FROM release_files
)
