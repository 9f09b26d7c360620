-- uses: release_headers, release_values
WITH types AS (
    SELECT file_name, column_name,
        CASE count(cell)
            WHEN 0 THEN 'string'
            WHEN count(try_cast(cell AS BIGINT)) FILTER (cell SIMILAR TO '[+-]?\d+') THEN 'bigint'
            WHEN count(*) FILTER (cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN 'double'
            WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string'
        END AS data_type
    FROM (SELECT file_name, unnest(list_distinct(names)) AS column_name FROM release_headers)
        LEFT JOIN release_values USING (file_name, column_name)
    GROUP BY file_name, column_name
),
compared AS (
    SELECT source_name, version, file_name, lag(file_name) OVER feed AS previous_file,
        unnest(list_distinct(list_concat(names, lag(names) OVER feed))) AS column_name
    FROM release_headers
    WINDOW feed AS (PARTITION BY source_name ORDER BY major, minor)
)
SELECT source_name, version, c.column_name,
    n.data_type AS inferred_type,
    o.data_type AS previous_type,
    CASE
        WHEN previous_file IS NULL THEN 'first'
        WHEN previous_type IS NULL THEN 'added'
        WHEN inferred_type IS NULL THEN 'removed'
        ELSE if(inferred_type = previous_type, 'same', 'retyped')
    END AS drift
FROM compared c
    LEFT JOIN types n ON n.file_name = c.file_name AND n.column_name = c.column_name
    LEFT JOIN types o ON o.file_name = previous_file AND o.column_name = c.column_name
