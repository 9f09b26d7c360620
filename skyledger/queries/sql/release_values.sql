-- uses: release_headers, release_cells
-- One row per line and named column: the cell, and what it converts to as text.
WITH cells AS (
    SELECT file_name, line_id, column_name, cells[list_position(names, column_name)] AS cell,
        if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(cell AS DOUBLE)), cell, NULL) AS number
    FROM release_headers JOIN release_cells USING (file_name),
        unnest(list_distinct(names)) named (column_name)
    WHERE line_id IS NOT NULL
)
SELECT * EXCLUDE (number),
    CASE
        WHEN column_name IN ('ra', 'dec', 'zgrade', 'effexptm') THEN number
        WHEN column_name = 'grade' THEN try_cast(trunc(number::DOUBLE) AS INT)::VARCHAR
        WHEN column_name = 'objid' THEN if(try_cast(number AS DECIMAL(38, 19)) % 1 = 0,
            try_cast(try_cast(number AS DECIMAL(38, 19)) AS BIGINT)::VARCHAR, NULL)
        WHEN column_name != 'valid' THEN cell
        WHEN lower(trim(cell, ' ')) IN ('t', 'true', 'y', 'yes', '1') THEN 'true'
        WHEN lower(trim(cell, ' ')) IN ('f', 'false', 'n', 'no', '0') THEN 'false'
    END AS converted
FROM cells
