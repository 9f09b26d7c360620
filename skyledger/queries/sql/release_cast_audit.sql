-- uses: release_sizes, release_values
SELECT file_name, column_name,
    list_position(names, column_name) IS NOT NULL AS in_header,
    n_rows,
    n_rows - count(cell) AS n_missing,
    count(cell) - count(converted) AS n_bad,
    count(converted) AS n_converted
FROM (
    SELECT *, unnest(['objid', 'ra', 'dec', 'valid', 'grade', 'zgrade', 'effexptm']) AS column_name
    FROM release_sizes
) LEFT JOIN release_values USING (file_name, column_name)
GROUP BY file_name, column_name, names, n_rows
