-- uses: release_headers, release_cells
SELECT *, (SELECT count(line_id) FROM release_cells c WHERE c.file_name = h.file_name) AS n_rows
FROM release_headers h
