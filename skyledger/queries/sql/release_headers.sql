-- uses: available_releases, release_cells
SELECT available_releases.*, cells AS names
FROM available_releases JOIN release_cells USING (file_name)
WHERE line_id IS NULL
