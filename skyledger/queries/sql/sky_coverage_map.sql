-- uses: source_positions, gold_first_run
SELECT ((floor(16 * s.ra_parent) % 5760 + 5760) % 5760)::INT AS ra_cell,
    floor(16 * s.dec_parent)::INT AS dec_cell,
    count(DISTINCT id_new) AS n_sources,
    count(DISTINCT id_new) FILTER (zsp_best_avail > 0) AS n_original,
    count(DISTINCT id_new) FILTER (zsp_best_avail_updated > 0) AS n_updated,
    count(DISTINCT id_new) FILTER (has_filled_gap) AS n_filled
FROM source_positions s JOIN gold_first_run USING (id_new)
GROUP BY ALL
