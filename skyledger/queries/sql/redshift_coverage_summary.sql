-- uses: gold_next_run
-- Inside a list, a null id counts as a value.
SELECT count(DISTINCT [id_new]) AS n_sources,
    count(DISTINCT [id_new]) FILTER (zsp_best_avail > 0) AS n_original,
    count(DISTINCT [id_new]) FILTER (zsp_best_avail_updated > 0) AS n_updated,
    count(DISTINCT [id_new]) FILTER (is_newly_added_specz) AS n_newly_added
FROM gold_next_run
