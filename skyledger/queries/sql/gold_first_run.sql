-- uses: gold_by_release
SELECT * EXCLUDE (release_label, run_no, age), has_filled_gap AS is_newly_added_specz
FROM gold_by_release
WHERE age = 0
