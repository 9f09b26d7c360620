-- uses: matches_by_release
SELECT * EXCLUDE (release_label, run_no, age) FROM matches_by_release WHERE age = 0
