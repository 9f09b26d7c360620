-- uses: quality_gate_report, gold_first_run
WITH runs AS (
    SELECT run_no, threshold_pct,
        n_total > 0 AND 100 * n_pass >= threshold_pct * n_total AS passed,
        count(*) FILTER (passed) OVER (ORDER BY run_no) AS n_passed
    FROM (VALUES (1, 90), (2, 99)) thresholds (run_no, threshold_pct), quality_gate_report
)
SELECT run_no, threshold_pct, passed AS gate_passed,
    run_no::BIGINT AS n_silver_snapshots,
    n_passed AS n_match_snapshots,
    n_passed AS n_gold_snapshots,
    if(n_passed > 0, (SELECT count(*) FROM gold_first_run), NULL) AS n_gold_rows
FROM runs
