-- uses: validate_observations
SELECT count(*) AS n_total,
    count(*) FILTER (qc_all_pass) AS n_pass,
    n_total - n_pass AS n_fail,
    100 * n_pass / nullif(n_total, 0) AS pass_pct,
    100 * n_fail / nullif(n_total, 0) AS fail_pct,
    n_total > 0 AND 10 * n_pass >= 9 * n_total AS gate_passed
FROM validate_observations
