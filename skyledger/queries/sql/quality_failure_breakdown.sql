-- uses: validate_observations
SELECT check_name, place <= 4 AS is_blocking, tally.*
FROM unnest(['qc_valid_coords', 'qc_positive_noise', 'qc_sn_consistent', 'qc_separation',
        'qc_zphot', 'qc_zspec']) WITH ORDINALITY checks (check_name, place),
    LATERAL (
        SELECT count(*) FILTER (NOT flag) AS n_failed,
            count(*) FILTER (flag IS NULL) AS n_unknown,
            count(*) FILTER (flag) AS n_passed
        FROM (
            SELECT [qc_valid_coords, qc_positive_noise, qc_sn_consistent, qc_separation,
                qc_zphot, qc_zspec][place] AS flag
            FROM validate_observations
        )
    ) tally
