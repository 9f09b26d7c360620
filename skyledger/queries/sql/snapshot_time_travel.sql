-- uses: validate_observations
SELECT 0::BIGINT AS snapshot_id, id_new, srcid, qc_all_pass,
    count(*) OVER (PARTITION BY id_new) AS n_observations,
    false AS has_advisory_flags,
    NULL::BOOLEAN AS qc_zspec
FROM validate_observations
WHERE delivered_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
UNION ALL
SELECT 1, id_new, srcid, qc_all_pass, n_observations, true, qc_zspec FROM validate_observations
