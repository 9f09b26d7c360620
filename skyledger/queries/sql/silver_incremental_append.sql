-- uses: validate_observations
SELECT id_new, srcid, band, qc_all_pass, n_observations, has_multiple_observations, bands_observed,
    CASE
        WHEN is_delivery THEN 'inserted'
        WHEN bool_or(is_delivery) OVER (PARTITION BY id_new) THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM (
    SELECT *, (delivered_at < TIMESTAMPTZ '2024-07-01 00:00:00+00') IS NOT TRUE AS is_delivery
    FROM validate_observations
)
