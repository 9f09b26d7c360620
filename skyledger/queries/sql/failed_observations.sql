-- uses: validate_observations
SELECT id_new, srcid, projectid, band, qc_all_pass,
    list_filter(names, lambda name, place: flags[place] IS FALSE) AS failed_checks,
    list_filter(names, lambda name, place: flags[place] IS NULL) AS unknown_checks
FROM (
    SELECT *, [qc_valid_coords, qc_positive_noise, qc_sn_consistent, qc_separation] AS flags,
        ['qc_valid_coords', 'qc_positive_noise', 'qc_sn_consistent', 'qc_separation'] AS names
    FROM validate_observations
)
WHERE qc_all_pass IS NOT TRUE
