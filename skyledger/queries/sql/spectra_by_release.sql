-- uses: release_runs
SELECT release_label, run_no, age, objid, file, root, catalogue_version,
    list_filter([COLUMNS(['ra', 'dec', 'zgrade', 'effexptm'])], lambda v: isfinite(v))[1] AS "\0",
    CASE
        WHEN lower(trim(valid, ' ')) IN ('t', 'true', 'y', 'yes', '1') THEN true
        WHEN lower(trim(valid, ' ')) IN ('f', 'false', 'n', 'no', '0') THEN false
    END AS valid,
    if(regexp_full_match(grade, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
        try_cast(trunc(try_cast(grade AS DOUBLE)) AS INT), NULL) AS grade
FROM (
    SELECT *, 'current' AS release_label FROM spectra
    UNION ALL BY NAME
    SELECT *, nullif(catalogue_version, 'current') AS release_label FROM spectra_archive
) JOIN release_runs USING (release_label)
