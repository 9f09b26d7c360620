WITH parsed AS (
    SELECT * EXCLUDE (sn, flux_aper),
        if(COLUMNS(['sn', 'flux_aper']) SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *',
            try_cast(COLUMNS(['sn', 'flux_aper']) AS DOUBLE), NULL) AS "\0"
    FROM observations
)
SELECT id_new, srcid, band, projectid, file, observed_at, delivered_at, remarks,
    list_filter(
        [COLUMNS(* EXCLUDE (
            id_new, srcid, band, projectid, file, observed_at, delivered_at, remarks
        ))],
        lambda value: isfinite(value)
    )[1] AS "\0"
FROM parsed
