-- uses: typed_observations
SELECT column_name, unnest(summary)
FROM (
    UNPIVOT (
        SELECT {
            n_values: count(COLUMNS(*)),
            n_null: count() - count(COLUMNS(*)),
            mean_value: avg(COLUMNS(*)),
            stddev_value: stddev_samp(COLUMNS(*)),
            min_value: min(COLUMNS(*)),
            max_value: max(COLUMNS(*))
        } AS "\0"
        FROM (
            SELECT * EXCLUDE (
                id_new, srcid, band, projectid, file, observed_at, delivered_at, remarks
            )
            FROM typed_observations
        )
    ) ON COLUMNS(*) INTO NAME column_name VALUE summary
)
