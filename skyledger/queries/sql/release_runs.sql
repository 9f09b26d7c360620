-- The archived releases in order, then the current one; age counts back from that.
SELECT release_label,
    row_number() OVER (ORDER BY number NULLS LAST)::INT AS run_no,
    count(*) OVER () - run_no AS age
FROM (
    SELECT DISTINCT catalogue_version AS release_label,
        try_cast(string_split(catalogue_version[2:], '.') AS INT[]) AS number
    FROM spectra_archive
    WHERE regexp_full_match(catalogue_version, 'v(0|[1-9]\d{0,8})\.(0|[1-9]\d{0,8})')
    UNION ALL
    SELECT 'current', NULL
)
