-- uses: validate_observations, ranked_spectra, curate_spectra, crossmatch_spectra, gold_first_run
SELECT *, n_before = n_after AS counts_agree, 100 * n_after / nullif(n_before, 0) AS kept_pct
FROM (
    VALUES
        ('validation', (FROM observations SELECT count(*)),
            (FROM validate_observations SELECT count(*))),
        ('grade_filter', (FROM spectra SELECT count(*)), (FROM ranked_spectra SELECT count(*))),
        ('primary_choice', (FROM ranked_spectra SELECT count(*)),
            (FROM curate_spectra SELECT count(*))),
        ('unique_positions', (FROM observations SELECT count(*)),
            (FROM source_positions SELECT count(*))),
        ('match', (FROM crossmatch_spectra SELECT count(*)),
            (FROM crossmatch_spectra SELECT count(*) WHERE is_matched)),
        ('enrichment', (FROM observations SELECT count(*)), (FROM gold_first_run SELECT count(*)))
) stages (stage, n_before, n_after)
