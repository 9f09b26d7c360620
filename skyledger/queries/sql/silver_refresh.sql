-- uses: quality_gate_report, curate_spectra, crossmatch_spectra
SELECT (SELECT count(*) FROM observations) AS n_bronze,
    n_total AS n_silver,
    n_total = (SELECT count(*) FROM observations) AS counts_agree,
    n_pass,
    gate_passed,
    if(gate_passed, (SELECT count(*) FROM curate_spectra), NULL) AS n_primary,
    if(gate_passed, (SELECT count(*) FROM crossmatch_spectra), NULL) AS n_match_rows,
    if(gate_passed, (SELECT count(*) FROM crossmatch_spectra WHERE is_matched), NULL) AS n_matched,
    if(gate_passed, (SELECT count(DISTINCT id_new) FROM crossmatch_spectra WHERE is_matched), NULL)
        AS n_matched_sources
FROM quality_gate_report
