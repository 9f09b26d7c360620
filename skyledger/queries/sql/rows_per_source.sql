SELECT id_new, count(*) AS n_rows FROM observations WHERE id_new IS NOT NULL GROUP BY id_new
