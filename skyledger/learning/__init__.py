"""Models fitted to the catalogues. Fitting and scoring both run on Spark."""
