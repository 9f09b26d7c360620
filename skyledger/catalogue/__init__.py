"""Catalogue domain logic: pure transformations from raw rows to gold rows.

A *source* (``id_new``) has many *observations*. An *object* (``objid``) has many *spectra*, each
with a redshift and a grade. The catalogues share no join key and are cross-matched by sky position.
"""
