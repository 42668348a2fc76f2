"""End-to-end jobs and one runnable job per named query.

``study`` holds the derived tables of one study run and the three whole
jobs (cohort, features, modelling) plus the resumable end-to-end study;
``jobs`` exposes each named query as a function of (spark, tables_dir).
"""
