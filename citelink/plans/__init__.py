"""Whole jobs over a folder of the four input tables.

Each public job function takes ``(spark, folder)``, where ``folder``
holds ``papers``, ``pair_labels``, ``citations`` and ``raw_lines`` as
Parquet, and returns a DataFrame.  The jobs are thin compositions of the
operators; the DataFrame-level building blocks they share live in
``citelink.plans.features``.
"""
