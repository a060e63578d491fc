"""Whole jobs of the form ``job(spark, tables_dir) -> DataFrame``.

``ingest``, ``reports``, ``training``, ``audit``, ``inference`` and ``streams``
compose the operators over the landed tables of one folder;
``reference_sql`` states in DuckDB SQL what the checkable jobs return.
"""
