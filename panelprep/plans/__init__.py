"""Batch jobs and reports.

Each takes ``(spark, source)``, where ``source`` is any value accepted by :func:`panelprep.sources.inputs.open_inputs`.
Each ``*_sql`` module is a DuckDB SQL reference implementation of the corresponding module, used by the tests.
"""
