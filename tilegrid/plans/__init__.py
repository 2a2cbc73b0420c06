"""Predefined queries: functions of ``(spark, folder)`` that apply operators to the input tables.

Queries that can be expressed in plain SQL have a DuckDB equivalent of the same name under ``sql/``,
and the tests compare their results.
"""
