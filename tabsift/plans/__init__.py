"""Predefined jobs for the property, transaction, customer, flower and point tables.

Every job is a function ``job(spark, data_dir)`` that returns its result as a DataFrame. ``data_dir``
contains the source tables as ``<name>.parquet``. Jobs that also save tables or models take ``out_dir``
and write to ``<out_dir>/<job name>/``; see :class:`tabsift.plans.workspace.Workspace`.

Each ``*_sql`` module contains DuckDB reference queries that define the exact expected results of the
corresponding job module. The tests compare job output against these queries.
"""
