"""Predefined reports: functions that take ``(spark, data_dir)``, where ``data_dir`` contains the input feeds.

Reports that run a job write to tables in a new scratch database, so they are safe to run on any data. If a
report can be expressed in SQL, an adjacent ``*_SQL`` constant holds the equivalent DuckDB query, and the tests
check that the two results match.
"""
