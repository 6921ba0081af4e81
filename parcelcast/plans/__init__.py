"""Derived tables and reports, each built from the inputs by a function of ``(spark, data_dir)``.

Each module has a companion ``<module>_sql`` with an independent reference implementation in
DuckDB SQL, and the tests compare the two.
"""
