"""Model training jobs.

Each job has two entry points: ``run_<name>(tables, ...)`` accepts settings and returns a
``JobResult`` with the fitted models, while ``<name>(spark, data_dir)`` uses the default settings
and returns only the output table.
"""
