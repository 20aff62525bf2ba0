"""Every job and analysis, exposed as a function of ``(spark, data_dir)`` over the tables of one dataset.

The dataset is read-only. Jobs that land files or modify tables work on copies in a scratch directory, so
these functions can be used to dry-run a job before running it against real tables.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL. The tests compare their results.
"""
