"""All jobs and reports, exposed as functions that take `(spark, archive)` and return a DataFrame.

`archive` is a read-only input folder with the layout described in `sources.archive`. Jobs that write use a
new store inside the shared folder, so these functions can also be used to dry-run a job on real data.

Companion `*_sql` modules compute the same results in plain DuckDB SQL as an independent cross-check.
"""
