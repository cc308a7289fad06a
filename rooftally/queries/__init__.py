"""Predefined reports and jobs over a data directory. Each is a function of (spark, data_dir).

The directory holds the tables listed in `rooftally.queries.inputs`. Jobs write their output to
shared scratch space and return the written data. To persist the output, call the job's entry point
in `rooftally.plans` or `rooftally.streaming` with your own output path.

Each module has a companion `_sql` module with equivalent DuckDB SQL, used as a reference in tests.
"""
