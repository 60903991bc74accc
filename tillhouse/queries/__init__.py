"""Predefined queries over a folder of exported tables: each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables use a new, empty store in shared scratch space and return the data they wrote.
To persist the tables, call the jobs in `tillhouse.jobs` with your own store. Pickle files are reported as
failed until `trust_pickles` is called.
"""

from tillhouse.queries.setting import trust_pickles

__all__ = ["trust_pickles"]
