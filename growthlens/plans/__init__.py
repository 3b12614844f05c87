"""Ready-made jobs: each reads the growth tables from a data folder and returns
its report as a DataFrame. Jobs that maintain tables write them first and
return the written table.

Many jobs carry an SQL statement beside them (``*_SQL``) that states the same
result over tables registered under their names; the tests run it on DuckDB
as an independent check.
"""
