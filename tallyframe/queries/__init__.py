"""Named reports and jobs over a folder of warehouse tables, each taking ``(spark, folder)``.

Queries with exact results have a matching ``*_SQL`` constant: a DuckDB reference query that is
independent of the library. The tests compare the two results.
"""
