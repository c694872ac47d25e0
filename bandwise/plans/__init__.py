"""Reports and jobs, one module per family.

Each query is a function of a :class:`bandwise.Tables` and its parameters
returning a lazy DataFrame, with a ``run_<name>(spark, path)`` runner that reads
the tables under ``path`` and uses the default months.  Where a SQL statement
can state a query's result, it sits beside the query as a ``*_SQL`` constant.
"""
