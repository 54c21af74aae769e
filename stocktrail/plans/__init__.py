"""Jobs that read a tables folder and return one result DataFrame each.

Every job is a function of ``(spark, tables_dir)`` with keyword parameters for its options.
Where a job's result can be stated in SQL, a ``*_SQL`` constant beside it holds that statement
for DuckDB over the same tables; the tests compare the two.
"""
