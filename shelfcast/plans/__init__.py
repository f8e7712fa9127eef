"""Named jobs: each takes (spark, base_dir), reads the tables of base_dir and returns a DataFrame.

Where a job's result can be stated in SQL, the module holds that SQL as a constant named
for what it computes; the tests run it in DuckDB over the same tables and compare.
"""
