"""Report plans: each function takes DataFrames and returns the report DataFrame.

Every module also has ``run_*`` entry points of the form (spark, tables_dir)
that read the stored tables and build the report over them.
"""
