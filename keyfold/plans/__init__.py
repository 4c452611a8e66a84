"""Named jobs: read the project tables from a folder and run the operators.

Every job takes ``(spark, base_dir)`` plus keyword parameters with defaults,
and returns a DataFrame.  Jobs that change a table write the result as a new
version in a store under the session's shared checkpoint folder and return
that version read back.
"""
