"""End-to-end jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the export tables as Parquet: ``complaints``,
``complaint_refresh`` and the ``code_lists`` rule table.
"""
