"""A data lake for a music streaming service, built on Spark.

Transforms two JSON feeds, a song catalog and an activity log, into a five-table Parquet star schema.
The other packages provide lake updates, data quality checks and reporting.
"""
