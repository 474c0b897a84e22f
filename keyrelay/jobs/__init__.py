"""Runnable jobs.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write data also take ``output``, the base output directory, which defaults to a new directory in
the cluster's shared storage. No job overwrites or deletes existing files there.
"""
