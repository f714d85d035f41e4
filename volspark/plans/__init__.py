"""Runnable jobs.

A job is a function that takes a SparkSession and the input data directory and returns a DataFrame.
Jobs that write output also take ``out_dir``, which defaults to a new subdirectory of the cluster's
shared directory. ``sql`` provides equivalent SQL queries for many of the jobs.
"""
