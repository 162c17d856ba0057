"""Batch jobs.

A job is a function ``job(spark, data_dir, out_dir=None, **options)`` that returns its result as a
DataFrame. It reuses upstream outputs stored under ``out_dir`` and computes the rest from the tables in
``data_dir``, so every job can run independently. ``sql/`` contains the equivalent plain SQL queries.
"""
