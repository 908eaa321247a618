"""Predefined queries over a directory of raw tables.

Each query is a function taking ``(spark, data_dir)`` in a subpackage's ``queries`` module. Queries
that write tables also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The adjacent ``.sql`` files are independent reference queries for tests.
"""
