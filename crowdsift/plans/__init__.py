"""Batch jobs. Each takes a SparkSession and a data directory and returns its result.

Jobs that write data accept an ``output`` directory, which defaults to a new directory under the
session's checkpoint directory.
"""
