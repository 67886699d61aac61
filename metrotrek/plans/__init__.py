"""Batch jobs.

Each job takes a SparkSession and the ``source`` directory containing the sheets, and returns a DataFrame. Jobs that
write datasets also accept an ``output`` directory and write to scratch space if it is omitted.
"""
