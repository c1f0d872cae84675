"""Cleaning and analysis of insurance-policy income records on Apache Spark.

The package reads policy income rows (as a table, as raw CSV export files kept
line by line, or as JSON messages of an event topic), cleans them with one of
three profiles, and computes reports in batch and per micro-batch of a stream.
Everything is expressed with the DataFrame API so Catalyst plans the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
