"""reviewlens: product-review and trip analytics on Spark.

Every report is a function that takes DataFrames and returns a lazy
DataFrame; nothing is collected to the Python process.  Jobs that read
whole tables from a data folder live in :mod:`reviewlens.jobs`.
"""

__version__ = "0.1.0"
