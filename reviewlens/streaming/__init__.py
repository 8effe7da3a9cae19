"""Incremental jobs over files that keep arriving.

Every job reads a folder as a file stream, keeps its progress (and any
aggregation state) in a checkpoint folder and runs with the ``availableNow``
trigger: it processes every file that has arrived, in bounded micro-batches,
then stops.  Running it again with the same checkpoint resumes where it left
off, without losing or double-counting rows.
"""
