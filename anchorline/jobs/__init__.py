"""Named jobs: each takes ``(spark, root)`` and returns its result DataFrame.

``root`` is the folder holding the source tables as ``<name>.parquet``.
"""
