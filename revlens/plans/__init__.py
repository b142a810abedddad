"""Jobs: each reads a folder of review tables and returns one result DataFrame.

A job takes ``(spark, tables_dir)``; ``tables_dir`` holds one Parquet file
per table (``reviews.parquet``, ``test_predictions.parquet`` and so on).
"""
