"""revlens: review sentiment analytics on Spark.

Readers for review files, data profiling, label and feature preparation,
MLlib training and scoring, evaluation metrics and run reports, all as
DataFrame-in, DataFrame-out operators that run distributed on Spark.
"""
