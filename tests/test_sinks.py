"""Report and manifest writers: vectors as text, and no silent replacement."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.linalg import Vectors

from revlens.sources.sinks import write_manifest, write_report


def test_report_flattens_vectors_and_arrays(spark, scratch_dir):
    df = spark.createDataFrame([(1, Vectors.dense([0.25, 0.75]), [1.0, 2.0])], ["id", "probability", "values"])
    write_report(df, f"{scratch_dir}/r")
    back = spark.read.option("header", True).csv(f"{scratch_dir}/r").first()
    assert back.probability == "[0.25,0.75]" and back["values"] == "[1.0,2.0]"


def test_each_partition_value_is_one_file(spark, scratch_dir):
    rows = spark.range(400).selectExpr("id % 5 as run_id", "id").repartition(8)
    write_report(rows, f"{scratch_dir}/r", partition_by=["run_id"])
    back = spark.read.option("header", True).csv(f"{scratch_dir}/r")
    assert back.count() == 400 and len(back.inputFiles()) == 5


def test_existing_outputs_are_kept_unless_replacing(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], ["a"])
    write_report(df, f"{scratch_dir}/r")
    write_manifest(df, f"{scratch_dir}/m")
    with pytest.raises(AnalysisException):
        write_report(df, f"{scratch_dir}/r")
    with pytest.raises(AnalysisException):
        write_manifest(df, f"{scratch_dir}/m")
    write_report(spark.createDataFrame([(2,)], ["a"]), f"{scratch_dir}/r", replace=True)
    assert spark.read.option("header", True).csv(f"{scratch_dir}/r").first().a == "2"
