"""Tests that a table is repartitioned on read only when cores would otherwise be idle."""

import pytest
from pyspark.sql import functions as F

from relist.llm import frames
from tests.support.compare import values


@pytest.mark.parametrize(
    ("one_file", "min_bytes", "max_bytes", "is_dealt"),
    [
        pytest.param(True, 1, 10**9, True, id="one file"),
        pytest.param(False, 1, 10**9, False, id="a file for each core"),
        pytest.param(True, 10**9, 10**9, False, id="tiny"),
        pytest.param(True, 1, 1, False, id="large"),
    ],
)
def test_read_repartitions_only_when_needed(
    spark, tmp_path, monkeypatch, one_file, min_bytes, max_bytes, is_dealt
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(frames, "MIN_TASK_BYTES", min_bytes)
    monkeypatch.setattr(frames, "MAX_TASK_BYTES", max_bytes)
    spark.range(0, 100, 1, 1 if one_file else 4).write.parquet(f"{tmp_path}/table")
    df = frames.read_repartitioned(spark, f"{tmp_path}/table", "id")
    assert sorted(values(df, "id")) == list(range(100))
    assert (
        "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    ) == is_dealt
    if is_dealt:
        assert df.select(F.spark_partition_id()).distinct().count() == 4
