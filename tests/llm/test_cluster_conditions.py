"""Tests for cluster conditions: lost shuffle output and workers without the library installed."""

import zipfile

import pytest

from tallyhall.llm import queries
from tallyhall.llm.workers import ship_library
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [queries.packed_pieces, queries.token_file_contents, queries.source_mix_usage],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_data, large_data_plans, query
):
    result = query(spark, small_data)
    expected = collect_sorted_rows(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(result) == expected


def test_ship_library_is_idempotent(spark):
    ship_library(spark)
    ship_library(spark)
    (archive_uri,) = spark.sparkContext.listFiles
    with zipfile.ZipFile(archive_uri.removeprefix("file:")) as archive:
        assert {"tallyhall/__init__.py", "tallyhall/llm/packing.py"} <= set(
            archive.namelist()
        )
