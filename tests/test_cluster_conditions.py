"""Tests that results stay correct under cluster conditions: executor loss and partitioned inputs."""

import shutil
from unittest.mock import patch

import pytest
from pyspark.sql.functions import year

from tallyhall.operators import effects, lookups
from tallyhall.sources.extracts import read_table, table_path
from tests.support import assert_matches_sql, get_expected_sql, get_standard_queries


@pytest.fixture(scope="module")
def partitioned_data(spark, small_data, tmp_path_factory):
    """Copy the small extracts, partitioning loans by the year of ``recorded_at``."""
    data_dir = tmp_path_factory.mktemp("partitioned")
    for name in ("books", "book_copies", "students", "code_labels", "rate_rules"):
        shutil.copyfile(table_path(small_data, name), table_path(str(data_dir), name))
    loans_df = read_table(spark, small_data, "loans").withColumn(
        "year", year("recorded_at")
    )
    loans_df.repartition(2).write.partitionBy("year").parquet(
        table_path(str(data_dir), "loans")
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["report_late_fines", "run_library_close", "validate_loans", "stream_loan_ingest"],
)
def test_queries_support_partitioned_extracts(
    spark, small_data, partitioned_data, name
):
    query = get_standard_queries()[name]
    assert_matches_sql(
        query(spark, partitioned_data), get_expected_sql(query), small_data
    )


@pytest.mark.parametrize(
    "name",
    ["sort_late_returns", "continuous_holding_spells", "student_fine_statements"],
)
def test_bucketing_and_salting_tolerate_lost_shuffle_output(
    spark, awkward_data, large_data_plans, name
):
    query = get_standard_queries()[name]
    result_df = query(spark, awkward_data)
    result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result_df, get_expected_sql(query), awkward_data)


@pytest.mark.parametrize(
    "name, tables",
    [
        ("engagement_ledger", 2),
        ("predict_engagement_fee", 2),
        ("predict_late_return", 2),
        ("recommend_books", 4),
    ],
)
def test_hot_key_detection_runs_once_per_table(
    spark, small_data, large_data_plans, name, tables
):
    with patch.object(
        lookups, "frequent_values", wraps=lookups.frequent_values
    ) as frequent_values_spy:
        get_standard_queries()[name](spark, small_data)
    assert frequent_values_spy.call_count == tables


def test_model_fit_joins_each_factor_at_most_once(spark, large_data_plans):
    training_df = spark.range(1, 50).selectExpr(
        "id", "id % 2 AS a", "id % 3 AS b", "id AS c", "1 AS d"
    )
    with patch.object(effects, "lookup", wraps=lookups.lookup) as lookup_spy:
        effects.AdditiveModel.fit(
            training_df, "id", ["a", "b", "c", "d"], effects.AMOUNT, shrinkage=1
        )
    assert [call.args[2] for call in lookup_spy.call_args_list] == ["a", "b", "c"]
