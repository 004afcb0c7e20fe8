"""Tests for extracts, warehouse tables, views, aliases and delimited exports."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from tallyhall.operators.merging import upsert
from tallyhall.rentals.clients import load_export
from tallyhall.sources.commits import ConcurrentCommitError
from tallyhall.sources.delimited import read_delimited, write_delimited
from tallyhall.sources.extracts import MissingColumnsError, read_stream, read_table
from tallyhall.sources.partitioning import KeyRangePartitioning
from tallyhall.sources.scratch import materialize, get_checkpoint_dir
from tallyhall.sources.table import (
    ForeignCheckpointError,
    StreamBatch,
    TableExistsError,
    TableNotFoundError,
)
from tallyhall.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, make_df

SCHEMA = "id int, part string"


@pytest.fixture
def table(spark, warehouse):
    items_table = warehouse.table("items", partition_by="part")
    items_table.create(make_df(spark, SCHEMA, [(1, "a"), (2, "b"), (3, None)]))
    return items_table


def failing(rows):
    return rows.withColumn("id", when(col("id") == 2, raise_error("lost")).otherwise(9))


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_read_raises_on_missing_column(spark, extracts, read):
    data_dir = extracts(books=[(1, "title", 5)])
    assert read(spark, data_dir, "books").columns == ["book_id", "title", "price"]
    path = Path(data_dir, "books.parquet")
    pq.write_table(pq.read_table(path).drop_columns("price"), path)
    with pytest.raises(MissingColumnsError, match="price"):
        read(spark, data_dir, "books")


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_create_raises_on_existing_table_and_preserves_data(spark, table):
    with pytest.raises(TableExistsError):
        table.create(make_df(spark, SCHEMA, [(9, "z")]))
    assert table.read().count() == 3


def test_append_requires_existing_table(spark, warehouse):
    with pytest.raises(TableNotFoundError):
        warehouse.table("absent").append(make_df(spark, SCHEMA, [(1, "a")]))


def test_failed_writes_leave_table_unchanged(warehouse, table):
    for write in (
        lambda: table.rewrite(failing),
        lambda: table.append(failing(table.read())),
    ):
        with pytest.raises(PySparkException, match="lost"):
            write()
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(warehouse.read("items"))
        == [(1, "a"), (2, "b"), (3, None)]
    )


def test_only_labelled_appends_are_idempotent(spark, table):
    for label in ("load 1", "load 1", None, None):
        table.append(make_df(spark, SCHEMA, [(4, "a")]), label=label)
    assert table.read().filter("id = 4").count() == 3


def test_partition_rewrite_preserves_files_of_other_partitions(table):
    other_partition_files = set(table.read(["b", "none"]).inputFiles())
    table.rewrite(lambda df: df.filter("false"), partitions=["a"])
    assert set(table.read().inputFiles()) == other_partition_files
    assert collect_sorted_rows(table.read()) == [(2, "b"), (3, None)]


def test_rewrite_rejects_rows_outside_target_partitions(table):
    with pytest.raises(ValueError, match="not rewritten"):
        table.rewrite(lambda df: df.withColumn("part", lit("b")), partitions=["a"])
    assert table.read().count() == 3


def test_partitioned_table_rejects_unpartitioned_write(spark, warehouse, table):
    with pytest.raises(ValueError, match="partition_by"):
        warehouse.table("items").append(make_df(spark, SCHEMA, [(4, "a")]))
    assert table.read().count() == 3


def test_concurrent_commit_aborts_rewrite(spark, warehouse, table):
    def append_concurrently(df):
        warehouse.table("items", partition_by="part").append(
            make_df(spark, SCHEMA, [(4, "a")])
        )
        return df

    with pytest.raises(ConcurrentCommitError):
        table.rewrite(append_concurrently)
    assert table.read().count() == 4


def test_append_skips_replayed_batches_and_rejects_stale_or_foreign_batches(
    spark, warehouse
):
    table = warehouse.table("landed").ensure(SCHEMA)
    df = make_df(spark, SCHEMA, [(1, "a")])
    for batch_id in (0, 0, 1, 5, 5):
        table.append(df, label=StreamBatch("ours", batch_id))
    for invalid_batch in (
        StreamBatch("ours", 1),
        StreamBatch("theirs", 5),
        StreamBatch("theirs", 6),
    ):
        with pytest.raises(ForeignCheckpointError):
            table.append(df, label=invalid_batch)
    assert table.read().count() == 3


def test_append_compacts_small_files_at_partition_folder_limit(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tallyhall.sources.table.MAX_FOLDERS", 4)
    table.append(make_df(spark, SCHEMA, [(row_id, "c") for row_id in range(4, 5000)]))
    (large_file,) = table.read(["c"]).inputFiles()
    for row_id in range(5000, 5008):
        table.append(make_df(spark, SCHEMA, [(row_id, "c")]))
        files = table.read(["c"]).inputFiles()
        assert large_file in files and len(files) <= 4
    assert collect_sorted_rows(table.read(), "id") == [
        (row_id,) for row_id in range(1, 5008)
    ]


def test_release_deletes_only_own_superseded_folders_after_retention_period(
    warehouse, table
):
    def count_parquet_files():
        return len(list(Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")))

    reopened = warehouse.table("items", partition_by="part")
    for _ in range(3):
        reopened.rewrite(lambda df: df, partitions=["a"])
    reopened.release(timedelta(hours=1))
    assert count_parquet_files() == 6
    reopened.release(timedelta(0))
    assert count_parquet_files() == 4
    assert collect_sorted_rows(warehouse.read("items")) == [
        (1, "a"),
        (2, "b"),
        (3, None),
    ]


def test_key_range_partitions_split_as_table_grows(spark, warehouse):
    keys, partition_counts = [None, -(2**63), 2**63 - 1], []
    for new_keys in (range(5), range(0, 3000, 3), range(10**12, 10**12 + 20_000), [7]):
        table = warehouse.table("ranged", KeyRangePartitioning("id")).ensure(
            "id bigint"
        )
        table.merge(
            make_df(spark, "id bigint", [(key,) for key in (*keys[:3], *new_keys)]),
            upsert("id"),
        )
        keys += new_keys
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            make_df(spark, "id bigint", [(key,) for key in set(keys)])
        )
        partition_counts.append(len(table.partitions()))
    assert (
        partition_counts[0] == 1
        and partition_counts[0]
        < partition_counts[1]
        < partition_counts[2]
        == partition_counts[3]
        < 40
    )


def test_tables_are_readable_after_catalog_database_is_dropped(spark, warehouse, table):
    spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.table("items").read().count() == reopened.read("items").count() == 3


def test_alias_appends_to_base_table_by_position(spark, warehouse):
    base_table = warehouse.table("fees").ensure(
        "id bigint, fee decimal(18,2), note string"
    )
    warehouse.create_alias("charges", "fees")
    assert warehouse.read("charges").count() == 0
    warehouse.table("charges").append(
        make_df(spark, "x int, y int", [(50, 1)]), ["fee", "id"]
    )
    assert (
        collect_sorted_rows(base_table.read())
        == collect_sorted_rows(warehouse.read("charges"))
        == [(1, Decimal(50), None)]
    )


@pytest.mark.parametrize(
    "columns", [["id"], ["id", "nothing"], ["id", "id"], ["id", "part", "id"]]
)
def test_append_rejects_invalid_column_list(spark, table, columns):
    with pytest.raises(ValueError):
        table.append(make_df(spark, SCHEMA, [(4, "a")]), columns)
    assert table.read().count() == 3


def test_view_reflects_table_changes_and_drop_is_idempotent(spark, warehouse, table):
    for query in (
        "SELECT 0 AS n",
        f"SELECT count(*) AS n FROM {warehouse.sql_name('items')}",
    ):
        warehouse.create_view("size", query)
    table.append(make_df(spark, SCHEMA, [(4, "c")]))
    assert collect_sorted_rows(
        spark.newSession().table(warehouse.sql_name("size"))
    ) == [(4,)]
    warehouse.drop_view("size")
    warehouse.drop_view("size")
    assert not spark.catalog.tableExists(warehouse.sql_name("size"))
    assert warehouse.read("items").count() == 4


def test_create_view_rejects_existing_table_name(warehouse, table):
    with pytest.raises(TableExistsError):
        warehouse.create_view("items", "SELECT 1 AS n")


def test_delimited_export_round_trips_arbitrary_strings(spark, tmp_path):
    # Synthetic strings that a naive CSV reader would trim, split, unescape or parse as null.
    texts = [
        " a ",
        "x;y",
        'say "hi"',
        '"',
        '""',
        "end\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\t",
    ]
    texts += [
        "null",
        "NULL",
        "\\N",
        "s/i",
        "#note",
        "NaN",
        " ",
        "\n",
        "a\r",
        "x" * 50_000,
    ]
    texts += ["a\0b", "\0", "\x1a", "\ufeff", "\u2028", "ñ岚😀"]
    rows = [(text, -n, Decimal("-0.50") * n**5, text) for n, text in enumerate(texts)]
    original_df = make_df(
        spark, "a string, id bigint, amount decimal(18,2), z string", rows
    )
    write_delimited(original_df, str(tmp_path / "export"))
    loaded_df = read_delimited(spark, str(tmp_path / "export"), original_df.schema)
    assert collect_sorted_rows(loaded_df) == sorted((*row, None) for row in rows)


def test_read_delimited_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "items.csv").write_text("part;id\na;1\n")
    with pytest.raises(Exception, match="header"):
        read_delimited(spark, str(tmp_path), StructType.fromDDL(SCHEMA)).collect()


def test_load_export_supports_crlf_line_endings(warehouse, tmp_path):
    lines = [
        "tax_id;check_digit;first_name;surname1;surname2;address;income;mobile",
        "1;K;;;;;;5",
    ]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "clients.csv").write_bytes(
        "\r\n".join([*lines, ""]).encode()
    )
    records = load_export(warehouse, str(tmp_path / "export"), line_end="\r\n")
    assert collect_sorted_rows(records, "tax_id", "mobile", "status") == [
        (1, 5, "loaded")
    ]


def test_malformed_records_are_quarantined_with_raw_text(warehouse, tmp_path):
    # Synthetic client records; the last three are deliberately malformed.
    lines = [
        "tax_id;check_digit;first_name;surname1;surname2;address;income;mobile",
        "1;K;Ana;;;s/i;1.234,50;987654321",
        "2;1;Luz;;;;s/i;",
        "3;2;Sol;;;;12.5;call me",
        "4;too short",
    ]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "clients.csv").write_text("\n".join(lines) + "\n")
    records = load_export(warehouse, str(tmp_path / "export"))
    assert collect_sorted_rows(records, "tax_id", "income", "status") == [
        (1, Decimal("1234.50"), "loaded"),
        *((tax_id, None, "rejected") for tax_id in (2, 3, 4)),
    ]
    assert collect_sorted_rows(
        warehouse.read("rejected_clients"), "tax_id", "offending_text"
    ) == [
        (2, "income=s/i"),
        (3, "income=12.5; mobile=call me"),
        (4, "4;too short"),
    ]
