"""Test helpers for building small inputs and comparing Spark results with DuckDB."""

import math
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from importlib import import_module
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall import standard_pack
from tallyhall.named_queries import load_named_queries
from tallyhall.sources.commits import CommitLog
from tallyhall.sources.schemas import SCHEMAS

# Disable auto-broadcast joins and partition coalescing so small inputs get large-table query plans.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Decimals may be numbers, and timestamps ISO strings."""
    arrow_schema = to_arrow_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= set(schema.names) for record in records)
    columns = {
        field.name: [
            _coerce_value(record.get(field.name), field.type) for record in records
        ]
        for field in arrow_schema
    }
    return pa.table(columns, schema=arrow_schema)


def make_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and rows."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(struct_type, rows), struct_type)


def make_input_rows(table_name, rows):
    """Build an input table in Arrow. Dict rows default to sequential IDs and a fixed ``recorded_at``."""
    schema = SCHEMAS[table_name]
    defaults = {"recorded_at": "2026-01-01"} if "recorded_at" in schema.names else {}
    return make_arrow_table(
        schema,
        [
            (
                {schema.names[0]: row_id, **defaults, **row}
                if isinstance(row, dict)
                else row
            )
            for row_id, row in enumerate(rows, start=1)
        ],
    )


def write_extracts(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    assert tables.keys() <= SCHEMAS.keys()
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_input_rows(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(data_dir, **dataframes):
    """Return a DuckDB connection with the input tables and any DataFrames registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{source}'")
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


def get_standard_queries():
    """Return all named queries, with any reporting date pinned to the standard pack's."""
    return {
        name: getattr(standard_pack, name, query)
        for name, query in load_named_queries().items()
    }


def get_expected_sql(query):
    """Return a named query's reference SQL, or None for approximate or model-based queries."""
    package = query.__module__.rpartition(".")[0]
    return getattr(
        import_module(f"{package}.expected_sql"), query.__name__.upper(), None
    )


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same schema and rows as the SQL result, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_agree, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def collect_rows(df, *columns):
    """Collect rows as tuples, preserving their order."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(collect_rows(df, *columns), key=_sort_key)


def collect_column(df, column):
    """Collect one column's values, preserving their order."""
    return [row[column] for row in df.collect()]


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def collect_scan_metrics(df, source):
    """Execute the DataFrame and sum the file and row counts of scans whose path contains ``source``."""
    df.collect()
    num_files = 0
    num_rows = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type == "FileSourceScanExec" and source in str(
            node.relation().location().rootPaths()
        ):
            num_files += node.metrics().apply("numFiles").value()
            num_rows += node.metrics().apply("numOutputRows").value()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return SimpleNamespace(files=num_files, rows=num_rows)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class Crash(Exception):
    """Raised to simulate an application crash."""


def crash_after_each_commit():
    """Return a replacement for ``CommitLog.add`` that raises ``Crash`` after each data commit."""
    original_add = CommitLog.add

    def add(log, entry, after):
        original_add(log, entry, after)
        if "finished" not in entry:
            raise Crash

    return add


def _coerce_value(value, arrow_type):
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return value


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _sorted_rows(table):
    # Floating-point values may differ in their last digits, so use them only as tie-breakers.
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return zip(*(values.to_pylist() for values in sorted_table.columns), strict=True)


def _agree(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11)
    return got == wanted
