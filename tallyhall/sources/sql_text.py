"""Helpers for generating the SQL used in catalog statements.

The catalog stores views as SQL. Generating that SQL from Spark column expressions lets views and
DataFrame jobs share a single definition of each expression.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhall.functions.columns import ColumnOrName


def quote_identifier(name: str) -> str:
    """Escape and quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_select_sql(
    spark: SparkSession,
    query: str,
    columns: Sequence[ColumnOrName],
    where: Column | None = None,
) -> str:
    """Return the SQL equivalent of ``spark.sql(query).where(where).select(*columns)``."""
    df = spark.sql(query)
    select_sql = f"SELECT {', '.join(_columns_to_sql(df, columns))} FROM ({query})"
    if where is not None:
        (condition,) = _columns_to_sql(df, [where.alias("wanted")])
        select_sql += f" WHERE {condition.removesuffix(' AS wanted')}"
    return select_sql


def _columns_to_sql(df: DataFrame, columns: Sequence[ColumnOrName]) -> list[str]:
    # toDF strips table qualifiers, which would not resolve outside the subquery.
    projected_df = df.toDF(*df.columns).select(*columns)
    expressions = projected_df._jdf.queryExecution().analyzed().expressions()
    return [expressions.apply(index).sql() for index in range(expressions.size())]
