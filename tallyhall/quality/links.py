"""Referential integrity checks for null and orphaned keys, which inner joins silently drop."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from tallyhall.operators.lookups import get_code_lookup

CODE_TABLE = "code_labels"

# Maps each table to its foreign key columns and the parent tables they reference.
FOREIGN_KEYS = {
    "engagements": {"professional_id": "professionals", "company_id": "companies"},
    "loans": {"book_id": "books", "student_id": "students"},
    "book_copies": {"book_id": "books"},
    "professionals": {
        "profession_id": CODE_TABLE,
        "district_id": CODE_TABLE,
        "insurer_id": CODE_TABLE,
        "contract_type_id": CODE_TABLE,
    },
    "students": {"program_id": CODE_TABLE},
}
AUDITED_TABLES = sorted(
    {
        *FOREIGN_KEYS,
        *(parent for fks in FOREIGN_KEYS.values() for parent in fks.values()),
    }
)


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the total, null and orphaned rows and distinct orphaned keys for each foreign key.

    Each table is scanned once for all its foreign keys and reduced to distinct keys before the join.
    """
    fk_names = []
    child_key_dfs = []
    parent_key_dfs = []
    for table, foreign_keys in FOREIGN_KEYS.items():
        fk_columns = {f"{table}.{column}": column for column in foreign_keys}
        fk_names += fk_columns
        fk_values = map_from_arrays(lit(list(fk_columns)), array(*fk_columns.values()))
        child_key_dfs.append(
            tables[table].select(explode(fk_values).alias("link", "key"))
        )
        for fk_name, column in fk_columns.items():
            parent_df = tables[foreign_keys[column]]
            if foreign_keys[column] == CODE_TABLE:
                parent_df = get_code_lookup(parent_df, column.removesuffix("_id"))
            parent_key_dfs.append(parent_df.select(lit(fk_name), column, lit(True)))

    key_counts_df = (
        reduce(DataFrame.union, child_key_dfs).groupBy("link", "key").count()
    )
    valid_keys_df = reduce(DataFrame.union, parent_key_dfs).toDF("link", "key", "known")
    # Add a zero-count row per foreign key so that empty tables still appear in the result.
    placeholder_df = key_counts_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(fk_names)).alias("link"), lit(0).alias("count")
    )
    row_count = col("count")
    is_null = col("key").isNull()
    is_orphan = ~is_null & col("known").isNull()
    return (
        key_counts_df.join(valid_keys_df, ["link", "key"], "left")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_null, row_count).otherwise(0)).alias("null_rows"),
            F.sum(when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
