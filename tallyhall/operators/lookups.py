"""Skew-aware joins from fact tables to dimension tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhall.operators.sizing import fits_broadcast, get_shuffle_partitions
from tallyhall.operators.sketches import frequent_values

MIN_HOT_SHARE = 0.002

_SALT = "_salt"


class KeySkew:
    """Hot-key statistics for one or more join keys of a table, computed lazily in one pass."""

    def __init__(self, rows: DataFrame, *keys: str | Sequence[str]):
        self._rows = rows
        self._keys = [_normalize_keys(key) for key in keys]

    def key_hash(self, key: list[str]) -> Column:
        """Hash a join key, cast to this table's types so that both join sides agree on hot keys."""
        cast_cols = (
            col(name).try_cast(self._rows.schema[name].dataType) for name in key
        )
        return xxhash64(lit(self._keys.index(key)), *cast_cols)

    @cached_property
    def shares(self) -> dict[int, float]:
        """The estimated fraction of rows for each hot key value, keyed by ``key_hash``."""
        num_keys = len(self._keys)
        key_hashes = array(*map(self.key_hash, self._keys))
        hashes_df = self._rows.select(explode(key_hashes).alias("hash"))
        min_share = max(MIN_HOT_SHARE, 0.5 / get_shuffle_partitions(self._rows))
        hot_keys = frequent_values(hashes_df, "hash", min_share / num_keys).collect()
        return {row.value: num_keys * row.estimate / row.total for row in hot_keys}


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    skew_from: DataFrame | KeySkew | None = None,
) -> DataFrame:
    """Join rows to a dimension table, handling skewed join keys.

    The dimension is broadcast if it fits within the session's broadcast threshold. Otherwise hot
    keys are detected in one pass and salted: their rows are spread across tasks, and only their
    dimension rows are replicated. Either way, the result is the same as a plain join.

    If ``rows`` is expensive to compute, pass its source table as ``skew_from`` to detect hot keys
    there instead. Multiple lookups from the same table can share a ``KeySkew``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    keys = _normalize_keys(on)
    join_fn = join_null_safe if nulls_match else _join
    if fits_broadcast(dimension):
        return join_fn(rows, broadcast(dimension), keys, how)

    skew_source = rows if skew_from is None else skew_from
    skew = (
        skew_source if isinstance(skew_source, KeySkew) else KeySkew(skew_source, keys)
    )
    if not skew.shares:
        return join_fn(rows, dimension, keys, how)

    num_salts = _spread(skew.key_hash(keys), skew.shares, get_shuffle_partitions(rows))
    # Salt by input partition id, which splits even identical rows and is stable across task retries.
    salted_df = rows.withColumn(_SALT, spark_partition_id() % num_salts)
    replicated_df = dimension.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return join_fn(salted_df, replicated_df, [*keys, _SALT], how).drop(_SALT)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_match_flags(rows: DataFrame, **tables_by_key: DataFrame) -> DataFrame:
    """For each ``key=table``, add ``has_<key>``: whether the row matches that table's unique key."""
    flagged_df = rows
    skew = KeySkew(rows, *tables_by_key)
    for key, table_df in tables_by_key.items():
        keys_df = table_df.select(key, lit(True).alias(f"has_{key}"))
        flagged_df = lookup(flagged_df, keys_df, key, "left", skew_from=skew)
    flags = (col(f"has_{key}").isNotNull().alias(f"has_{key}") for key in tables_by_key)
    return flagged_df.select(*rows.columns, *flags)


def with_child_count(
    parents: DataFrame, children: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the number of child rows for each parent, or 0 if it has none."""
    counts_df = children.groupBy(key).agg(count("*").alias(output_col))
    return parents.join(counts_df, key, "left").fillna({output_col: 0})


def get_code_lookup(code_labels: DataFrame, name: str) -> DataFrame:
    """Return one code list from the shared code table, as columns ``<name>_id`` and ``<name>``."""
    return code_labels.filter(col("list_name") == name).select(
        col("code").alias(f"{name}_id"), col("label").alias(name)
    )


def with_labels(rows: DataFrame, code_labels: DataFrame, *names: str) -> DataFrame:
    """Add a label column for each named code list, dropping rows with a null or unknown code."""
    labelled_df = rows
    skew = KeySkew(rows, *(f"{name}_id" for name in names))
    for name in names:
        labelled_df = lookup(
            labelled_df,
            get_code_lookup(code_labels, name),
            f"{name}_id",
            skew_from=skew,
        )
    return labelled_df


def _normalize_keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    return left.join(right, keys, how)


def _spread(key_hash: Column, shares: dict[int, float], num_partitions: int) -> Column:
    """Return the number of salt buckets per key: a power of two that scales with its row share."""
    hashes_by_salt_count: dict[int, list[int]] = {}
    for hot_hash, share in shares.items():
        num_salts = 2 ** int(4 * share * num_partitions).bit_length()
        hashes_by_salt_count.setdefault(num_salts, []).append(hot_hash)
    cases = [
        when(key_hash.isin(hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    ]
    return coalesce(*cases, lit(1))
