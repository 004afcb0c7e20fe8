"""Tests for the operators against plain Python references, on data with a hot key, nulls and ties."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    spark_partition_id,
)

from tallyhall.operators.bands import Bands
from tallyhall.operators.effects import AMOUNT, CHANCE, AdditiveModel
from tallyhall.operators.graphs import connected_components, bipartite_pagerank
from tallyhall.operators.intervals import with_session_start, with_merged_interval_start
from tallyhall.operators.lookups import lookup
from tallyhall.operators.medians import group_medians
from tallyhall.operators.merging import update_where, upsert
from tallyhall.operators.ordered import (
    WindowFrame,
    OrderedRows,
    number_rows,
    rank_rows,
    sort_rows,
    top_n_per_group,
)
from tallyhall.operators.pairs import shared_baskets
from tallyhall.operators.sketches import frequent_values, approx_percentiles
from tests.support import (
    collect_sorted_rows,
    collect_column,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)


def make_skewed_rows(num_rows=600):
    """Return (key, position, value) rows, about half of which have the hot key 1."""
    rng = random.Random(3)
    keys = [1, 1, 1, 1, None, 0, 2, 3]
    values = [None, -4, 0, 1, 1, 7, 9]
    return [
        (rng.choice(keys), position, rng.choice(values)) for position in range(num_rows)
    ]


def largest_task_share(df):
    partition_sizes = collect_column(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    return make_df(
        spark, "key bigint, position int, value int", make_skewed_rows()
    ).repartition(16)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, skewed, either_plan, how):
    lookup_df = make_df(
        spark, "key int, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert collect_sorted_rows(
        lookup(skewed, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_lookup_supports_null_safe_join(spark, skewed, either_plan):
    lookup_df = make_df(spark, "key bigint, name string", [(None, "none")])
    matched_df = lookup(skewed, lookup_df, "key", nulls_match=True)
    assert matched_df.count() == sum(key is None for key, _, _ in make_skewed_rows())


def test_lookup_spreads_identical_hot_key_rows_across_partitions(
    spark, large_data_plans
):
    df = spark.range(9_000, numPartitions=60).selectExpr("if(id % 3 > 0, 5, id) AS key")
    lookup_df = spark.range(9_000).toDF("key")
    assert largest_task_share(df.join(lookup_df, "key")) > 0.66
    assert largest_task_share(lookup(df, lookup_df, "key")) < 0.3


def test_sort_spreads_identical_rows_across_partitions(spark, large_data_plans):
    df = spark.range(9_000, numPartitions=60).selectExpr("if(id % 3 > 0, 5, id) AS key")
    sorted_df = sort_rows(df, "key").withColumn("task", spark_partition_id())
    keys, partition_ids = zip(*collect_rows(sorted_df), strict=True)
    assert list(keys) == sorted(keys)
    assert max(Counter(partition_ids).values()) < 0.25 * len(keys)


@pytest.mark.parametrize(
    "span, own_row", [(WindowFrame.SO_FAR, 1), (WindowFrame.BEFORE, 0)]
)
def test_running_aggregates_carry_across_slices(skewed, either_plan, span, own_row):
    running = OrderedRows.sort(skewed, "key", "position").with_running(
        ["key"],
        span,
        total=(F.sum, "value"),
        least=(F.min, "value"),
        most=(F.max, "value"),
    )
    rows, expected = make_skewed_rows(), []
    for key, position, _ in rows:
        frame_values = [
            v for k, _, v in rows[: position + own_row] if k == key and v is not None
        ]
        expected.append(
            (
                position,
                *(
                    agg(frame_values) if frame_values else None
                    for agg in (sum, min, max)
                ),
            )
        )
    assert (
        collect_sorted_rows(running.result(), "position", "total", "least", "most")
        == expected
    )


@pytest.mark.parametrize("partitions", ["1", "2"])
def test_running_total_adds_partitions_to_bound_partition_size(spark, partitions):
    df = spark.range(1_200_000).withColumns({"key": lit(5), "step": lit(1)})
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        running = OrderedRows.sort(df, "key", "id").with_running(
            ["key"], total=(F.sum, "step")
        )
        by_partition = running.result().groupBy(spark_partition_id())
        is_mismatch = ~col("total").eqNullSafe(col("id") + 1)
        _, partition_sizes, mismatch_counts = zip(
            *collect_rows(by_partition.agg(count("*"), count_if(is_mismatch)))
        )
    assert sum(partition_sizes) == 1_200_000 and not any(mismatch_counts)
    assert max(partition_sizes) <= 500_000


@pytest.mark.parametrize("slice_rows", [7, 599, 600])
def test_chained_aggregates_carry_across_split_slices(
    skewed, either_plan, monkeypatch, slice_rows
):
    monkeypatch.setattr("tallyhall.operators.ordered.MAX_SLICE_ROWS", slice_rows)
    chained = (
        OrderedRows.sort(skewed, "key", "position")
        .with_row_number("early")
        .with_running(["key"], WindowFrame.BEFORE, total=(F.sum, "value"))
        .with_running(["key"], most=(F.max, "total"))
        .with_row_number("late")
    )
    sorted_rows = sorted(
        make_skewed_rows(), key=lambda row: (row[0] is not None, row[0], row[1])
    )
    totals, max_totals, expected = {}, {}, []
    for row_number, (key, position, value) in enumerate(sorted_rows, start=1):
        if key in totals:
            max_totals[key] = max(max_totals.get(key, totals[key]), totals[key])
        expected.append(
            (row_number, row_number, position, totals.get(key), max_totals.get(key))
        )
        if value is not None:
            totals[key] = totals.get(key, 0) + value
    assert (
        collect_sorted_rows(
            chained.result(), "early", "late", "position", "total", "most"
        )
        == expected
    )


def test_row_numbers_follow_sort_order_without_gaps(skewed, either_plan):
    numbered_df = number_rows(skewed, [desc("position")], "number", start=100, step=-3)
    assert collect_sorted_rows(numbered_df, "position", "number") == [
        (p, 100 - 3 * (599 - p)) for p in range(600)
    ]


def test_ties_across_slices_get_same_rank(skewed, either_plan):
    keys = [key for key, _, _ in make_skewed_rows()]
    sorted_keys = [None] * keys.count(None) + sorted(
        (k for k in keys if k is not None), reverse=True
    )
    ranked_df = rank_rows(skewed, "key", "rank", highest_first=True)
    assert set(collect_rows(ranked_df, "key", "rank")) == {
        (k, sorted_keys.index(k) + 1) for k in keys
    }


def test_top_n_applies_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [desc("position")], 2, "place")
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert top_df.count() == 10


def test_medians_are_exact(spark, either_plan):
    rng = random.Random(8)
    groups = {
        size or None: [rng.randrange(12) for _ in range(size or 200)]
        for size in range(9)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    values_df = make_df(spark, "key int, value decimal(9,2)", [*rows, (99, None)])
    medians_df = group_medians(values_df, ["key"], "value", "median")
    assert dict(collect_rows(medians_df)) == {
        key: statistics.median(v) for key, v in groups.items()
    }


@pytest.mark.parametrize("max_inline", [64, 2], ids=["inline", "swept"])
def test_bands_report_gaps_and_overlaps(spark, large_data_plans, max_inline):
    bands = [
        (10, 20, 1),
        (20, 30, 2),
        (40, 40, None),
        (50, 60, 4),
        (50, 60, 5),
        (80, 70, 6),
    ]
    bands += [(72, 90, 7)]
    bands_df = make_df(
        spark, "low int, high int, rate decimal(5,2)", [*bands, (None, 99, 9)]
    )
    values_df = make_df(
        spark, "value int", [(None,), *((value,) for value in range(0, 100, 5))]
    )
    expected = [(None, 0, None, None, None)]
    for value in range(0, 100, 5):
        rates = [rate for low, high, rate in bands if low <= value <= high]
        prev_high = max((high for _, high, _ in bands if high < value), default=None)
        next_low = min((low for low, _, _ in bands if low > value), default=None)
        expected.append(
            (
                value,
                len(rates),
                rates[0] if len(rates) == 1 else None,
                prev_high,
                next_low,
            )
        )
    assert (
        collect_sorted_rows(Bands(bands_df, max_inline).locate(values_df, "value"))
        == expected
    )


def test_update_applies_to_matched_rows_with_null_source_values(spark):
    target_df = make_df(spark, "id int, pay decimal(9,2)", [(1, 10), (2, 20.25)])
    source_df = make_df(spark, "id int, bonus int", [(1, None)])
    updated_df = update_where(
        target_df, source_df, "id", {"pay": coalesce("bonus", lit(99))}
    )
    assert collect_sorted_rows(updated_df) == [(1, 99), (2, Decimal("20.25"))]


def test_upsert_updates_existing_rows_and_inserts_new_rows(spark):
    target_df = make_df(
        spark, "id int, text string", [(None, "old"), (1, "old"), (2, "old")]
    )
    source_df = make_df(
        spark, "id int, text string", [(None, "new"), (2, "new"), (3, "new")]
    )
    assert collect_sorted_rows(upsert("id")(target_df, source_df)) == [
        (None, "new"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_long_interval_merges_with_intervals_in_later_slices(spark, either_plan):
    short_intervals = [(1, start, start + 1) for start in range(0, 300, 3)]
    intervals_df = make_df(
        spark,
        "key int, a int, b int",
        [*short_intervals, (1, 31, 240), (2, 5, 5), (2, 5, 9)],
    )
    merged_df = with_merged_interval_start(intervals_df, ["key"], "a", "b", "chain")
    for key, start, _, merged_start in collect_rows(merged_df):
        assert merged_start == (30 if key == 1 and 30 <= start <= 240 else start)


def test_new_session_starts_only_when_gap_is_exceeded(spark, either_plan):
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    rng = random.Random(2)
    deltas = [
        rng.choice([0 * gap, epsilon, gap - epsilon, gap, gap + epsilon])
        for _ in range(200)
    ]
    event_time = session_start = datetime(1969, 12, 30)
    expected = [(event_time, session_start)]
    for delta in deltas:
        event_time += delta
        session_start = event_time if delta > gap else session_start
        expected.append((event_time, session_start))
    events_df = make_df(
        spark,
        "key int, at timestamp_ntz",
        [(1, event_time) for event_time, _ in expected],
    )
    assert (
        collect_sorted_rows(
            with_session_start(events_df, "key", "at", gap, "start"), "at", "start"
        )
        == expected
    )


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_pair_counts_are_exact_with_large_baskets(spark, min_shared):
    rng = random.Random(4)
    sizes = [60, 35, 35, 9, *(rng.randint(1, 6) for _ in range(50))]
    baskets = [sorted(rng.sample(range(70), size)) for size in sizes]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(items, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    basket_items_df = make_df(spark, "b int, i int", rows)
    pair_counts_df = shared_baskets(
        basket_items_df, ["b"], "i", min_shared, max_small_basket=5
    )
    assert collect_sorted_rows(pair_counts_df) == sorted(expected)


def test_single_large_basket_does_not_cause_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr("0 AS b", "id AS i")
    basket_items_df = large_basket_df.union(
        make_df(spark, "b int, i bigint", [(1, 7), (1, 9)])
    )
    assert collect_sorted_rows(
        shared_baskets(basket_items_df, ["b"], "i", min_shared=2)
    ) == [(7, 9, 2, 2, 2)]


def test_connected_components_handle_long_paths_and_hot_link_keys(spark):
    path_nodes = random.Random(6).sample(range(1_000, 9_000), 400)
    rows = [
        (node, link)
        for link, pair in enumerate(itertools.pairwise(path_nodes))
        for node in pair
    ]
    rows += [(node, -1) for node in range(10, 900)] + [
        (1, -2),
        (1, -2),
        (2, None),
        (3, None),
    ]
    components_df = connected_components(
        make_df(spark, "n bigint, l bigint", rows), "n", "l"
    )
    expected = [(node, 10, 890) for node in range(10, 900)]
    expected += [(node, min(path_nodes), 400) for node in sorted(path_nodes)]
    assert (
        collect_sorted_rows(components_df, "n", "cluster_id", "cluster_size")
        == expected
    )


def test_pagerank_is_unchanged_by_splitting_high_degree_node(spark):
    rng = random.Random(9)
    edges = {
        (a, b): rng.randint(1, 5) for a in range(30) for b in {0, rng.randrange(6)}
    }
    adjacency = defaultdict(dict)
    for (a, b), weight in edges.items():
        adjacency[True, a][False, b] = adjacency[False, b][True, a] = weight
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(7):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(
                scores[n] * w / sum(adjacency[n].values())
                for n, w in neighbours.items()
            )
            for node, neighbours in adjacency.items()
        }
    edges_df = make_df(
        spark, "a int, b int, w int", [(*pair, w) for pair, w in edges.items()]
    )
    pagerank_df = bipartite_pagerank(
        edges_df, "a", "b", "w", iterations=7, damping=0.85, links_per_part=4
    )
    assert {
        (is_left, node): score for is_left, node, score in collect_rows(pagerank_df)
    } == pytest.approx(scores)


def test_frequent_values_stay_within_error_bound_when_sketch_overflows(spark):
    df = spark.range(300_000, numPartitions=12).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN -2 WHEN id % 30 > 2 THEN id END AS key"
    )
    heavy_hitters = collect_sorted_rows(frequent_values(df, "key", min_share=0.02))
    assert [(value, total) for value, _, total in heavy_hitters] == [
        (-2, 290_000),
        (-1, 290_000),
    ]
    assert [row[1] for row in heavy_hitters] == pytest.approx(
        [10_000, 100_000], abs=0.005 * 290_000
    )


def test_percentiles_stay_within_error_bound_when_sketch_overflows(spark):
    ids_df = spark.range(1_000_000, numPartitions=12)
    df = ids_df.selectExpr("1 AS key", "id * 7 % 1000000 AS value")
    estimates_df = approx_percentiles(df, ["key"], "value", [10, 50, 99])
    assert set(collect_column(estimates_df, "count")) == {1_000_000}
    expected = {10: 100_000, 50: 500_000, 99: 990_000}
    assert dict(collect_rows(estimates_df, "level", "estimate")) == pytest.approx(
        expected, abs=2_500
    )


def test_additive_models_recover_known_effects(spark, either_plan):
    feature_combinations = [(a, b) for a in (1, 2) for b in ("x", None)]
    rows = [
        (a, b, 100.0 * a * (1.5 if b else 1), n < 30 * a)
        for a, b in feature_combinations
        for n in range(100)
    ]
    train_df = make_df(spark, "a int, b string, amount double, event boolean", rows)
    test_df = make_df(spark, "a int, b string", [(1, None), (2, "x"), (3, "unseen")])

    amounts_df = AdditiveModel.fit(train_df, "amount", ["a", "b"], AMOUNT, 0.0).predict(
        test_df, "y"
    )
    assert [y for *_, y in collect_sorted_rows(amounts_df)] == pytest.approx(
        [100, 300, 100 * 3**0.5]
    )
    probabilities_df = AdditiveModel.fit(train_df, "event", ["a"], CHANCE, 0.0).predict(
        test_df, "y"
    )
    assert [y for *_, y in collect_sorted_rows(probabilities_df)] == pytest.approx(
        [0.3, 0.6, 0.45], abs=0.01
    )
