"""Compare the distributed operators with plain window and brute-force results, using large-input query plans."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, get_physical_plan, rows_of
from tillhouse.operators.dedup import filter_new_rows
from tillhouse.operators.graphs import (
    connected_components,
    longest_path_depths,
    shortest_paths,
)
from tillhouse.operators.intervals import merge_intervals
from tillhouse.operators.joins import as_of_join, many_to_many_join, salted_join
from tillhouse.operators.merge import add, prefer_new, upsert
from tillhouse.operators.pairs import count_cooccurrences, find_frequent_pairs
from tillhouse.operators.ranking import compute_exact_percentiles, add_ranks, add_ntiles
from tillhouse.operators.running import (
    RANGE_BUCKET_COL,
    bucket_by_range,
    bucket_by_value,
    add_preceding_aggregates,
    add_row_numbers,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_bigint_df(spark, column_names: str, rows):
    return make_df(spark, dict.fromkeys(column_names.split(), "bigint"), rows)


def make_skewed_df(spark, count=400):
    """Build a DataFrame of id, key and value with one hot key and many tied values."""
    rng = random.Random(count)
    rows = [
        (
            n,
            rng.choice([0, 0, 1, rng.randrange(30)]),
            rng.choice([1, rng.randint(-40, 40)]),
        )
        for n in range(count)
    ]
    return make_bigint_df(spark, "id key value", rows)


@pytest.mark.parametrize("within", [[], ["key"]])
@pytest.mark.parametrize("by_value", [False, True])
def test_running_aggregates_match_window_functions(spark, within, by_value):
    df = make_skewed_df(spark)
    bucketed_df = (
        bucket_by_value(df, F.col("id"), 7)
        if by_value
        else bucket_by_range(df, [*within, "id"])
    )
    value = F.col("value")
    result_df = add_preceding_aggregates(
        bucketed_df,
        ["id"],
        {"sum": value},
        {"max": value},
        within,
        totals={"all": "sum"},
    )
    window = Window.partitionBy(*within)
    preceding = window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    aggregates = (
        F.zeroifnull(F.sum(value).over(preceding)),
        F.max(value).over(preceding),
        F.sum(value).over(window),
    )
    assert_same_rows(
        rows_of(result_df, "id", "sum", "max", "all"),
        df.select("id", *aggregates).collect(),
    )


def test_row_numbers_match_window_function(spark):
    df = make_skewed_df(spark)
    order_by = [F.desc("value"), F.col("id")]
    expected_df = df.withColumn(
        "number", F.row_number().over(Window.orderBy(*order_by))
    )
    assert_same_rows(
        add_row_numbers(df, order_by, "number").collect(), expected_df.collect()
    )


def test_hot_key_spans_multiple_range_buckets(spark):
    bucketed_df = bucket_by_range(make_skewed_df(spark), ["key", "id"])
    assert bucketed_df.filter("key = 0").select(RANGE_BUCKET_COL).distinct().count() > 2


@pytest.mark.parametrize("count", [0, 1, 3, 5, 403])
def test_ranks_and_ntiles_match_window_functions(spark, count):
    df = make_skewed_df(spark, count)
    result_df = add_ranks(
        add_ntiles(df, "id", {"t1": "value", "t2": "key"}, 5),
        {"r1": "value", "r2": "key"},
    )
    expected_df = df.select(
        "id",
        *(F.ntile(5).over(Window.orderBy(name, "id")) for name in ("value", "key")),
        *(F.rank().over(Window.orderBy(F.desc(name))) for name in ("value", "key")),
    )
    assert_same_rows(
        rows_of(result_df, "id", "t1", "t2", "r1", "r2"), expected_df.collect()
    )


def test_percentiles_are_exact_across_range_buckets(spark):
    df = make_skewed_df(spark).withColumn("value", F.col("value") * 10_000)
    values = defaultdict(list)
    for key, value in rows_of(df, "key", "value"):
        values[key].append(value)
    expected = [
        (key, len(v), *(v[-(-len(v) * p // 100) - 1] for p in (50, 95, 100)))
        for key, v in values.items()
    ]
    assert_same_rows(
        compute_exact_percentiles(
            df, ["key"], "value", {"a": 50, "b": 95, "c": 100}
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    df = make_skewed_df(spark).withColumn("key", F.nullif(F.col("key"), F.lit(1)))
    lookup_df = make_df(
        spark,
        {"key": "int", "label": "string"},
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (99, "e")],
    )
    salted_df = salted_join(df, lookup_df, ["key"], "id", how, rows_per_task=20)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df.collect(), df.join(lookup_df, "key", how).collect())


def test_salted_join_spreads_hot_key_across_partitions(spark):
    joined_df = salted_join(
        make_skewed_df(spark),
        make_bigint_df(spark, "key", [(0,)]),
        ["key"],
        "id",
        rows_per_task=20,
    )
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 2


def test_salted_join_splits_every_hot_key(spark):
    df = spark.range(300 * 200).selectExpr("id", "id % 300 AS key")
    joined_df = salted_join(
        df, spark.range(300).toDF("key"), ["key"], "id", rows_per_task=20
    )
    is_split_df = (
        joined_df.select("key", F.spark_partition_id().alias("task"))
        .groupBy("key")
        .agg(F.count_distinct("task") > 1)
    )
    assert rows_of(is_split_df) == [(key, True) for key in range(300)]


def test_many_to_many_join_splits_hot_key_by_output_size(spark):
    left_df, right_df = (
        spark.range(40).selectExpr(f"id AS {side}", "IF(id < 30, 0, id) AS key")
        for side in "ab"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"], "a", rows_per_task=100)
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key").collect())
    assert (
        len(
            {
                row.task
                for row in joined_df.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
                if row.key == 0
            }
        )
        > 2
    )


@pytest.mark.parametrize("stored_rows", [6, 5000])
def test_filter_new_rows_matches_anti_join(spark, stored_rows):
    incoming_df = make_bigint_df(
        spark, "key value", [(-1, 1), (-1, 2), (2, 3), (None, 4)]
    )
    stored_df = spark.range(stored_rows).selectExpr("nullif(id DIV 2, 0) AS key")
    assert rows_of(filter_new_rows(incoming_df, stored_df, ["key"])) == [
        (None, 4),
        (-1, 1),
        (-1, 2),
    ]


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    rng = random.Random(5)
    left_rows, right_rows = (
        [
            (n, rng.choice([0, 0, 1, 2, None]), rng.choice([None, *range(25)]))
            for n in range(count)
        ]
        for count in (200, 60)
    )

    def find_latest_match(key, time):
        candidates = [
            (t, n)
            for n, k, t in right_rows
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    joined_df = as_of_join(
        make_bigint_df(spark, "id key at", left_rows),
        make_bigint_df(spark, "n key t", right_rows),
        ["key"],
        "at",
        ["t", "n"],
    )
    assert_same_rows(
        rows_of(joined_df, "id", "match.n"),
        [(n, find_latest_match(key, time)) for n, key, time in left_rows],
    )


def test_intervals_merge_transitively(spark):
    rng = random.Random(6)
    starts = [(rng.randrange(2), rng.randrange(900)) for _ in range(250)]
    intervals = [
        (key, start, start + rng.choice([0, 1, 3, 8]), 1) for key, start in starts
    ] + [(0, 100, 600, 1)]
    expected = []
    for key, start, end, _ in sorted(intervals):
        previous = expected[-1] if expected and expected[-1][0] == key else None
        if previous and start - 2 <= previous[2]:
            previous[2:4] = max(end, previous[2]), previous[3] + 1
        else:
            expected.append([key, start, end, 1, previous[2] if previous else None])
    merged_df = merge_intervals(
        make_bigint_df(spark, "key low high n", intervals),
        ["key"],
        "low",
        "high",
        F.lit(2),
        ["n"],
    )
    assert_same_rows(merged_df.collect(), expected)


def test_upsert_updates_existing_keys_and_inserts_new_keys(spark):
    target_df = make_bigint_df(
        spark, "key sum latest kept", [(1, 10, 1, 7), (2, None, 2, 8), (3, 30, 3, 9)]
    )
    changes_df = make_bigint_df(
        spark, "key sum latest", [(2, 5, None), (3, 5, 33), (4, 5, 44)]
    )
    merged_df = upsert(
        target_df, changes_df, ["key"], {"sum": add, "latest": prefer_new}
    )
    assert rows_of(merged_df) == [
        (1, 10, 1, 7),
        (2, 5, 2, 8),
        (3, 35, 33, 9),
        (4, 5, 44, None),
    ]


@pytest.mark.parametrize("min_support", [1, 2, 5])
def test_pair_counts_are_exact_when_baskets_are_deferred_or_split_into_blocks(
    spark, min_support
):
    rng = random.Random(min_support)
    baskets = [
        rng.sample(range(40), size)
        for size in [40, 30, 30, 25, 25, 20, 12, 9, *[4, 3, 2, 1] * 15]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_support
    ]
    basket_items_df = make_bigint_df(
        spark,
        "basket item",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    assert_same_rows(
        find_frequent_pairs(basket_items_df, min_support, oversized=8).collect(),
        expected,
    )


def test_generated_pairs_are_counted_and_filtered_without_shuffle(spark):
    basket_items_df = spark.range(99).selectExpr("id % 5 AS basket_id", "id AS item_id")
    plan_tree = get_physical_plan(count_cooccurrences(basket_items_df, 2)).split(
        "\n\n"
    )[0]
    assert "Exchange" not in plan_tree[: plan_tree.rindex("Generate")]


@pytest.mark.parametrize("giants", [1, 4])
def test_full_catalog_basket_is_not_exploded_into_pairs(spark, giants):
    catalog_df = spark.range(60_000).toDF("item")
    two_item_baskets_df = catalog_df.selectExpr(
        f"explode(sequence(item DIV 2 * 4, item DIV 2 * 4 + {4 - giants}))", "item"
    )
    oversized_baskets_df = catalog_df.selectExpr(
        f"explode(sequence(-{giants}, -1))", "item"
    )
    pairs_df = find_frequent_pairs(
        two_item_baskets_df.union(oversized_baskets_df).toDF("basket", "item"), 5
    )
    assert rows_of(pairs_df.groupBy("support").count()) == [(5, 30_000)]


def random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple]:
    """Generate mostly forward edges, plus a few cycles, a long chain, a self-loop and an edge with a null target."""
    rng = random.Random(seed)
    edges = [
        tuple(sorted(rng.choices(range(num_nodes), k=2), reverse=rng.random() < 0.1))
        for _ in range(num_edges)
    ]
    chain = rng.sample(range(1000, 2000), 70)
    return [
        *edges,
        *zip(chain, chain[1:]),
        (500, 501),
        (501, 500),
        (501, 502),
        (600, 600),
        (700, None),
    ]


def bfs_distances(edges) -> dict[tuple, int]:
    """Compute distances by breadth-first search from every node. A node on a cycle is reachable from itself."""
    successors = defaultdict(set)
    for source, target in edges:
        if None not in (source, target) and source != target:
            successors[source].add(target)
    distances = {}
    for start in list(successors):
        frontier, hops = {start}, 0
        while frontier:
            hops += 1
            frontier = {
                target
                for node in frontier
                for target in successors[node]
                if (start, target) not in distances
            }
            distances |= {(start, target): hops for target in frontier}
    return distances


def test_shortest_paths_have_no_depth_limit(spark):
    edges = random_edges(1, 40, 70)
    expected = [
        (source, target, hops)
        for (source, target), hops in bfs_distances(edges).items()
        if source != target
    ]
    assert_same_rows(
        shortest_paths(make_bigint_df(spark, "source target", edges)).collect(),
        expected,
    )


def test_depths_use_longest_path_and_are_null_when_reachable_from_cycle(spark):
    edges = random_edges(2, 60, 110)
    distances = bfs_distances(edges)
    reachable_from_cycle = {
        target for source, target in distances if (source, source) in distances
    }
    depths = {node: 0 for edge in edges for node in edge if node is not None}
    for _ in depths:
        for (source, target), hops in distances.items():
            if hops == 1:
                depths[target] = max(depths[target], depths[source] + 1)
    expected = [
        (node, None if node in reachable_from_cycle else depth)
        for node, depth in depths.items()
    ]
    assert_same_rows(
        longest_path_depths(make_bigint_df(spark, "source target", edges)).collect(),
        expected,
    )


def test_connected_components_use_minimum_node_as_id(spark):
    edges = random_edges(3, 120, 70)
    component_ids = {}
    for node, other in bfs_distances([*edges, *(edge[::-1] for edge in edges)]):
        component_ids[node] = min(component_ids.get(node, node), other)
    expected = [(node, root) for node, root in component_ids.items() if node != root]
    assert_same_rows(
        connected_components(make_bigint_df(spark, "source target", edges)).collect(),
        expected,
    )
