"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from starcart.operators.frames import fingerprint
from starcart.operators.graphs import connected_components, page_rank
from starcart.operators.intervals import compute_max_value_timeline
from starcart.operators.itemsets import frequent_itemsets
from starcart.operators.joins import join_many_to_many, lookup_join
from starcart.operators.markov import compute_success_before_return
from starcart.operators.numbering import with_row_numbers
from starcart.operators.timeline import (
    SliceConfig,
    nearest,
    with_neighbour,
    with_sorted_neighbour,
)
from tests.support import assert_same_rows, make_df

TIMESTAMPED_SCHEMA = "key string, time bigint, tag int"


@pytest.fixture(
    params=[0, 1, 3], ids=["no key sliced", "one key sliced", "all keys sliced"]
)
def slicing(request):
    return SliceConfig(length=7, busy_rows=0, max_keys=request.param)


def generate_timestamped_rows(seed, count):
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "cold", None]),
            rng.randrange(-60, 60),
            rng.randrange(3),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("ties", [False, True])
@pytest.mark.parametrize("forward", [False, True])
def test_neighbours_are_found_across_slices(spark, slicing, forward, ties):
    unique_rows = {
        row if ties else row[:2]: row for row in generate_timestamped_rows(1, 80)
    }
    rows = sorted(
        unique_rows.values(), key=lambda row: (str(row[0]), row[1:]), reverse=forward
    )
    expected = []
    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        for previous, row in itertools.pairwise([None, *group]):
            expected.append((*row, previous[1] if previous and previous[2] else None))

    value = F.when(F.col("tag") > 0, F.col("time"))
    add_neighbour, order_by = (
        (with_sorted_neighbour, ["time", "tag"]) if ties else (with_neighbour, "time")
    )
    assert_same_rows(
        add_neighbour(
            make_df(spark, rows, TIMESTAMPED_SCHEMA),
            ["key"],
            order_by,
            "other",
            value,
            forward,
            slicing,
        ),
        expected,
    )


@pytest.mark.parametrize("within", [None, 9])
@pytest.mark.parametrize("forward", [False, True])
def test_nearest_finds_as_of_matches_across_slices(spark, slicing, forward, within):
    left, right = generate_timestamped_rows(2, 200), generate_timestamped_rows(3, 40)
    expected = []
    for key, time in {row[:2] for row in left if row[0]}:
        candidates = [
            (right_time - time if forward else time - right_time, tag, right_time)
            for right_key, right_time, tag in right
            if right_key == key
        ]
        if matches := [
            candidate
            for candidate in candidates
            if 0 <= candidate[0] <= (within or 999)
        ]:
            _, tag, right_time = min(matches)
            expected.append((key, time, (right_time, tag)))

    left, right = make_df(spark, left, TIMESTAMPED_SCHEMA), make_df(
        spark, right, TIMESTAMPED_SCHEMA
    )
    assert_same_rows(
        nearest(left, right, ["key"], "time", forward, within, slicing), expected
    )


def test_max_value_timeline_resolves_overlapping_intervals(spark):
    rng = random.Random(4)
    starts = [rng.randrange(-500, 500) for _ in range(60)]
    intervals = [
        (
            rng.choice("ab"),
            start,
            None if interval_id % 29 == 0 else start + rng.choice([0, 1, 30, 300]),
            interval_id,
        )
        for interval_id, start in enumerate(starts)
    ]
    boundaries = {(key, start) for key, start, _, _ in intervals}
    boundaries |= {(key, end + 1) for key, _, end, _ in intervals if end is not None}

    def get_max_active_id(key, time):
        started = [
            (end, interval_id)
            for interval_key, start, end, interval_id in intervals
            if interval_key == key and start <= time
        ]
        return max(
            (interval_id for end, interval_id in started if end is None or time <= end),
            default=None,
        )

    intervals_df = make_df(
        spark, intervals, "key string, start bigint, end bigint, id int"
    )
    expected = [(key, time, get_max_active_id(key, time)) for key, time in boundaries]
    assert_same_rows(
        compute_max_value_timeline(intervals_df, ["key"], "start", "end", "id"),
        expected,
    )


def test_row_numbers_follow_sort_order_across_files_and_splits(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "70",
            "spark.sql.files.maxPartitionBytes": "400",
        }
    )
    numbered_df = with_row_numbers(
        spark.range(1000).orderBy(F.desc("id")), "number", start=5
    )
    assert_same_rows(numbered_df, [(1004 - value, value) for value in range(1000)])


def test_lookup_join_allows_aqe_skew_join_between_aggregations(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "50",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 1000)")
    )
    totals_df = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("count")))
    )
    assert len(totals_df.collect()) == 1000
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_many_to_many_matches_builtin_join(spark, how):
    left_df = make_df(
        spark,
        [(key, 1) for key in ["hot"] * 9 + ["cold", "lone", None]],
        "key string, a int",
    )
    right_df = make_df(
        spark,
        zip(["hot"] * 25 + ["cold", None], itertools.count()),
        "key string, b int",
    )
    assert_same_rows(
        join_many_to_many(left_df, right_df, ["key"], how, lane_rows=2),
        left_df.join(right_df, "key", how),
    )


@pytest.mark.parametrize(
    ("needed", "large", "giants"),
    [(1, 5, 3), (2, 5, 2), (3, 3, 99), (4, 5, 3), (3, 100, 3)],
)
def test_frequent_itemsets_are_exact_with_oversized_baskets(
    spark, needed, large, giants
):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(14), size)
        for size in [14, 12, 9, *(rng.randint(1, 5) for _ in range(30))]
    ]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in itertools.combinations(sorted(basket), size)
    )
    basket_items = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    itemsets_df = frequent_itemsets(
        make_df(spark, basket_items, "basket string, item int"),
        needed,
        4,
        large,
        giants,
    )
    assert_same_rows(
        itemsets_df,
        [
            (itemset, count)
            for itemset, count in support_counts.items()
            if count >= needed
        ],
    )


def test_basket_with_every_item_avoids_combinatorial_explosion(spark):
    full_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    pair_baskets_df = spark.range(6).selectExpr("id DIV 2 AS basket", "id % 4 AS item")
    assert_same_rows(
        frequent_itemsets(full_basket_df.union(pair_baskets_df), 2),
        [([0, 1], 3), ([2, 3], 2)],
    )


@pytest.mark.parametrize("needed", [2, 3])
def test_oversized_baskets_of_frequent_items_avoid_combinatorial_explosion(
    spark, needed
):
    oversized_df = spark.range(150_000).selectExpr(
        "-1 - id DIV 50000 AS basket", "id AS item"
    )
    single_item_df = spark.range(300_000).selectExpr("id AS basket", "id DIV 2 AS item")
    shared_items_df = make_df(
        spark, itertools.product([-2, -3], [0, 1]), "basket long, item long"
    )
    assert_same_rows(
        frequent_itemsets(
            oversized_df.union(single_item_df).union(shared_items_df), needed
        ),
        [([0, 1], 3)],
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(6).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((230, leaf) for leaf in range(200, 230)),
        (300, 300),
        (201, 230),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 231)
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a int, b int")), expected
    )


def test_page_rank_handles_dangling_node_and_closed_cycle(spark):
    edges = [
        (0, 1, 5),
        (0, 2, 1),
        (1, 0, 2),
        (1, 3, 1),
        (3, 4, 1),
        (4, 3, 7),
        (5, 0, 1),
    ]
    transition_matrix = np.zeros((6, 6))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight
    transition_matrix[2] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(6) - 0.85 * transition_matrix.T, np.full(6, 0.15 / 6)
    )

    ranks_df = page_rank(
        make_df(spark, edges, "source int, target int, weight bigint"), tolerance=1e-4
    )
    assert (
        np.abs(
            [row.score for row in ranks_df.orderBy("node").collect()] - expected
        ).sum()
        <= 1e-4
    )


def test_markov_solution_is_independent_of_block_size(spark):
    transitions = [
        ("a", "a", False, 1),
        ("a", "b", False, 2),
        ("a", None, True, 9),
        ("b", "a", False, 1),
    ]
    transitions += [
        ("b", "c", False, 1),
        ("b", None, False, 20),
        ("b", None, True, 3),
        ("c", None, False, 1),
    ]
    transitions = make_df(
        spark, transitions, "state string, next string, success boolean, weight bigint"
    )
    probabilities = dict(compute_success_before_return(transitions).collect())
    assert probabilities == pytest.approx(
        {"a": 9 / 12 + 2 / 12 * 3 / 25, "b": 3 / 25 + 1 / 25 * 9 / 11, "c": 0}
    )
    assert dict(
        compute_success_before_return(transitions, block_states=1).collect()
    ) == pytest.approx(probabilities)


def test_large_markov_chain_with_high_probability_cycles_is_solved_exactly(spark):
    rng, num_states = np.random.default_rng(7), 2_500
    weights = np.zeros((num_states, num_states))
    terminal_weights = rng.integers(0, 2, (num_states, 2)) + [1, 0]
    np.add.at(
        weights,
        (rng.integers(num_states, size=9_000), rng.zipf(1.2, 9_000) % num_states),
        1,
    )
    weights[5, 5] = weights[6, 7] = weights[7, 6] = 999_999
    total_weights = weights.sum(axis=1) + terminal_weights.sum(axis=1)
    fundamental_matrix = np.linalg.inv(
        np.eye(num_states) - weights / total_weights[:, None]
    )
    expected = (
        fundamental_matrix
        @ (terminal_weights[:, 1] / total_weights)
        / fundamental_matrix.diagonal()
    )

    transitions = [
        (str(state), str(target), False, int(weights[state, target]))
        for state, target in np.argwhere(weights)
    ]
    transitions += [
        (str(state), None, bool(success), int(terminal_weights[state, success]))
        for state, success in np.argwhere(terminal_weights)
    ]
    result_df = compute_success_before_return(
        make_df(
            spark,
            transitions,
            "state string, next string, success boolean, weight bigint",
        )
    )
    assert {
        int(state): probability for state, probability in result_df.collect()
    } == pytest.approx(dict(enumerate(expected)))


def test_no_task_loads_entire_markov_chain_or_all_hub_states(spark, monkeypatch):
    rng = np.random.default_rng(8)
    num_hubs = 60
    num_states = 200
    weights = np.zeros((num_states, num_states))
    terminal_weights = rng.integers(1, 4, (num_states, 2))
    weights[:num_hubs, :num_hubs] = rng.integers(1, 9, (num_hubs, num_hubs))
    for state in range(num_hubs, num_states, 2):
        weights[rng.integers(num_hubs), state] = weights[state, state + 1] = weights[
            state + 1, rng.integers(num_hubs)
        ] = 5
    total_weights = weights.sum(axis=1) + terminal_weights.sum(axis=1)
    fundamental_matrix = np.linalg.inv(
        np.eye(num_states) - weights / total_weights[:, None]
    )
    expected = (
        fundamental_matrix
        @ (terminal_weights[:, 1] / total_weights)
        / fundamental_matrix.diagonal()
    )
    original_apply = GroupedData.applyInArrow

    def apply_with_group_size_limit(groups, function, schema):
        def check_size_and_apply(key, table):
            if len(table) > num_hubs**2 / 2:
                raise MemoryError(f"a task holds {len(table)} rows")
            return function(key, table)

        return original_apply(groups, check_size_and_apply, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_with_group_size_limit)
    transitions = [
        (str(state), str(target), False, int(weights[state, target]))
        for state, target in np.argwhere(weights)
    ]
    transitions += [
        (str(state), None, bool(success), int(terminal_weights[state, success]))
        for state, success in np.argwhere(terminal_weights)
    ]
    transitions = make_df(
        spark, transitions, "state string, next string, success boolean, weight bigint"
    )
    result_df = compute_success_before_return(transitions, block_states=20)
    assert {
        int(state): probability for state, probability in result_df.collect()
    } == pytest.approx(dict(enumerate(expected)))


def test_fingerprint_ignores_order_but_not_content(spark):
    def compute_fingerprint(rows):
        return fingerprint(make_df(spark, rows, "a string, b string"))

    rows = [("x", None), ("y", "")]
    assert compute_fingerprint(rows) == compute_fingerprint(rows[::-1])
    assert (
        len(
            {
                compute_fingerprint(variant)
                for variant in (rows, rows * 2, [(None, "x"), ("y", "")], [])
            }
        )
        == 4
    )
