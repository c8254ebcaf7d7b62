"""Absorption probabilities of a Markov chain defined by transition counts.

The probabilities come from the inverse of the chain's linear system. Low-degree states are eliminated in rounds by
joining their incoming and outgoing transitions, which preserves the inverse entries of the remaining states. The
system of the remaining hub states is inverted in tiles. Back-substitution then processes the rounds in reverse, and
needs only the entries that correspond to transitions (Erisman and Tinney, "On Computing Certain Elements of the
Inverse of a Sparse Matrix", 1975). The cost depends on the number of distinct transitions, not on path length.

Each inverse entry is a `value` keyed by `start` and `goal`: the expected number of visits to the goal per unit of
its weight. For a null goal, it is the success probability.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starcart.operators.frames import union_all
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Eliminating a state costs in-degree * out-degree; above this limit, solving the linear system is cheaper.
_MAX_ELIMINATION_ROUNDS = 1_000
# Each round rewrites all transitions, so it must eliminate at least this fraction of states to be worthwhile.
_MIN_ELIMINATION_FRACTION = 0.02
_TILE_ROW_SCHEMA = "row int, column int, line int, values array<double>"


def compute_success_before_return(
    transitions: DataFrame, block_states: int = 1_000
) -> DataFrame:
    """Return the probability (`chance`) that a walk from each `state` succeeds before revisiting that state.

    `transitions` has a `weight` for each `state` and `next` state, both strings. A null `next` ends the walk, with
    the outcome given by `success`. Termination must be reachable from every state, which holds for counts taken from
    finite paths. Regardless of chain size, a task holds at most four square tiles of about `block_states` states per side.
    """
    totals = transitions.groupBy("state").agg(F.sum("weight").alias("total"))
    chain = _aggregate_transitions(transitions)
    state_count = totals.count()
    elimination_rounds = []
    while state_count > block_states:
        states_to_eliminate = materialize(_select_states_to_eliminate(chain))
        elimination_count = states_to_eliminate.count()
        if elimination_count < _MIN_ELIMINATION_FRACTION * state_count:
            break
        chain, two_hop_paths = _eliminate_states(chain, states_to_eliminate)
        elimination_rounds.append(two_hop_paths)
        state_count -= elimination_count
    inverse = _compute_hub_entries(
        chain, blocks=max(math.ceil(state_count / block_states), 1)
    )
    for two_hop_paths in reversed(elimination_rounds):
        inverse = inverse.unionByName(
            _compute_eliminated_entries(two_hop_paths, inverse)
        )

    goal, value = F.col("goal"), F.col("value")
    solution = inverse.groupBy(F.col("start").alias("state")).agg(
        F.max(F.when(goal.isNull(), value)).alias("won"),
        F.max(F.when(goal == F.col("start"), value)).alias("visits"),
    )
    probability = F.col("won") / (F.col("visits") * F.col("total"))
    return totals.join(solution, "state").select(
        "state", F.greatest(F.least(probability, F.lit(1)), F.lit(0)).alias("chance")
    )


def _aggregate_transitions(transitions: DataFrame) -> DataFrame:
    """Sum the weights of each distinct transition, excluding self-loops.

    Summing outgoing weights avoids the precision loss of subtracting self-loop weights from the total.
    """
    is_success = (F.isnull("next") & F.col("success").eqNullSafe(True)).alias("success")
    outgoing = transitions.filter("NOT state <=> next").groupBy(
        "state", "next", is_success
    )
    return materialize(outgoing.agg(F.sum("weight").cast("double").alias("weight")))


def _select_states_to_eliminate(chain: DataFrame) -> DataFrame:
    """Return low-degree states (`via`) cheaper to eliminate than any neighbour, with their outgoing weight (`leaving`)."""
    endpoints = [
        chain.selectExpr("state AS via", "weight"),
        chain.filter("next IS NOT NULL").selectExpr("next AS via"),
    ]
    cost = F.count("weight") * F.count_if(F.isnull("weight"))
    states = (
        union_all(endpoints)
        .groupBy("via")
        .agg(cost.alias("cost"), F.sum("weight").alias("leaving"))
    )
    candidates = materialize(states.filter(F.col("cost") <= _MAX_ELIMINATION_ROUNDS))
    for endpoint in ("state", "next"):
        rank = F.struct("cost", F.xxhash64("via"), "via").alias(f"{endpoint}_rank")
        chain = lookup_join(
            chain,
            candidates.select(F.col("via").alias(endpoint), rank),
            [endpoint],
            "inner",
        )
    higher_cost_states = chain.select(
        F.greatest("state_rank", "next_rank")["via"].alias("via")
    )
    return candidates.join(higher_cost_states, "via", "left_anti").drop("cost")


def _eliminate_states(
    chain: DataFrame, states_to_eliminate: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the reduced chain and the two-hop paths (`state` -> `via` -> `next`) through the eliminated states.

    Each eliminated state also gets a zero-weight transition from the null state, used later to compute its
    success probability.
    """
    incoming = lookup_join(
        chain.selectExpr("state", "next AS via", "weight"),
        states_to_eliminate,
        ["via"],
        "left_semi",
    )
    outgoing = lookup_join(
        chain.withColumnRenamed("state", "via"), states_to_eliminate, ["via"], "inner"
    )
    outgoing = outgoing.withColumn("share", F.col("weight") / F.col("leaving")).drop(
        "weight"
    )
    two_hop_paths = materialize(
        union_all(
            [incoming, states_to_eliminate.selectExpr("via", "0D AS weight")]
        ).join(outgoing, "via")
    )
    for endpoint in ("state", "next"):
        chain = lookup_join(
            chain,
            states_to_eliminate.select(F.col("via").alias(endpoint)),
            [endpoint],
            "left_anti",
        )
    shortcuts = two_hop_paths.filter("state IS NOT NULL").selectExpr(
        "state", "next", "success", "weight * share AS weight"
    )
    return _aggregate_transitions(chain.unionByName(shortcuts)), two_hop_paths


def _compute_eliminated_entries(
    two_hop_paths: DataFrame, inverse: DataFrame
) -> DataFrame:
    """Back-substitute the inverse entries of eliminated states, using each path's `next` -> `state` entry."""
    reverse_entries = inverse.filter("start IS NOT NULL").selectExpr(
        "start AS next", "goal AS state", "value"
    )
    terminal_value = F.expr("CAST(success AND state IS NULL AS double)")
    joined = lookup_join(
        two_hop_paths, reverse_entries, ["next", "state"], nulls_match=True
    )
    terms = joined.withColumn("back", F.coalesce("value", terminal_value)).selectExpr(
        """stack(3,
            via, state, share * back,
            next, via, back * weight / leaving,
            via, via, share * IF(state IS NULL, 1D, back * weight) / leaving
        ) AS (start, goal, value)"""
    )
    return materialize(
        terms.filter("start IS NOT NULL")
        .groupBy("start", "goal")
        .agg(F.sum("value").alias("value"))
    )


def _compute_hub_entries(chain: DataFrame, blocks: int) -> DataFrame:
    """Compute the inverse entries from each state to itself, to its predecessors and to success (the null state)."""
    success = chain.sparkSession.range(1, numPartitions=1).selectExpr("1D AS value")
    states = union_all(
        [chain.groupBy("state").agg(F.sum("weight").alias("value")), success]
    )
    states = states.withColumn(
        "block", F.pmod(F.xxhash64("state"), F.lit(blocks)).cast("int")
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy("block").orderBy("state")) - 1
    )
    states = materialize(states.withColumn("place", index_in_block))

    def with_tile_coordinates(pairs: DataFrame) -> DataFrame:
        for col_names in (("start", "row", "line"), ("goal", "column", "place")):
            pairs = lookup_join(
                pairs,
                states.select("state", "block", "place").toDF(*col_names),
                col_names[:1],
                nulls_match=True,
            )
        return pairs

    diagonal = states.selectExpr("state AS start", "state AS goal", "value")
    off_diagonal = chain.filter("next IS NOT NULL OR success").selectExpr(
        "state AS start", "next AS goal", "-weight AS value"
    )
    tiles = _build_tiles(
        with_tile_coordinates(diagonal.unionByName(off_diagonal)),
        blocks,
        side=states.agg(F.max("place")).first()[0] + 1,
    )
    for pivot in range(blocks):
        tiles = materialize(_apply_block_pivot(tiles, blocks, pivot))
    reverse_pairs = chain.filter("next IS NOT NULL").selectExpr(
        "next AS start", "state AS goal"
    )
    required_entries = with_tile_coordinates(
        union_all([reverse_pairs, diagonal.drop("value"), diagonal.select("start")])
    )
    return materialize(
        required_entries.join(tiles, ["row", "column", "line"]).selectExpr(
            "start", "goal", "values[place] value"
        )
    )


def _build_tiles(entries: DataFrame, blocks: int, side: int) -> DataFrame:
    """Build dense matrix tiles with one record per tile row, padding unused diagonal positions with ones."""

    def fill_tile(key: tuple, tile_entries: pa.Table) -> pa.Table:
        row = key[0].as_py()
        column = key[1].as_py()
        tile_entries = tile_entries.drop_null()
        tile = np.eye(side) * (row == column)
        tile[tile_entries["line"].to_numpy(), tile_entries["place"].to_numpy()] = (
            tile_entries["value"].to_numpy()
        )
        return _tile_to_arrow(row, column, tile)

    coordinate_exprs = (f"int(id DIV {blocks}) AS row", f"int(id % {blocks}) AS column")
    tile_grid = entries.sparkSession.range(
        blocks**2, numPartitions=blocks
    ).selectExpr(*coordinate_exprs)
    return _group_by_tile(
        union_all([entries.drop("start", "goal"), tile_grid]), blocks
    ).applyInArrow(fill_tile, _TILE_ROW_SCHEMA)


def _apply_block_pivot(tiles: DataFrame, blocks: int, pivot: int) -> DataFrame:
    """Apply one step of in-place block Gauss-Jordan inversion, using a whole tile as the pivot."""

    def update_tile(key: tuple, group: pa.Table) -> pa.Table:
        def get_tile(row: int, column: int) -> np.ndarray:
            tile_rows = group.filter(
                (pc.field("from_row") == row) & (pc.field("from_column") == column)
            ).sort_by("line")
            return (
                pc.list_flatten(tile_rows["values"])
                .to_numpy()
                .reshape(len(tile_rows), -1)
            )

        row = key[0].as_py()
        column = key[1].as_py()
        pivot_tile = get_tile(pivot, pivot)
        result = np.linalg.solve(
            pivot_tile,
            np.eye(len(pivot_tile)) if column == pivot else get_tile(pivot, column),
        )
        if row != pivot:
            result = (0 if column == pivot else get_tile(row, column)) - get_tile(
                row, pivot
            ) @ result
        return _tile_to_arrow(row, column, result)

    def explode_target_blocks(source_block: Column) -> Column:
        return F.explode(
            F.when(
                source_block == pivot, F.sequence(F.lit(0), F.lit(blocks - 1))
            ).otherwise(F.array(source_block))
        )

    for axis in ("row", "column"):
        tiles = tiles.withColumnRenamed(axis, f"from_{axis}").withColumn(
            axis, explode_target_blocks(F.col(f"from_{axis}"))
        )
    return _group_by_tile(tiles, blocks).applyInArrow(update_tile, _TILE_ROW_SCHEMA)


def _group_by_tile(df: DataFrame, blocks: int) -> GroupedData:
    return df.repartition(blocks**2, "row", "column").groupBy("row", "column")


def _tile_to_arrow(row: int, column: int, tile: np.ndarray) -> pa.Table:
    row_indices = np.arange(len(tile), dtype=np.int32)
    coordinates = {
        "row": np.full_like(row_indices, row),
        "column": np.full_like(row_indices, column),
        "line": row_indices,
    }
    return pa.table(
        {**coordinates, "values": pa.array(list(tile), pa.list_(pa.float64()))}
    )
