"""Mixing sources to target weights by entropy balancing, with DataFrame functions only.

After Hainmueller, "Entropy Balancing for Causal Effects" (2012). Among all rates of at most `max_copies`
that give each source its target of words, those closest in relative entropy to taking every document
once are `min(max_copies, exp(tilt * size))`, with one tilt per source. Newton's method finds the tilts
as the minimum of the convex dual. Few documents change, so it is the long ones that a shrinking source
drops first and a growing source repeats first.

Only sizes are shuffled. The outcome is one rule per source, which every row then applies to itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.llm.batches import unused_column_name
from starcart.operators.frames import with_expensive_column
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize

_TOLERANCE = 1e-6
_BANDS_PER_DOUBLING = 32
_ROWS_PER_BUCKET = 1 << 20


def word_count(text_col: str = "text") -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    words = F.regexp_count(F.col(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("long")


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """The weight of each source by its name."""
    named = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*named, F.lit(float(default)))


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """These weights over and over, for the sources in code point order with null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit([float(weight) for weight in cycle]), place % len(cycle))


def mix_corpus(
    documents: DataFrame, weight: Column, size: Column, **options
) -> DataFrame:
    """The mixed corpus: every row unchanged and as often as `with_copies` decides with these arguments."""
    row = unused_column_name(documents, "row")
    decided = with_copy_counts(
        documents.withColumn(row, F.struct("*")), weight, size, **options
    )
    return decided.select(row, F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        f"{row}.*"
    )


def with_copy_counts(
    documents: DataFrame,
    weight: Column,
    size: Column,
    budget: float = 1.0,
    max_copies: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, the source's `target`, `rate` and `copies`, replacing columns so named.

    The sources share `budget` times all sizes by `weight`, an expression over a table with one row of
    `source` and `source_size` per source. No target exceeds `max_copies` times its source; the others
    share the excess by weight. `copies` is the rate rounded up or down, so that a source ends close to
    its target even if it has few documents. The same rows and `seed` always give the same result.

    A null source is a source of its own, and a null or negative size or weight is 0. A document of size 0
    gets no copy. Every row counts, but those with the same source, size and id, null included, are
    rounded the same way. An empty table stays empty.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget must not be negative, and max_copies must be at least 1"
        )
    own = unused_column_name(documents, "own")
    rule = unused_column_name(documents, "rule")
    facts = F.struct(
        F.col(source_col).cast("string").alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), id_col).alias("key"),
    )
    documents = with_expensive_column(documents, own, facts)
    rules = _fit_sampling_rules(
        materialize(documents.select(f"{own}.*")), weight, budget, max_copies
    )

    mine, its = F.col(own), F.col(rule)
    rate = _sampling_rate(its["tilt"], mine["size"], max_copies)
    cutoff = F.try_element_at(its["cutoffs"], _band_id(mine["size"], rate, max_copies))
    rounds_up = F.when(
        _sampling_hash(mine["key"], mine["size"]) <= cutoff, 1
    ).otherwise(0)
    columns = {
        "size": mine["size"],
        "source_size": its["source_size"],
        "target": its["target"],
        "rate": rate,
        "copies": (F.floor(rate) + rounds_up).cast("int"),
    }
    joined = documents.join(
        rules.select(F.struct("*").alias(rule)),
        mine["source"].eqNullSafe(its["source"]),
        "left",
    )
    return joined.withColumns(columns).drop(own, rule)


def _sampling_rate(tilt: Column, size: Column, max_copies: int) -> Column:
    return F.when(
        size > 0, F.least(F.exp(tilt * size), F.lit(float(max_copies)))
    ).otherwise(0.0)


def _band_id(size: Column, rate: Column, max_copies: int) -> Column:
    """A number for the documents of nearly this size whose rates round down alike; null for a whole rate."""
    return F.when(
        rate > F.floor(rate),
        F.floor(_BANDS_PER_DOUBLING * F.log2(size)) * max_copies + F.floor(rate),
    )


def _sampling_hash(key: Column, size: Column) -> Column:
    return F.xxhash64(key, size)


def _deterministic_sum(value: Column) -> Column:
    """A sum that does not depend on the order of the rows."""
    return F.coalesce(F.sum(value.cast("decimal(38,9)")).cast("double"), F.lit(0.0))


def _join_by_source(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    return lookup_join(rows, table, ["source", *keys], how, nulls_match=True)


def _fit_sampling_rules(
    sized: DataFrame, weight: Column, budget: float, max_copies: int
) -> DataFrame:
    """Per source: `source_size`, `target`, `tilt`, and `cutoffs`, the highest draw that rounds up in each band."""
    histogram = materialize(
        sized.groupBy("source", "size").agg(F.count("*").alias("documents"))
    )
    sources = _solve_tilts(
        histogram, _targets(histogram, weight, budget, max_copies), max_copies
    )

    def banded(rows: DataFrame) -> DataFrame:
        rows = _join_by_source(rows, sources.select("source", "tilt"))
        rows = rows.withColumn(
            "rate", _sampling_rate(F.col("tilt"), F.col("size"), max_copies)
        )
        return rows.withColumn(
            "band", _band_id(F.col("size"), F.col("rate"), max_copies)
        ).filter("band IS NOT NULL")

    cutoffs = _compute_band_cutoffs(
        banded(sized), materialize(_compute_band_quotas(banded(histogram)))
    )
    return materialize(_join_by_source(sources, cutoffs, how="left"))


def _targets(
    histogram: DataFrame, weight: Column, budget: float, max_copies: int
) -> DataFrame:
    """Each source's `target`: its weight times a common level, or its limit if that is lower.

    Sources reach their limits in the order of limit per weight. Supposing that just those before some
    source have reached theirs never overstates the level, so the true one is the highest such guess.
    """
    size = F.col("size")
    sources = histogram.groupBy("source").agg(
        F.sum(size * F.col("documents")).alias("source_size"),
        F.sum(F.when(size > 0, F.col("documents"))).alias("filled"),
        F.min(F.when(size > 0, size)).alias("shortest"),
        F.max(size).alias("longest"),
    )
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    limit = F.when(F.col("weight") > 0, max_copies * F.col("source_size")).otherwise(0)
    filling = Window.orderBy(F.try_divide(limit, "weight"), "source")
    everyone = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def sum_before(value: Column) -> Column:
        return (
            F.sum(value).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    words_left = budget * F.sum("source_size").over(everyone) - sum_before(limit)
    weight_left = F.sum("weight").over(everyone) - sum_before(F.col("weight"))
    sources = sources.withColumn(
        "guess", F.coalesce(F.try_divide(words_left, weight_left), F.lit(0.0))
    )
    return sources.withColumn(
        "target", F.least(limit, F.col("weight") * F.max("guess").over(everyone))
    )


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Newton's method on the dual, for all sources at once: each step is one aggregation of the histogram.

    The gradient is the words taken beyond the target and the Hessian is diagonal. Capped rates put kinks
    into the gradient, so a step that leaves the known bounds of the solution halves them instead.
    """
    size = F.col("size")
    target = F.col("target")
    tilt = F.col("tilt")
    growth = F.log(F.try_divide(target, "source_size"))
    extremes = [F.try_divide(growth, length) for length in ("shortest", "longest")]
    start = (
        F.when(target <= 0, float("-inf"))
        .when(target >= max_copies * F.col("source_size"), float("inf"))
        .otherwise(F.try_divide(growth * F.col("filled"), "source_size"))
    )
    fixed = ["source", "source_size", "target"]
    bounds = [F.least(*extremes).alias("low"), F.greatest(*extremes).alias("high")]
    state = materialize(sources.select(*fixed, start.alias("tilt"), *bounds))

    rate = _sampling_rate(tilt, size, max_copies)
    words = rate * size * F.col("documents")
    gradient = F.col("taken") - target
    curvature = F.col("curvature")
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton = tilt - F.try_divide(gradient, curvature)
    is_solved = F.abs(gradient) <= F.greatest(_TOLERANCE * target, F.lit(0.25))
    step = (
        F.when(is_solved, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise(F.signum(tilt) * F.sqrt(low * high))
    )
    while True:
        sums = (
            _join_by_source(histogram, state)
            .groupBy(*fixed, "tilt", "low", "high")
            .agg(
                _deterministic_sum(words).alias("taken"),
                _deterministic_sum(F.when(rate < max_copies, words * size)).alias(
                    "curvature"
                ),
            )
        )
        state = materialize(
            sums.withColumns(
                {"tilt": step, "low": low, "high": high, "is_solved": is_solved}
            )
        )
        if state.filter("NOT is_solved").isEmpty():
            return state.select(*fixed, "tilt")


def _compute_band_quotas(histogram: DataFrame) -> DataFrame:
    """How many `documents` each band has, and the `quota` of them that rounds up.

    Going from long to short documents, each band makes up for the words that rounding has added or lost
    so far, as far as the shorter ones can still absorb the rest. A source has about a thousand bands at most.
    """
    words = F.col("size") * F.col("documents")
    bands = histogram.groupBy("source", "band").agg(
        F.sum("documents").alias("documents"),
        F.sum(words).alias("words"),
        _deterministic_sum(words * (F.col("rate") - F.floor("rate"))).alias("due"),
    )

    def progress(owed: Column, due: Column, room: Column, quotas: Column) -> Column:
        return F.struct(
            owed.alias("owed"),
            due.alias("due"),
            room.alias("room"),
            quotas.alias("quotas"),
        )

    def settle(so_far: Column, band: Column) -> Column:
        owed = so_far["owed"]
        due = so_far["due"] - band["due"]
        room = so_far["room"] - band["words"]
        length = band["words"] / band["documents"]
        fewest = F.ceil((owed - room) / length)
        most = F.floor(owed / length)
        fair = F.greatest(fewest, F.least(most, F.round((owed - due) / length)))
        quota = F.when(fewest <= most, fair).otherwise(
            F.round((owed - room / 2) / length)
        )
        quota = F.greatest(F.lit(0), F.least(quota, band["documents"])).cast("long")
        return progress(
            owed - quota * length, due, room, F.array_append(so_far["quotas"], quota)
        )

    sources = bands.groupBy("source").agg(
        F.sort_array(
            F.collect_list(F.struct("band", "documents", "words", "due")), asc=False
        ).alias("bands"),
        _deterministic_sum(F.col("due")).alias("due"),
        F.sum("words").alias("room"),
    )
    start = progress(
        F.col("due"), F.col("due"), F.col("room"), F.array().cast("array<long>")
    )
    quotas = F.aggregate("bands", start, settle)["quotas"].alias("quota")
    settled = F.arrays_zip(
        F.col("bands.band").alias("band"),
        F.col("bands.documents").alias("documents"),
        quotas,
    )
    return sources.select("source", F.inline(settled)).filter("quota > 0")


def _compute_band_cutoffs(sized: DataFrame, quotas: DataFrame) -> DataFrame:
    """Per source, a map from band to its `quota`-th lowest draw.

    A band may hold much of the corpus, so its draws are counted in lanes by their leading bits, and only
    the lane in which the quota runs out is sorted.
    """
    largest = quotas.agg(F.max("documents")).first()[0] or 0
    lane_bits = max((largest // _ROWS_PER_BUCKET).bit_length(), 4)
    draws = sized.select(
        "source", "band", _sampling_hash(F.col("key"), F.col("size")).alias("draw")
    )
    draws = draws.withColumn("lane", F.shiftright("draw", 64 - lane_bits))

    lanes = draws.groupBy("source", "band", "lane").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(
        Window.partitionBy("source", "band").orderBy("lane")
    ) - F.col("rows")
    lanes = _join_by_source(lanes.withColumn("before", before), quotas, "band")
    lanes = lanes.withColumn("wanted", F.col("quota") - F.col("before")).filter(
        "wanted BETWEEN 1 AND rows"
    )

    draws = _join_by_source(
        draws, lanes.select("source", "band", "lane", "wanted"), "band", "lane"
    )
    place = F.row_number().over(Window.partitionBy("source", "band").orderBy("draw"))
    last = draws.withColumn("place", place).filter("place = wanted")
    return last.groupBy("source").agg(
        F.map_from_entries(F.collect_list(F.struct("band", "draw"))).alias("cutoffs")
    )
