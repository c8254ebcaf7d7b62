"""Exact Jaccard similarity self-join on word shingle sets, using adaptive prefix filtering.

Based on Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). With shingles sorted by ascending
document frequency, similar sets share at least one shingle within short prefixes, plus one more for each
shingle added to the prefixes. Each document uses the prefix length that minimizes its estimated candidate
cost. Candidate pairs are joined on their first common shingle, and only those with enough prefix overlap
are verified.

Identical sets are deduplicated before the join. A document whose prefix contains only unique shingles cannot
match, so it is pruned early using a packed count of those shingles. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.llm.batches import unused_column_name, to_utf8_bytes
from starcart.llm.shingles import unique_shingle_counts, with_shingles
from starcart.operators.frames import with_expensive_column
from starcart.operators.graphs import connected_components
from starcart.operators.joins import join_many_to_many, lookup_join
from starcart.sources.scratch import freeing_shuffles, materialize

_BROADCAST_ROWS = 2_000_000
_POSTING_COLUMNS = ("id", "size", "rest")


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Prefixes are extended to require up to `max_matches` matches. `verify_cost` is the cost of verifying one
    shingle of a candidate, relative to matching one prefix shingle. Neither setting affects the results.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `width` words is a single
    shingle, and null or blank texts never match. Rows with a null id are excluded. Rows with the same id count
    as one document, with one of their texts chosen deterministically. Other columns are ignored.
    """

    threshold: float = 0.75
    width: int = 5
    max_matches: int = 16
    verify_cost: float = 1.0
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1 or self.max_matches < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and width and max_matches at least 1"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each document's id, `n_shingles` and `component_id`, the minimum id in its connected component.

        Pairs already known to be connected are skipped, so the cost of a large cluster of near-duplicates
        is linear in its size rather than quadratic.
        """
        members = self._classify(documents)
        return members.select(
            F.col("id").alias(self.id_col),
            F.col("size").alias("n_shingles"),
            "component_id",
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return the row with the minimum id in each component, unchanged.

        Only one row is kept for a duplicate id. All rows with a null id are kept.
        """
        members = self._classify(documents).withColumn(
            "is_copy", F.col("id") != F.col("component_id")
        )
        duplicates = materialize(
            members.filter("is_copy OR rows > 1").select("id", "is_copy")
        )
        temp_col = unused_column_name(documents, "marked")

        def join_duplicates(condition: str, how: str) -> DataFrame:
            ids = _broadcast_if_small(
                duplicates.filter(condition).select(F.col("id").alias(temp_col))
            )
            return documents.join(ids, F.col(self.id_col) == F.col(temp_col), how)

        unique_docs = join_duplicates("true", "left_anti")
        if duplicates.filter("NOT is_copy").isEmpty():
            return unique_docs
        selected_row = F.min_by(
            F.struct("*"), F.xxhash64(F.struct("*").cast("string"))
        ).alias(temp_col)
        return unique_docs.union(
            join_duplicates("NOT is_copy", "left_semi")
            .groupBy(self.id_col)
            .agg(selected_row)
            .select(f"{temp_col}.*")
        )

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and a mapping from documents to sets.

        The first DataFrame has `a` < `b`, the minimum ids of the two sets, and their `similarity`. The second
        maps each document id to its set's `representative`.
        """
        with freeing_shuffles(documents.sparkSession):
            members, prefixes = self._index(documents)
        postings = _build_postings(prefixes)
        matches = self._matches(postings, postings).filter("id < other_id")
        return self._verify(matches, prefixes), members.select(
            F.col("id").alias(self.id_col), "representative"
        )

    @property
    def _fraction(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of this size must share with any similar set."""
        numerator, denominator = self._fraction
        return F.ceil(size * numerator / denominator)

    def _suffices(self, overlap: Column) -> Column:
        """Check whether sets of `size` and `other_size` with this overlap meet the similarity threshold."""
        numerator, denominator = self._fraction
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (F.col("size") + F.col("other_size")) * numerator
        )

    def _classify(self, documents: DataFrame) -> DataFrame:
        """Return the indexed documents with their `component_id`.

        The join runs in two passes. The first compares each prefix only with the anchor of each of its shingles,
        which connects most of a cluster. The second compares all sets that share a shingle but are still in
        different components, so no edge that would merge two components is missed.
        """
        with freeing_shuffles(documents.sparkSession):
            members, prefixes = self._index(documents)
            components = connected_components(
                self._verify(_join_anchors(_build_postings(prefixes)), prefixes)
            )
            cross_edges = materialize(
                self._verify(
                    self._matches_across(components, prefixes), prefixes
                ).select("a", "b")
            )
            if not cross_edges.isEmpty():
                components = connected_components(cross_edges.union(components))
        members = lookup_join(
            members,
            components.withColumnRenamed("node", "representative"),
            ["representative"],
        )
        return members.withColumn(
            "component_id", F.coalesce("component", "representative")
        )

    def _index(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return `rows`, `size` and `representative` for each id, and the prefixes of the candidate sets."""
        texts = documents.select(
            F.col(self.id_col).cast("long").alias("id"),
            to_utf8_bytes(self.text_col).alias("text"),
        )
        texts = texts.filter("id IS NOT NULL")
        members = materialize(
            _with_representatives(with_shingles(texts, self.width, keep_sets=False))
        )

        total_shingles = members.agg(F.sum("size")).first()[0] or 0
        sets = members.filter("id = representative AND size > 0")
        sets = sets.join(
            unique_shingle_counts(texts, self.width, total_shingles), "id", "left"
        )
        # The count for a duplicate id may include shingles from its other texts, so it is unsafe for pruning.
        unique_count = F.when(
            F.col("rows") == 1, F.coalesce("unique", F.lit(0))
        ).otherwise(0)
        sets = sets.filter(
            F.col("size") - unique_count >= self._least_overlap(F.col("size"))
        )
        candidates = materialize(sets.select("id", F.col("digest").alias("chosen")))

        sets = with_shingles(
            texts.join(_broadcast_if_small(candidates), "id"), self.width
        ).filter("digest = chosen")
        return members, materialize(
            self._prefixes(materialize(sets.select("id", "size", "shingles")))
        )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Sort each set's `shingles` by ascending frequency and compute its prefix lengths.

        `shortest` is the minimum length that finds all similar sets, and `length` has the lowest estimated cost.
        Shingles unique to one set sort first and never match, so they are counted but not stored.
        """
        exploded = sets.select("id", "size", F.explode("shingles").alias("shingle"))
        counts = (
            exploded.groupBy("shingle")
            .agg((F.count("*") - 1).alias("others"))
            .filter("others > 0")
        )
        ranked = F.sort_array(F.collect_set(F.struct("others", "shingle"))).alias(
            "ranked"
        )
        sets = (
            lookup_join(exploded, counts, ["shingle"], "inner")
            .groupBy("id", "size")
            .agg(ranked)
        )

        min_overlap = self._least_overlap(F.col("size")).cast("int")
        sets = sets.withColumn("shortest", F.size("ranked") - min_overlap + 1).filter(
            "shortest > 0"
        )
        other_counts = F.col("ranked.others")
        min_length = F.col("shortest")
        sets = sets.withColumn(
            "meetings", _array_sum(F.slice(other_counts, 1, min_length))
        )

        def estimate_cost(matches: Column) -> Column:
            # Each candidate accounts for `matches` prefix matches and must also match the minimum prefix.
            scanned = F.col("meetings") + _array_sum(
                F.slice(other_counts, min_length + 1, matches - 1)
            )
            candidate_count = F.least(F.col("meetings"), F.floor(scanned / matches))
            verification_cost = self.verify_cost * F.col("size") * candidate_count
            return F.struct(
                (F.col("meetings") * matches + verification_cost).alias("cost"),
                matches.alias("matches"),
            )

        cheapest = F.array_min(
            F.transform(
                F.sequence(F.lit(1), F.least(min_overlap, F.lit(self.max_matches))),
                estimate_cost,
            )
        )
        length = (min_length + cheapest["matches"] - 1).alias("length")
        return sets.select(
            "id", "size", "shortest", length, F.col("ranked.shingle").alias("shingles")
        )

    def _matches(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Join each probe to the postings with the same shingle whose sets are small enough for its `rest`.

        The size filter runs first, to avoid joining the many near-duplicates that fall just below the threshold.
        """
        sizes = postings.selectExpr("shingle", "size AS other_size").distinct()
        probes = lookup_join(probes, sizes, ["shingle"], "inner").filter(
            self._suffices(F.col("rest"))
        )
        return join_many_to_many(
            probes, _with_other_prefix(postings), ["shingle", "other_size"]
        )

    def _matches_across(self, components: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Return the matches between different components.

        At least one side is always outside the shingle's most frequent component, so only those postings
        are used as probes.
        """
        prefixes = lookup_join(
            prefixes, components.withColumnRenamed("node", "id"), ["id"]
        )
        postings = _build_postings(
            prefixes.withColumn("component", F.coalesce("component", "id")), "component"
        )
        shared_shingles = (
            postings.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(F.struct("count", "component"))["component"].alias("main"),
                F.count("*").alias("components"),
            )
            .filter("components > 1")
        )
        postings = lookup_join(postings, shared_shingles, ["shingle"], "inner")
        postings = materialize(
            postings.selectExpr(
                *_POSTING_COLUMNS, "shingle", "component", "component = main AS in_main"
            )
        )
        return self._matches(postings.filter("NOT in_main"), postings).filter(
            "component != other_component"
        )

    def _verify(self, matches: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Verify pairs of postings that share a shingle, returning `a`, `b` and `similarity` for the similar ones.

        A pair's overlap is bounded by the `rest` of either set at their first match. Any overlap outside the
        prefixes lies after the prefix that ends first. Longer prefixes therefore require more matches before
        the full sets are fetched.
        """

        def with_overlap(pairs: DataFrame, *columns: str) -> DataFrame:
            lookup = prefixes.selectExpr("id", *columns)
            pairs = lookup_join(
                lookup_join(pairs, _with_other_prefix(lookup), ["other_id"], "inner"),
                lookup,
                ["id"],
                "inner",
            )
            return with_expensive_column(
                pairs, "common", F.size(F.array_intersect("part", "other_part"))
            )

        pair_cols = ("id", "size", "other_id", "other_size")
        overlap = F.col("common")
        pairs = (
            matches.filter(self._suffices(F.least("rest", "other_rest")))
            .select(*pair_cols)
            .distinct()
        )
        pairs = with_overlap(
            pairs,
            "slice(shingles, 1, length) AS part",
            "size(shingles) - length AS behind",
        )
        candidates = pairs.filter(
            self._suffices(overlap + F.greatest("behind", "other_behind"))
        ).select(*pair_cols)
        edges = with_overlap(candidates, "shingles AS part").filter(
            self._suffices(overlap)
        )
        similarity = "common / (size + other_size - common) AS similarity"
        return edges.selectExpr(
            "least(id, other_id) AS a", "greatest(id, other_id) AS b", similarity
        )


def _with_representatives(sets: DataFrame) -> DataFrame:
    """Return one row per id, with the minimum id of an identical set. Empty sets are their own representative."""
    selected_set = F.min(F.struct("digest", "size")).alias("set")
    sets = materialize(
        sets.groupBy("id")
        .agg(selected_set, F.count("*").alias("rows"))
        .select("id", "rows", "set.*")
    )
    representatives = (
        sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    )
    sets = lookup_join(sets, representatives.filter("copies > 1"), ["digest"])
    return sets.select(
        "id",
        "rows",
        "digest",
        "size",
        F.coalesce("first", "id").alias("representative"),
    )


def _build_postings(prefixes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per `shingle` in the minimum prefix. `rest` counts the shingles from that position onward."""
    prefix_shingles = F.posexplode(F.slice("shingles", 1, "shortest")).alias(
        "place", "shingle"
    )
    postings = prefixes.withColumn("shared", F.size("shingles")).select(
        "id", "size", "shared", *extra_cols, prefix_shingles
    )
    return postings.selectExpr(
        "id", "size", "shared - place AS rest", "shingle", *extra_cols
    )


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"other_{name}" for name in rows.columns if name != "shingle"}
    )


def _join_anchors(postings: DataFrame) -> DataFrame:
    """Join each posting to its shingle's anchor: the containing set with the lowest fraction of rarer shingles."""
    anchor = F.min(
        F.struct((F.col("size") / F.col("rest")).alias("oddness"), *_POSTING_COLUMNS)
    ).alias("anchor")
    anchors = (
        postings.groupBy("shingle")
        .agg(anchor)
        .select("shingle", "anchor.*")
        .drop("oddness")
    )
    return lookup_join(
        postings, _with_other_prefix(anchors), ["shingle"], "inner"
    ).filter("id != other_id")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast the materialized ids if they are few, to avoid shuffling the texts they are joined to."""
    return F.broadcast(ids) if ids.count() <= _BROADCAST_ROWS else ids
