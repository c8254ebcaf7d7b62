"""Extract the main content of web pages using per-host majority voting on container paths.

Scoring a page in isolation is unreliable: a long, unlabelled comment thread can outscore a short post. Pages on
the same host share templates, so each page votes for the path of its highest-scoring container, Spark aggregates
the votes by host, and each page is then parsed again to extract text using the majority paths.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.llm.batches import unused_column_name, to_utf8_bytes, with_arrow_columns
from starcart.llm.html_outline import Outline
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize

# Decay is the fraction of a container's score propagated to its parent; boosts multiply its own final score.
_SCORE_DECAY_BY_TAG = {"section": 1.0, "td": 0.8, "center": 1.0}
_DEFAULT_SCORE_DECAY = 0.5
_TAG_BOOSTS = {"article": 4.5, "main": 1.5}


def extract_articles(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", min_votes: int = 2
) -> DataFrame:
    """Add or replace a `text` column containing each page's main content.

    Excludes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments.
    HTML entities are decoded, whitespace is collapsed within each block, and blocks are joined with two
    newlines in document order. Null pages and pages without an article produce an empty string.

    Each page uses its host's highest-ranked path from `select_majority_paths` under which it has text. If there is
    none (e.g. a null URL or a unique template), it falls back to its highest-scoring container, taking the first on ties.
    """
    page_host = host(url_col)
    digest = F.unhex(F.sha2(to_utf8_bytes(html_col), 256))
    html_df = pages.select(
        page_host.alias("host"),
        digest.alias("digest"),
        to_utf8_bytes(html_col).alias("html"),
    )
    votes_df = with_arrow_columns(
        html_df.filter("host IS NOT NULL"),
        [F.col("html")],
        _compute_path_votes,
        "paths array<long>, best long",
    )
    votes_df = materialize(votes_df.drop("html"))
    overrides_df = materialize(
        _find_path_overrides(votes_df, select_majority_paths(votes_df, min_votes))
    )

    override_col = unused_column_name(pages, "outvoted")
    join_condition = (page_host == F.col(override_col)["host"]) & (
        digest == F.col(override_col)["digest"]
    )
    pages = pages.join(
        overrides_df.select(F.struct("*").alias(override_col)), join_condition, "left"
    )
    return with_arrow_columns(
        pages,
        [to_utf8_bytes(html_col), F.col(override_col)["path"]],
        _extract_texts,
        "text string",
    ).drop(override_col)


def select_majority_paths(votes_df: DataFrame, min_votes: int) -> DataFrame:
    """Return each `path` that scores highest on a majority of the `host`'s pages containing it, with `votes` and `share`.

    `votes_df` holds each page's `host`, candidate `paths` and `best` path. A path needs at least `min_votes`, and
    duplicate rows each count as a vote. Partial aggregation before the shuffle keeps large hosts from causing skew.
    """
    return (
        votes_df.select("host", "best", F.explode("paths").alias("path"))
        .groupBy("host", "path")
        .agg(
            F.count_if(F.col("path") == F.col("best")).alias("votes"),
            F.count("*").alias("pages"),
        )
        .filter((F.col("votes") >= min_votes) & (2 * F.col("votes") > F.col("pages")))
        .select(
            "host",
            "path",
            (F.col("votes") / (F.col("pages") + 1)).alias("share"),
            "votes",
        )
    )


def _find_path_overrides(
    votes_df: DataFrame, majority_paths_df: DataFrame
) -> DataFrame:
    """Return the selected `path` for each `host` and `digest` where it differs from the page's own best path.

    Most pages need no override, so the result is usually small enough to join without shuffling the pages.
    """
    candidates_df = votes_df.select(
        "host", "digest", "best", F.explode("paths").alias("path")
    )
    return (
        lookup_join(candidates_df, majority_paths_df, ["host", "path"], "inner")
        .groupBy("host", "digest", "best")
        .agg(F.max(F.struct("share", "votes", "path"))["path"].alias("path"))
        .filter(F.col("path") != F.col("best"))
        .drop("best")
    )


def host(url_col: str) -> Column:
    """Return the URL's lowercase hostname without `www.`, or null if it has none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.nullif(
        F.regexp_extract(F.lower(F.col(url_col).cast("string")), pattern, 1), F.lit("")
    )


def _compute_path_votes(pages: pa.Array) -> tuple[list, list]:
    """Return the candidate paths and the highest-scoring path for each page."""
    candidate_paths, best_paths = [], []
    for page in pages.to_pylist():
        scores = _score_paths(Outline(page.decode(errors="replace")))
        candidate_paths.append(list(scores))
        best_paths.append(max(scores, key=scores.get, default=None))
    return candidate_paths, best_paths


def _extract_texts(pages: pa.Array, paths: pa.Array) -> list[list[str]]:
    texts = []
    for page, path in zip(pages.to_pylist(), paths.to_pylist()):
        outline = Outline(page.decode(errors="replace"))
        if path is None:
            scores = _score_paths(outline)
            path = max(scores, key=scores.get, default=None)
        texts.append(_extract_path_text(outline, path))
    return [texts]


def _score_paths(outline: Outline) -> dict[int, float]:
    """Return positive path scores, based on text length with a link penalty and decayed at each ancestor level."""
    scores = [0.0] * len(outline.containers)
    for block in outline.blocks:
        scores[block.container] += max(len(block.text) - 1.5 * block.link_chars, 0)
    for idx in range(len(scores) - 1, 0, -1):
        _, parent, tag = outline.containers[idx]
        scores[parent] += scores[idx] * _SCORE_DECAY_BY_TAG.get(
            tag, _DEFAULT_SCORE_DECAY
        )
    scored_containers = zip(outline.containers, scores)
    return {
        path: score * _TAG_BOOSTS.get(tag, 1.0)
        for (path, _, tag), score in scored_containers
        if score > 0
    }


def _extract_path_text(outline: Outline, path: int | None) -> str:
    """Join the text blocks under `path`, prepending the nearest preceding headline if they contain none."""
    is_in_subtree = []
    for container in outline.containers:
        is_in_subtree.append(
            container.path == path
            or (container.parent >= 0 and is_in_subtree[container.parent])
        )
    block_indices = [
        idx
        for idx, block in enumerate(outline.blocks)
        if is_in_subtree[block.container]
    ]
    if block_indices and not any(
        outline.blocks[idx].is_headline for idx in block_indices
    ):
        block_indices[:0] = [
            idx for idx in range(block_indices[0]) if outline.blocks[idx].is_headline
        ][-1:]
    return "\n\n".join(outline.blocks[idx].text for idx in block_indices)
