"""Test that license templates match exactly their required wording. Copyright holders and notices are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starcart.llm import queries
from starcart.llm.automata import Template, TemplateAutomaton, tokenize_words
from starcart.llm.licenses import scan_licenses
from tests.llm.support import collect_sorted, read_parquet_rows, make_texts_df

BASE = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
BSD = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
 *    following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 * {}
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE LTD. AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES
"""
THIRD_CLAUSE = """3. Neither the name of Example Ltd. nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of {} to deal in the Software
without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


def test_corpus_base_phrases_match_naive_search(spark, corpus_dir):
    rows = collect_sorted(queries.license_labels(spark, corpus_dir))
    for document, row in zip(
        sorted(
            read_parquet_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
        ),
        rows,
        strict=True,
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            document["text"].encode().lower().decode(),
        )
        matches = [
            (i, BASE[phrase])
            for i in range(len(words))
            for phrase in BASE
            if tuple(words[i : i + len(phrase)]) == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = (min(starts, default=None), max(starts, default=None))
        assert row[1:6] == (len(words), len(matches), *start_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and (
            0 < row.score < 1
        ) == bool(row.labels)
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc"} <= {
        row.labels for row in rows
    }


def test_assigns_labels_by_license_wording(spark):
    expected = {
        BSD.format(""): "bsd-2-clause",
        BSD.format(THIRD_CLAUSE): "bsd-3-clause",
        BSD.format("").replace("1.", "-").replace("2.", "-"): "bsd-2-clause",
        BSD.format("").replace("are permitted", "are not permitted"): "",
        BSD.format("3. No commercial use."): "",
        "Distributed under the terms of the MIT licence.": "mit",
        "She studied at MIT. License plates were her subject.": "",
        "GNU Lesser General Public License as published by the Free Software Foundation; version 2.1": "gpl,lgpl-2.1",
        "CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "accBY ccéby cc\xa0by": "",
    }
    assert [
        row.labels
        for row in collect_sorted(scan_licenses(make_texts_df(spark, expected)))
    ] == list(expected.values())


@pytest.mark.parametrize("length", [13, 100_000])
def test_matches_holder_and_work_names_of_any_length(spark, length):
    name = " ".join(
        random.Random(length).choices(["Example", "nor", "as", "to"], k=length)
    )
    bsd_2, bsd_3 = (
        BSD.format(clause).replace("EXAMPLE LTD.", name)
        for clause in ("", THIRD_CLAUSE)
    )
    texts = [
        bsd_2,
        bsd_3.replace("Example Ltd.", name),
        MIT.format(name),
        bsd_2.replace('"AS IS"', ""),
        "as is",
    ]
    labels = [
        row.labels for row in collect_sorted(scan_licenses(make_texts_df(spark, texts)))
    ]
    assert labels == ["bsd-2-clause", "bsd-3-clause", "mit", "", ""]


def test_name_wildcard_does_not_consume_next_license(spark):
    mit_text = MIT.format("this software")
    texts = [mit_text, mit_text * 2, mit_text[: mit_text.index("to deal")] + mit_text]
    single, repeated, after_truncated = collect_sorted(
        scan_licenses(make_texts_df(spark, texts))
    )
    assert [match.first_word for match in repeated.matches] == [0, single.n_words]
    assert [match.first_word for match in after_truncated.matches] == [
        after_truncated.n_words - single.n_words
    ]


def test_unbounded_wildcards_match_equivalent_regex():
    markup = 'a <<var;words="1,">> b <<beginOptional>>a <<var;words="2,">> a<<endOptional>> c <<var;words="0,">> b'
    pattern = re.compile("a.+b(a.{2,}a)?c.*b")
    rng = random.Random(14)
    texts = ["".join(rng.choices("abcx", k=rng.randrange(30))) for _ in range(2_000)]
    words = tokenize_words(pa.array([" ".join(text) for text in texts]))
    starts, _, ends, _ = TemplateAutomaton([Template("test", markup)]).matches(words)
    expected = {i for i, text in enumerate(texts) if pattern.search(text)}
    assert set(words.offsets.searchsorted(starts, "right") - 1) == expected
    assert all(
        pattern.fullmatch("".join(texts), start, end + 1)
        for start, end in zip(starts, ends)
    )
    with pytest.raises(ValueError):
        TemplateAutomaton([Template("test", 'a <<var;words="1,">>')])


def test_automaton_matches_equivalent_regex():
    markup = (
        '<<beginOptional>>c<<endOptional>> a <<var;name="gap";words="0,3">> b '
        '<<beginOptional>><<var;name="choice";match="a a|c">><<beginOptional>>b<<endOptional>><<endOptional>>'
    )
    pattern = re.compile("c?a.{0,3}b((aa|c)b?)?")
    rng = random.Random(11)
    texts = ["".join(rng.choices("abcx", k=rng.randrange(14))) for _ in range(500)]
    words = tokenize_words(pa.array([" ".join(text) for text in texts]))
    expected = []
    for text, offset in zip(texts, words.offsets):
        spans = [
            (a, b)
            for a in range(len(text))
            for b in range(a, len(text))
            if pattern.fullmatch(text, a, b + 1)
        ]
        maximal_spans = [
            (a, b)
            for a, b in spans
            if sum(start <= a and b <= end for start, end in spans) == 1
        ]
        expected += [(offset + a, offset + b) for a, b in maximal_spans]
    starts, _, ends, _ = TemplateAutomaton([Template("test", markup)]).matches(words)
    assert list(zip(starts, ends)) == expected


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        '<<var;words="1,2">> a',
        'a <<var;match=".+">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([Template("test", markup)])


def test_scan_covers_full_text_and_handles_edge_cases(spark):
    texts = [
        None,
        "",
        "...",
        "cc",
        "by",
        "cc by cc by",
        "cc by cc by",
        "word " * 400_000 + "All rights\nreserved",
    ]
    documents_df = make_texts_df(spark, texts).withColumns(
        dict.fromkeys(["matches", "labels"], F.lit(1))
    )
    rows = collect_sorted(scan_licenses(documents_df))
    assert [row.n_words for row in rows] == [0, 0, 0, 1, 1, 4, 4, 400_003]
    assert [[match.first_word for match in row.matches] for row in rows] == [
        *[[]] * 5,
        [0, 2],
        [0, 2],
        [400_000],
    ]
    assert scan_licenses(documents_df.limit(0)).isEmpty()
