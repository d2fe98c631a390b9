"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from barcast.llm.jaccard_join import drop_near_duplicates, link_similar_documents
from barcast.llm.segment_index import build_index
from barcast.llm.shingles import Similarity
from tests.llm.corpus import (
    collect_by_key,
    reference_components,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(
    texts: dict, width: int, threshold: str
) -> list[tuple[int, int]]:
    shingle_sets = {key: shingles(text, width) for key, text in texts.items()}
    min_similarity = Fraction(threshold)
    pairs = itertools.combinations(shingle_sets.items(), 2)
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if a and len(a & b) >= min_similarity * len(a | b)
    ]


def make_varied_texts() -> dict:
    texts = [None, None, "", " \t\n", "one", "ONE\x0b", "one two", "one two three"]
    texts += ["É x", "é x", "a\xa0b", "a b", "ha " * 900]
    unique_words = [f"n{i}" for i in range(300)]
    texts += [" ".join(unique_words[:length]) for length in (19, 20, 23, 24)]
    texts += [
        " ".join(unique_words[start : start + 100]) for start in range(40, 200, 7)
    ]
    for length in (12, 18, 35, 67, 131, 260, 2100):
        base_text = generate_text(length, length)
        texts += [
            apply_random_edits(base_text, i * length // 300 + i % 3, (length, i))
            for i in range(16)
        ]
    boilerplate = generate_text(60, "passage")
    texts += [f"{generate_text(i % 25, i)} {boilerplate}" for i in range(60)] + [
        generate_text(40, "copied")
    ] * 50
    texts += [generate_text(80, ("alone", i)) for i in range(30)]
    return dict(zip(random.Random(0).sample(range(-100, 900), len(texts)), texts))


@pytest.mark.parametrize(
    "width, threshold, count_links",
    [(4, "0.85", False), (5, "0.8", True), (2, "0.4", True)],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, count_links
):
    texts = make_varied_texts()
    docs = with_clashing_columns(
        documents(spark, texts.items()), "id", "size", "component_id"
    )
    options = {
        "width": width,
        "threshold": float(threshold),
        "count_links": count_links,
        "block_bytes": 6000,
    }
    actual = collect_by_key(link_similar_documents(docs, **options))
    links = brute_force_similar_pairs(texts, width, threshold)
    assert {
        key: row["component_id"] for key, row in actual.items()
    } == reference_components(texts, links)
    assert all(
        actual[key]["n_shingles"] == len(shingles(text, width))
        for key, text in texts.items()
    )
    if count_links:
        assert +Counter(
            {key: row["n_links"] for key, row in actual.items()}
        ) == Counter(itertools.chain(*links))


def test_probe_allocation_skips_boilerplate_posting_lists(spark):
    boilerplate = generate_text(150, "passage")
    texts = {i: f"{boilerplate} {generate_text(60, i)}" for i in range(100)}
    texts[100] = apply_random_edits(texts[0], 3, "copy")
    docs = documents(spark, texts.items()).selectExpr("doc_id AS id", "text")
    probes = build_index(docs, Similarity(4, Fraction("0.85"))).filter("is_probe")
    assert {row.id for row in probes.collect()} == {0, 100}


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    long_text = generate_text(30_000, "long")
    rows = [
        (5, long_text),
        (3, apply_random_edits(long_text, 9, 0)),
        (3, apply_random_edits(long_text, 9, 0)),
        (7, None),
        (8, ""),
        (9, "a"),
        (9, "b"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (None, long_text), (11, "b"), (11, "b")]),
        "component_id",
        "rows",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert {
        key: row["text"] for key, row in collect_by_key(deduplicated_df).items()
    } == dict(rows[1:]) | {None: long_text}


def test_empty_input_returns_no_rows(spark):
    assert link_similar_documents(documents(spark, [])).count() == 0
