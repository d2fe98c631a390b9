"""Tests for temperature-based source mixing: exponent search, token budgets and sampling."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barcast.cluster.limits import BROADCAST_ROWS
from barcast.cluster.results import create_small_df
from barcast.llm.mixing import find_exponent, mix_sources
from tests.llm.corpus import documents, with_clashing_columns

SHARES = [0.9, 0.09, 0.01]


def expected_weights(exponent: float, shares=SHARES) -> list[float]:
    return [
        share**exponent / sum(other**exponent for other in shares) for share in shares
    ]


def test_bisection_stops_at_first_binding_constraint(spark):
    shares = create_small_df(spark, [(share,) for share in SHARES], "share double")
    weights = expected_weights(find_exponent(shares, 1.0, 0.8, 100))
    assert -sum(weight * math.log(weight) for weight in weights) == pytest.approx(0.8)
    assert expected_weights(find_exponent(shares, 0.5, 1.05, 2))[
        2
    ] * 0.5 / 0.01 == pytest.approx(2)
    assert (
        find_exponent(shares, 1.0, 0.1, None),
        find_exponent(shares, 1.0, None, None),
    ) == (1, 0)


def test_sources_meet_token_budgets_and_sample_documents_evenly(spark, set_limit):
    sources = ["big"] * 900 + ["small"] * 80 + [None] * 20
    rows = [
        (key, "w " * (key % 30) if key % 50 else None, None, source)
        for key, source in enumerate(sources)
    ]
    token_counts = {key: len((text or "").split()) + 1 for key, text, *_ in rows}
    docs = with_clashing_columns(
        documents(spark, rows), "epoch", "block", "size", "budget", "tokens", "draw"
    )
    sampled_rows = mix_sources(docs, target_entropy=0.6, block_tokens=200).collect()

    source_names = ["big", "small", None]
    source_sizes = [
        sum(token_counts[key] for key in token_counts if sources[key] == name)
        for name in source_names
    ]
    sample_counts = Counter(row.doc_id for row in sampled_rows)
    for name, weight, size in zip(
        source_names,
        expected_weights(sampled_rows[0].exponent, source_sizes),
        source_sizes,
    ):
        sampled_tokens = sum(
            token_counts[row.doc_id] for row in sampled_rows if row.source == name
        )
        assert -0.5 <= weight * sum(source_sizes) - sampled_tokens < 31
        assert {sample_counts[key] for key in token_counts if sources[key] == name} == {
            sampled_tokens // size,
            sampled_tokens // size + 1,
        }
    assert (
        len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
        and max(sample_counts.values()) <= 4
    )
    assert all(
        0 <= row.position < 1 and row.block == row.tokens == "mine"
        for row in sampled_rows
    )

    set_limit(BROADCAST_ROWS, 1)
    rerun_rows = mix_sources(
        docs.repartition(3), target_entropy=0.6, block_tokens=200
    ).collect()
    assert {(row.doc_id, row.epoch) for row in rerun_rows} == {
        (row.doc_id, row.epoch) for row in sampled_rows
    }


def test_samples_duplicate_rows_null_ids_and_long_text_at_natural_weights(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, ""), (2, "w " * 200_000)])
    assert Counter(row.doc_id for row in mix_sources(docs).collect()) == {
        1: 2,
        None: 1,
        2: 1,
    }


def test_empty_input_returns_no_rows_and_infeasible_budget_raises(spark):
    assert mix_sources(documents(spark, []), tokens=F.col("n_chars")).count() == 0
    with pytest.raises(ValueError, match="budget_share"):
        mix_sources(documents(spark, []), budget_share=3, max_epochs=2)
