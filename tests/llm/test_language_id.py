"""Tests for Kneser-Ney language identification: reference formula, held-out accuracy and rejection."""

import math
import random
import re
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from barcast.llm import language_id
from barcast.llm.language_id import (
    cross_entropies,
    identify_languages,
    ngram_probabilities,
    train_language_models,
)
from tests.llm.corpus import (
    collect_by_key,
    documents,
    generate_text,
    with_clashing_columns,
)

KNOWN_LANGUAGES = ["br", "ka", "él"]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            key,
            generate_text(10 + key % 90, key, KNOWN_LANGUAGES[key % 3]),
            KNOWN_LANGUAGES[key % 3],
        )
        for key in range(600)
    ]
    return documents(
        spark,
        [
            *rows,
            (None, None, "br"),
            (601, "123", "digits"),
            (602, generate_text(50, 0, "zv"), None),
        ],
    )


@pytest.fixture(scope="module")
def models(labelled):
    return train_language_models(with_clashing_columns(labelled, "gram", "scarce"))


def reference_cross_entropy(training_text: str, text: str, order: int) -> float:
    def extract_ngrams(raw_text: str) -> list[str]:
        padded = " " * (order - 1) + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", raw_text.lower())
        )
        return [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]

    counts = {order: Counter(extract_ngrams(training_text))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        if not (
            context_counts := [
                count
                for other, count in ngram_counts.items()
                if other[:-1] == ngram[:-1]
            ]
        ):
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -np.mean([math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


def test_cross_entropy_matches_reference_across_windows(spark, monkeypatch):
    training_text = generate_text(300, "training")
    texts = [
        generate_text(20, 1),
        "?",
        "K",
        "Zebra, 12 kaki!",
        generate_text(9, 2, "br"),
    ]
    model = train_language_models(documents(spark, [(1, training_text, "ka")]), order=3)
    monkeypatch.setattr(language_id, "_WINDOW", 7)
    expected = [
        reference_cross_entropy(training_text, text, 3) if text != "?" else math.nan
        for text in texts
    ]
    assert cross_entropies(model, pa.array(texts))[:, 0] == pytest.approx(
        expected, rel=1e-5, nan_ok=True
    )


def test_pruned_model_respects_max_grams_and_probabilities_sum_to_one(labelled):
    pruned = train_language_models(labelled, max_grams=3000)
    assert 1000 < sum(len(keys) for keys, _ in pruned.grams) <= 3000
    letters = sorted(
        set(" ".join(generate_text(99, 0, lang) for lang in KNOWN_LANGUAGES))
    )
    for context in (" kak", "ster", "xxxx"):
        ngrams = np.array(
            [
                [ord(letter) for letter in context + next_char]
                for next_char in [*letters, "ж"]
            ],
            np.uint32,
        )
        probs = ngram_probabilities(pruned, ngrams)
        assert probs[:, :-1].sum(axis=1) + (pruned.alphabet - len(letters)) * probs[
            :, -1
        ] == pytest.approx(1, abs=1e-5)


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a skewed synthetic corpus: one language with 200 copies of each text, plus two minority languages."""
    majority_df = (
        documents(spark, [(key, generate_text(80, key), "ka") for key in range(100)])
        .crossJoin(spark.range(200))
        .drop("id")
    )
    minority_rows = [
        (key, generate_text(30, key, lang), lang)
        for key, lang in enumerate(["br", "él"] * 30)
    ]
    return majority_df.union(documents(spark, minority_rows))


def test_minority_languages_keep_their_ngram_budget_under_skew(spark, skewed):
    pruned = train_language_models(skewed, max_grams=900)
    assert pruned.languages == KNOWN_LANGUAGES and all(
        200 < len(keys) <= 320 for keys, _ in pruned.grams
    )
    rows = [
        (key, generate_text(30, ("new", key), KNOWN_LANGUAGES[key % 3]))
        for key in range(90)
    ]
    predictions = collect_by_key(
        identify_languages(
            documents(spark, [*rows, (90, generate_text(40, 0, "zv"))]), pruned
        )
    )
    assert all(
        predictions[key]["lang_pred"] == KNOWN_LANGUAGES[key % 3]
        and not predictions[key]["rejected"]
        for key in range(90)
    )
    assert predictions[90]["rejected"]


@pytest.mark.parametrize("max_grams", [1, 900])
def test_pruning_keeps_all_unigrams_and_suffixes_of_retained_ngrams(skewed, max_grams):
    ngrams = language_id._discounted_probabilities(
        language_id._count_ngrams(skewed, 5), 5, max_grams
    )
    retained_ngrams = {(row.lang, row.gram) for row in ngrams.collect()}
    assert retained_ngrams >= {
        (lang, letter)
        for lang in KNOWN_LANGUAGES
        for letter in generate_text(99, 0, lang)
    }
    assert all(
        (lang, ngram[1:]) in retained_ngrams
        for lang, ngram in retained_ngrams
        if len(ngram) > 1
    )


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, models):
    rng = random.Random(0)
    rows = [
        (
            key,
            generate_text(4 + key % 40, ("new", key), KNOWN_LANGUAGES[key % 3]).title(),
            "wrong",
        )
        for key in range(300)
    ]
    rows += [
        (300, generate_text(40, 0, "zv")),
        (301, "".join(rng.choices(string.ascii_lowercase + "   ", k=300))),
    ]
    predictions = collect_by_key(identify_languages(documents(spark, rows), models))
    assert models.languages == KNOWN_LANGUAGES
    assert all(
        predictions[key]["lang_pred"] == KNOWN_LANGUAGES[key % 3]
        and not predictions[key]["rejected"]
        for key in range(300)
    )
    assert all(
        predictions[key]["rejected"]
        and predictions[key]["lang_pred"] in KNOWN_LANGUAGES
        for key in (300, 301)
    )
    assert all(
        0 <= row["score"] < 0.1 if row["rejected"] else 0.9 < row["score"] <= 1
        for row in predictions.values()
    )


@pytest.mark.parametrize("latin", [["ka"], KNOWN_LANGUAGES])
def test_large_alphabet_does_not_relax_rejection_thresholds_of_other_languages(
    spark, latin
):
    # Synthetic data: a language of 4,000 ideographs, and gibberish made by shuffling the letters of every third word.
    rng = random.Random(0)
    ideographs = [chr(0x4E00 + i) for i in range(4000)]
    rows = [
        (key, generate_text(60, key, lang), lang)
        for key, lang in enumerate(latin * 100)
    ]
    rows += [
        (1000 + key, "".join(rng.choices(ideographs, k=200)), "zh")
        for key in range(100)
    ]
    mixed_models = train_language_models(documents(spark, rows))
    assert all(
        limit < math.log2(27)
        for lang, limit in zip(mixed_models.languages, mixed_models.limits)
        if lang != "zh"
    )

    words = generate_text(300, "junk").split()
    gibberish = " ".join(
        word if i % 3 else "".join(rng.sample(word, len(word)))
        for i, word in enumerate(words)
    )
    texts = [
        gibberish,
        generate_text(40, "new"),
        "".join(rng.choices(ideographs, k=200)),
    ]
    predictions = collect_by_key(
        identify_languages(documents(spark, enumerate(texts)), mixed_models)
    )
    assert [predictions[key]["lang_pred"] for key in range(3)] == ["ka", "ka", "zh"]
    assert [predictions[key]["rejected"] for key in range(3)] == [True, False, False]


def test_short_text_just_over_threshold_is_not_rejected(models):
    for text, is_rejected in (("ka", False), (generate_text(40, "new"), True)):
        texts = pa.array([text])
        strict_models = replace(
            models,
            limits=[0.9 * cross_entropies(models, texts).min()] * len(KNOWN_LANGUAGES),
        )
        assert (
            language_id._predict_languages(strict_models, texts)[0]["rejected"].as_py()
            == is_rejected
        )


def test_handles_edge_case_rows(spark, models):
    mixed_language_text = (
        generate_text(2000, 1, "br") + " " + generate_text(1000, 2) * 400
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ! ́"),
        (None, mixed_language_text),
        (5, "kakiko"),
        (5, "kakiko"),
    ]
    predictions = identify_languages(
        with_clashing_columns(documents(spark, rows), "score", "verdict"), models
    ).collect()
    assert Counter(
        (row.lang_pred, row.rejected, row.score > 0, row.verdict) for row in predictions
    ) == {
        ("und", True, False, "mine"): 3,
        ("ka", False, True, "mine"): 3,
    }
    assert identify_languages(documents(spark, []), models).count() == 0


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    duplicate_docs = documents(spark, [(1, "kaki", "second"), (2, "kaki", "first")])
    for training_df, expected in (
        (duplicate_docs, "first"),
        (duplicate_docs.limit(0), "und"),
    ):
        predictions = identify_languages(
            duplicate_docs, train_language_models(training_df)
        )
        assert {row.lang_pred for row in predictions.collect()} == {expected}


def test_ngram_count_buffer_is_bounded_for_long_texts(monkeypatch):
    monkeypatch.setattr(language_id, "_WINDOW", 500)
    monkeypatch.setattr(language_id, "_MOST_PENDING", 1000)
    # Generate random letters so that nearly every n-gram is unique.
    text = "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000))
    batches = list(
        language_id._partial_counts(
            5, iter([pa.record_batch({"lang": ["br"], "text": [text]})])
        )
    )
    counts, padded = Counter(), f"    {text} "
    for row in pa.Table.from_batches(batches).to_pylist():
        counts[row["gram"]] += row["count"]
    assert counts == Counter(
        padded[start : start + 5] for start in range(len(padded) - 4)
    )
    assert max(map(len, batches)) <= 1500
