"""Language identification by character n-grams with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998)."""

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.cluster.results import create_small_df
from barcast.cluster.scratch import scratch_scope
from barcast.cluster.tasks import repartition_if_small
from barcast.llm.arrays import (
    lengths_to_offsets,
    release_memory,
    iter_with_memory_release,
    text_slices,
)
from barcast.llm.rows import checkpoint_rows, unnest_columns, nest_columns

UNDETERMINED = "und"

_SPACE = ord(" ")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A task processes _WINDOW characters at a time and flushes its partial counts once they exceed _MOST_PENDING rows.
_WINDOW = 1 << 20
_MOST_PENDING = 1 << 18

# One in this many labelled texts is held out from training to calibrate the rejection thresholds.
_CALIBRATION_EVERY = 10

# A language's alphabet is the set of its most frequent characters that covers this fraction of its text.
_ALPHABET_COVERAGE = 0.999

# Parallel arrays of sorted hashes and their values.
NgramHashTable = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModels:
    """One character n-gram model per language, in the order of ``languages``.

    P(c | context) = ``grams``[context + c] + ``contexts``[context] * P(c | context without its first character), with a
    uniform distribution over ``alphabet`` characters as the base case. ``limits`` holds each language's rejection
    threshold, in bits per character.
    """

    order: int
    alphabet: int
    languages: list[str]
    grams: list[NgramHashTable]
    contexts: list[NgramHashTable]
    limits: list[float]


def _normalize_characters(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased words as a flat code point array, with one space after each word, and each text's offset.

    Each text is left-padded with ``order - 1`` spaces as context for its first letter. A text with no letters consists
    of this padding only.
    """
    lowercased = pc.utf8_lower(texts.fill_null(""))
    code_points = np.frombuffer(
        (" ".join(lowercased.to_pylist()) + " ").encode("utf-32-le"), np.uint32
    )
    starts = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)[:-1]
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    category_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
    category_lookup[unique_code_points] = [
        {"L": 2, "M": 1}.get(unicodedata.category(chr(cp))[0], 0)
        for cp in unique_code_points
    ]
    categories = category_lookup[code_points]
    has_letter = np.maximum.reduceat(categories, starts) == 2
    in_word = (categories > 0) & np.repeat(
        has_letter, np.diff(starts, append=len(code_points))
    )
    keep_mask = in_word | np.roll(in_word, 1)
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
    characters = np.insert(
        np.where(in_word, code_points, _SPACE)[keep_mask],
        offsets[:-1].repeat(order - 1),
        _SPACE,
    )
    return characters, offsets + (order - 1) * np.arange(len(offsets))


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of code points."""
    hashes = np.ones(len(grams), np.uint64)
    for column in grams.T:
        hashes *= _MULTIPLIER
        hashes += column
    return hashes


def _iter_ngram_chunks(
    characters: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each chunk's start offset, its distinct n-grams and the dictionary code of the n-gram at each position."""
    for start in range(0, len(characters) - order + 1, _WINDOW):
        grams = np.lib.stride_tricks.sliding_window_view(
            characters[start : start + _WINDOW + order - 1], order
        )
        encoded = pa.array(_hash_ngrams(grams)).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        unique_indices = np.empty(len(encoded.dictionary), np.intp)
        unique_indices[codes] = np.arange(len(codes))
        yield start, grams[unique_indices], codes


def _ends_in_text(grams: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams that end within a text rather than in the next text's padding."""
    return (grams[:, -2:] != _SPACE).any(axis=1)


def _partial_counts(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts for each language in batches of bounded size."""

    def merge_counts(
        language: pa.Scalar, pending: list[pa.Table]
    ) -> list[pa.RecordBatch]:
        summed = (
            pa.concat_tables(pending)
            .group_by("gram", use_threads=False)
            .aggregate([("count", "sum")])
        )
        labels = pa.repeat(language, len(summed))
        return pa.table(
            {"lang": labels, "gram": summed["gram"], "count": summed["count_sum"]}
        ).to_batches()

    for batch in iter_with_memory_release(batches):
        for language in batch["lang"].unique():
            texts, pending = batch["text"].filter(pc.equal(batch["lang"], language)), []
            for chunk in text_slices(texts, _WINDOW):
                for _, grams, codes in _iter_ngram_chunks(
                    _normalize_characters(texts[chunk], order)[0], order
                ):
                    chunk_counts = {
                        "gram": grams.view(f"<U{order}").ravel(),
                        "count": np.bincount(codes),
                    }
                    pending.append(pa.table(chunk_counts).filter(_ends_in_text(grams)))
                    if sum(map(len, pending)) > _MOST_PENDING:
                        yield from merge_counts(language, pending)
                        pending = []
            yield from merge_counts(language, pending) if pending else ()


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count the occurrences of each highest-order n-gram per language."""
    counts = repartition_if_small(labelled).mapInArrow(
        partial(_partial_counts, order), "lang string, gram string, count bigint"
    )
    return counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _rank_cutoffs(grams: DataFrame, max_grams: int) -> DataFrame:
    """Return the ``lowest`` rank of higher-order n-grams that fits each language's quota, or null if none fits.

    Unigrams are deducted from the ``max_grams`` budget first. The remainder is split equally between languages, and
    unused quota is redistributed.
    """
    histograms = defaultdict(Counter)
    budget = max_grams
    for language, size, rank, count in (
        grams.groupBy("lang", "size", "rank").count().collect()
    ):
        histograms[language][rank] += count if size > 1 else 0
        budget -= count if size == 1 else 0

    totals = sorted(
        (rank_counts.total() for rank_counts in histograms.values()), reverse=True
    )
    while totals and totals[-1] * len(totals) <= budget:
        budget -= totals.pop()
    quota = budget // len(totals) if totals else max_grams

    def find_cutoff(rank_counts: Counter) -> int | None:
        sorted_ranks = sorted(rank_counts, reverse=True)
        num_within_quota = np.count_nonzero(
            np.cumsum([rank_counts[rank] for rank in sorted_ranks]) <= quota
        )
        return sorted_ranks[num_within_quota - 1] if num_within_quota else None

    rows = [
        (language, find_cutoff(rank_counts))
        for language, rank_counts in histograms.items()
    ]
    return create_small_df(grams.sparkSession, rows, "lang string, lowest bigint")


def _discounted_probabilities(
    counts: DataFrame, order: int, max_grams: int
) -> DataFrame:
    """Compute discounted probabilities for each language's unigrams and most frequent higher-order n-grams.

    Lower orders use continuation counts: the number of distinct characters that precede the n-gram. Pruning, however,
    ranks all orders by raw frequency, shorter n-grams first, so the suffixes of a retained n-gram are also retained.
    """
    level = grams = counts.withColumn("frequency", F.col("count"))
    for _ in range(order - 1):
        suffixes = level.groupBy("lang", F.expr("substring(gram, 2) AS gram"))
        level = suffixes.agg(
            F.count("*").alias("count"), F.sum("frequency").alias("frequency")
        )
        grams = grams.unionByName(level)
    rank = F.floor(8 * F.log2("frequency")) * order - F.length("gram")
    grams = checkpoint_rows(grams.withColumns({"size": F.length("gram"), "rank": rank}))

    cutoffs = F.broadcast(_rank_cutoffs(grams, max_grams))
    is_retained = (F.col("size") == 1) | (F.col("rank") >= F.col("lowest"))

    n1 = F.count_if(F.col("count") == 1)
    n2 = F.count_if(F.col("count") == 2)
    discounts = grams.groupBy("lang", "size").agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    )
    context_total = F.sum("count").over(
        Window.partitionBy("lang", F.expr("left(gram, size - 1)"))
    )
    retained = (
        grams.withColumn("total", context_total)
        .join(cutoffs, "lang")
        .filter(is_retained)
        .join(discounts, ["lang", "size"])
    )
    return retained.selectExpr(
        "lang", "gram", "frequency", "(count - discount) / total AS probability"
    )


def _build_hash_tables(grams: pa.Table) -> tuple[NgramHashTable, NgramHashTable]:
    """Build one language's lookup tables of n-gram probabilities and context backoff weights.

    A context's backoff weight is the probability mass not assigned to its n-grams, which goes to the next lower order.
    """
    sizes = pc.utf8_length(grams["gram"]).to_numpy()
    probabilities = grams["probability"].to_numpy()
    keys = np.empty(len(grams), np.uint64)
    context_keys = np.empty(len(grams), np.uint64)
    for size in np.unique(sizes):
        joined = "".join(grams["gram"].filter(sizes == size).to_pylist())
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(
            -1, size
        )
        keys[sizes == size], context_keys[sizes == size] = _hash_ngrams(
            code_points
        ), _hash_ngrams(code_points[:, :-1])
    sort_order = np.argsort(keys)
    contexts, inverse = np.unique(context_keys[sort_order], return_inverse=True)
    backoff = np.maximum(1 - np.bincount(inverse, probabilities[sort_order]), 1e-15)
    return (keys[sort_order], probabilities[sort_order].astype(np.float32)), (
        contexts,
        backoff.astype(np.float32),
    )


def _lookup_ngrams(
    tables: list[NgramHashTable], grams: np.ndarray, default: float
) -> np.ndarray:
    """Look up each n-gram in each language's table, using ``default`` for missing entries."""
    query_keys, inverse = np.unique(_hash_ngrams(grams), return_inverse=True)
    results = np.empty((len(tables), len(query_keys)))
    for lang_index, (keys, values) in enumerate(tables):
        positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
        results[lang_index] = np.where(
            keys[positions] == query_keys, values[positions], default
        )
    return results[:, inverse]


def ngram_probabilities(models: LanguageModels, grams: np.ndarray) -> np.ndarray:
    """Return, for each language, the probability of each row's last code point given the preceding ones."""
    if grams.shape[1] == 0:
        return np.full((len(models.languages), len(grams)), 1 / models.alphabet)
    _, unique_indices, inverse = np.unique(
        _hash_ngrams(grams[:, 1:]), return_index=True, return_inverse=True
    )
    lower_order = ngram_probabilities(models, grams[unique_indices, 1:])[:, inverse]
    return (
        _lookup_ngrams(models.grams, grams, 0)
        + _lookup_ngrams(models.contexts, grams[:, :-1], 1) * lower_order
    )


def cross_entropies(models: LanguageModels, texts: pa.Array) -> np.ndarray:
    """Return each text's cross-entropy under each language in bits per character, or NaN if it has no letters."""
    characters, offsets = _normalize_characters(texts, models.order)
    bits = np.zeros((len(texts), len(models.languages)))
    for start, grams, codes in _iter_ngram_chunks(characters, models.order):
        first, last = (
            np.searchsorted(offsets, [start, start + len(codes) - 1], side="right") - 1
        )
        text_starts = np.maximum(offsets[first : last + 1] - start, 0)
        for lang_index, surprisals in enumerate(
            -np.log2(ngram_probabilities(models, grams)) * _ends_in_text(grams)
        ):
            bits[first : last + 1, lang_index] += np.add.reduceat(
                surprisals.take(codes), text_starts
            )
    lengths = np.diff(offsets) - (models.order - 1)
    return bits / np.where(lengths > 0, lengths, np.nan)[:, None]


def _predict_languages(models: LanguageModels, texts: pa.Array) -> pa.StructArray:
    # The last column is a sentinel for UNDETERMINED, which is selected if no language was trained.
    entropies = np.column_stack(
        [cross_entropies(models, texts), np.full(len(texts), np.inf)]
    )
    best = np.where(
        np.isnan(entropies[:, 0]), len(models.languages), entropies.argmin(axis=1)
    )
    is_unknown = best == len(models.languages)
    ranked = np.sort(np.where(is_unknown[:, None], 0, entropies), axis=1)
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    # Allow one extra character's worth of bits, so that a short text is not rejected for a single rare letter.
    thresholds = np.array([*models.limits, np.inf])[best] * (
        1 + 1 / np.maximum(lengths, 1)
    )
    # Characters are far from independent, so use the logarithm of the text length as the effective sample size.
    effective_sizes = np.log2(2 + lengths)[:, None]
    denominator = np.exp2(
        np.minimum(
            effective_sizes * (ranked[:, :1] - np.column_stack([ranked, thresholds])),
            500,
        )
    ).sum(axis=1)
    runner_up = ranked[:, 1] if len(models.languages) > 1 else np.zeros(len(texts))
    predictions = {
        "lang_pred": pa.array([*models.languages, UNDETERMINED]).take(best),
        "score": np.where(is_unknown, 0, 1 / denominator),
        "cross_entropy": pa.array(ranked[:, 0], mask=is_unknown),
        "runner_up": runner_up,
        "rejected": is_unknown | (ranked[:, 0] > thresholds),
    }
    return pa.record_batch(predictions).to_struct_array()


def _prediction_column(spark: SparkSession, models: LanguageModels) -> Column:
    broadcast_models = spark.sparkContext.broadcast(vars(models))

    @F.arrow_udf(
        "lang_pred string, score double, cross_entropy double, runner_up double, rejected boolean"
    )
    def predict(texts: pa.Array) -> pa.Array:
        local_models = LanguageModels(**broadcast_models.value)
        release_memory()
        return pa.concat_arrays(
            [
                _predict_languages(local_models, texts[chunk])
                for chunk in text_slices(texts, _WINDOW)
            ]
        )

    return predict("text")


def _baseline_entropy(frequencies: np.ndarray) -> float:
    """Return the entropy in bits of a uniform distribution over the alphabet derived from character frequencies."""
    cumulative_counts = np.cumsum(np.sort(frequencies)[::-1])
    return math.log2(
        1
        + np.searchsorted(cumulative_counts, _ALPHABET_COVERAGE * cumulative_counts[-1])
    )


def _rejection_thresholds(
    models: LanguageModels,
    baseline_entropies: list[float],
    holdout: DataFrame,
    false_rejections: float,
) -> list[float]:
    """Return each language's cross-entropy threshold, above which a text is an outlier and closer to foreign text.

    The runner-up language estimates how a text scores when its own language has no model. Quotations in the training
    texts bias that estimate low, and a runner-up in another script biases it high. The estimate is therefore clamped
    between the language's baseline entropy and that baseline plus the in-language cross-entropy.
    """
    spark = holdout.sparkSession
    baselines = create_small_df(
        spark,
        zip(models.languages, baseline_entropies, strict=True),
        "lang_pred string, chance double",
    )
    scored = holdout.select(_prediction_column(spark, models).alias("verdict")).select(
        "verdict.*"
    )
    scored = scored.join(F.broadcast(baselines), "lang_pred", "left")
    entropy = F.round("cross_entropy", 2)
    foreign_entropy = F.round(
        F.least(F.greatest("runner_up", "chance"), entropy + F.col("chance")), 2
    )
    threshold = F.greatest(
        F.percentile(entropy + 0.01, 1 - false_rejections),
        (F.median(entropy) + F.median(foreign_entropy)) / 2,
    )
    thresholds = dict(
        scored.groupBy("lang_pred").agg(threshold.alias("limit")).dropna().collect()
    )
    return [
        thresholds.get(language, max(thresholds.values(), default=math.inf))
        for language in models.languages
    ]


def train_language_models(
    docs: DataFrame,
    *,
    order: int = 5,
    max_grams: int = 2_000_000,
    false_rejections: float = 0.001,
) -> LanguageModels:
    """Train a character n-gram model for each ``lang`` on the lowercased letters of ``text``.

    Spark counts n-grams on a hash-based 90% split of the texts and derives the smoothed probabilities. The other 10%
    are held out to calibrate thresholds that reject at most a ``false_rejections`` fraction of them.

    ``max_grams`` bounds the total model size. When it is exceeded, each language is pruned to its most frequent n-grams
    within an equal quota, and the pruned probability mass goes to the lower orders. Unigrams are never pruned, even if
    they alone exceed the bound, so no language or letter is dropped.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. If all of a language's
    texts fall in the holdout split, they are used for training instead. With no training data, there are no languages.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, got {order}")
    labelled = (
        docs.selectExpr("string(lang) AS lang", "text")
        .filter(F.col("text").rlike(r"\p{L}"))
        .dropna()
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_EVERY)) == 0
    holdout_only_languages = (
        labelled.groupBy("lang")
        .agg(F.bool_and(is_holdout).alias("scarce"))
        .filter("scarce")
    )
    is_holdout &= ~F.col("lang").isin(
        [row.lang for row in holdout_only_languages.collect()]
    )
    with scratch_scope():
        grams = _discounted_probabilities(
            checkpoint_rows(_count_ngrams(labelled.filter(~is_holdout), order)),
            order,
            max_grams,
        ).toArrow()

    languages = sorted(grams["lang"].unique().to_pylist())
    tables = [
        _build_hash_tables(grams.filter(pc.field("lang") == language))
        for language in languages
    ]
    unigrams = grams.filter(pc.utf8_length(pc.field("gram")) == 1)
    alphabet_size = 1 + len(unigrams["gram"].unique())
    baselines = [
        _baseline_entropy(
            unigrams.filter(pc.field("lang") == lang)["frequency"].to_numpy()
        )
        for lang in languages
    ]
    initial_thresholds = [math.inf] * len(languages)
    models = LanguageModels(
        order,
        alphabet_size,
        languages,
        [t[0] for t in tables],
        [t[1] for t in tables],
        initial_thresholds,
    )
    return replace(
        models,
        limits=_rejection_thresholds(
            models, baselines, labelled.filter(is_holdout), false_rejections
        ),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` columns.

    The prediction is the language with the lowest cross-entropy over the whole ``text``; ties go to the first language
    by name. ``rejected`` is true if that cross-entropy exceeds the language's calibrated threshold. The score, from 0
    to 1, is the predicted language's temperature-scaled softmax probability over all languages and that threshold, and
    is below 0.5 for rejected texts.

    A text that is null or has no letters, or any text if no language was trained, is rejected as ``und`` with score 0.
    Each input row produces exactly one output row, including duplicates, and empty input returns no rows.
    """
    scored = nest_columns(
        repartition_if_small(docs),
        verdict=_prediction_column(docs.sparkSession, models),
    )
    output_columns = ("lang_pred", "score", "cross_entropy", "rejected")
    return unnest_columns(
        scored, **{name: scored.verdict[name] for name in output_columns}
    )


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Filter out the documents that :func:`identify_languages` rejects, leaving the rest unchanged."""
    return docs.filter(~_prediction_column(docs.sparkSession, models).rejected)
