"""Temperature sampling: flatten the sources' token shares, then fill each source's budget with shuffled blocks."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.cluster.skew import join_sized_summary
from barcast.llm.rows import (
    broadcast_if_small,
    checkpoint_rows,
    unnest_columns,
    nest_columns,
)

# A single task sorts the blocks of each source and epoch, so very large sources get larger blocks instead of more.
MAX_BLOCKS = 65_536

# Each pass over the sources evaluates all midpoints of this many bisection steps at once.
_BISECTIONS_PER_PASS = 8
_PASSES = 4


def word_count(text: Column) -> Column:
    """Cheaply estimate the token count as the word count plus one end-of-document token. Null text has no words."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("bigint") + 1


def find_exponent(
    shares: DataFrame,
    budget_share: float,
    max_entropy: float | None,
    max_epochs: float | None,
) -> float:
    """Find by bisection the smallest exponent in [0, 1] whose weights satisfy the entropy and epoch limits.

    ``shares`` has one ``share`` per source and ``max_entropy`` is in nats. Entropy and epochs both decrease as the
    exponent increases. Returns 1 if even the original shares exceed a limit.
    """
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        exponents = np.linspace(low, high, 2**_BISECTIONS_PER_PASS + 1)
        trials = shares.select(
            "share",
            F.explode(F.sequence(F.lit(0), F.lit(len(exponents) - 1))).alias("trial"),
        )
        raw_weight = F.pow("share", low + F.col("trial") * float(exponents[1] - low))
        metrics = trials.groupBy("trial").agg(
            (
                F.log(F.sum(raw_weight))
                - F.sum(raw_weight * F.log(raw_weight)) / F.sum(raw_weight)
            ).alias("entropy"),
            (
                budget_share * F.max(raw_weight / F.col("share")) / F.sum(raw_weight)
            ).alias("epochs"),
        )
        valid_trials = [
            row.trial
            for row in metrics.collect()
            if (max_entropy is None or row.entropy <= max_entropy)
            and (max_epochs is None or row.epochs <= max_epochs)
        ]
        if not valid_trials or min(valid_trials) == 0:
            return low if valid_trials else high
        low = float(exponents[min(valid_trials) - 1])
        high = float(exponents[min(valid_trials)])
    return high


def source_budgets(
    sizes: DataFrame,
    budget_share: float | None,
    target_entropy: float | None,
    max_epochs: float | None,
) -> DataFrame:
    """Add ``exponent``, ``weight`` and a token ``budget`` to a checkpointed table with each source's ``size``."""
    source_count, total_tokens = sizes.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(1))
    ).first()
    share = F.col("size") / total_tokens
    max_entropy = (
        None
        if target_entropy is None
        else target_entropy * math.log(max(source_count, 1))
    )
    epoch_limit = None if budget_share is None else max_epochs
    exponent = find_exponent(
        sizes.select(share.alias("share")),
        budget_share or 1.0,
        max_entropy,
        epoch_limit,
    )
    weight = F.pow(share, exponent) / (
        sizes.agg(F.sum(F.pow(share, exponent))).first()[0] or 1.0
    )
    if budget_share is None:
        median_size = (
            sizes.agg(
                F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY size)")
            ).first()[0]
            or 0
        )
        budget_share = max(
            1.0,
            sizes.filter(F.col("size") <= median_size)
            .agg(F.max(share / weight))
            .first()[0]
            or 0,
        )
    budget = F.round(weight * total_tokens * budget_share).cast("bigint")
    if max_epochs is not None:
        budget = F.least(budget, F.floor(F.col("size") * max_epochs))
    return sizes.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def _block_schedule(doc_tokens: DataFrame, seed: int) -> DataFrame:
    """Return one row per sampled block and epoch. ``last_draw`` marks a partial block's last document within budget."""
    blocks = (
        doc_tokens.groupBy("source", "block", "size", "budget")
        .agg(F.sum("tokens").alias("tokens"))
        .filter("budget > 0")
    )
    schedule = blocks.withColumn(
        "epoch", F.expr("explode(sequence(0, int((budget - 1) div size)))")
    )
    sort_key = F.xxhash64(F.lit(seed), "source", "epoch", "block")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    tokens_before = (
        F.col("epoch") * F.col("size")
        + F.sum("tokens").over(epoch_window)
        - F.col("tokens")
    )
    schedule = checkpoint_rows(
        schedule.withColumn("room", F.col("budget") - tokens_before).filter("room > 0")
    )

    partial_blocks = schedule.filter("room < tokens").select(
        "source", "block", "epoch", "room"
    )
    block_docs = doc_tokens.join(
        broadcast_if_small(partial_blocks), ["source", "block"]
    )
    block_docs = block_docs.groupBy(*partial_blocks.columns, "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    cumulative = block_docs.withColumn(
        "filled",
        F.sum("tokens").over(Window.partitionBy("source", "block").orderBy("draw")),
    )
    cutoffs = (
        cumulative.filter("filled <= room")
        .groupBy("source", "block", "epoch")
        .agg(F.max("draw").alias("last_draw"))
    )
    return (
        schedule.join(cutoffs, ["source", "block", "epoch"], "left")
        .filter("room >= tokens OR last_draw IS NOT NULL")
        .selectExpr(
            "source", "block", "epoch", "1 - room / budget AS position", "last_draw"
        )
    )


def mix_sources(
    docs: DataFrame,
    *,
    tokens: Column | None = None,
    budget_share: float | None = 1.0,
    target_entropy: float | None = 0.95,
    max_epochs: float | None = 4.0,
    block_tokens: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Sample a training mix from documents with ``doc_id``, ``source`` and ``text``, one row per sampled occurrence.

    A source's weight is its token share raised to an exponent and normalised. The exponent is lowered from 1 until the
    weights' entropy reaches ``target_entropy`` times that of uniform weights, or until a source would be read more than
    ``max_epochs`` times; None disables either limit. The total budget is ``budget_share`` times the corpus token count.
    Each source is hashed into blocks of about ``block_tokens`` tokens, which are read in a new order every epoch until
    the source's budget is exhausted. A source never exceeds its budget and falls short by less than one document.

    With ``budget_share=None`` the budget is derived from the weights: it is the corpus token count, increased if needed
    to include the median source in full. A source too small for its allocation is then capped at ``max_epochs`` and
    does not constrain the exponent. Only sources larger than both their allocation and the median are downsampled.

    Adds ``epoch`` (zero-based), ``position`` (0 to 1; sorting by it interleaves the sources' blocks), the source's
    ``weight`` and the ``exponent``, replacing existing columns of those names. The mix is deterministic for a seed.

    ``tokens`` defaults to :func:`word_count`. Every document counts as at least one token, even if its text is null or
    empty. A null source is treated as a separate source. Rows of a source with the same id, including null, are all
    counted and sampled together. Empty input returns no rows.
    """
    if budget_share is not None and (
        budget_share <= 0 or (max_epochs is not None and budget_share > max_epochs)
    ):
        raise ValueError(
            f"budget_share must be positive and at most max_epochs, got {budget_share}"
        )
    keys = {"source": F.xxhash64("source"), "draw": F.xxhash64(F.lit(seed), "doc_id")}
    token_count = F.greatest(
        (word_count(F.col("text")) if tokens is None else tokens).cast("bigint"),
        F.lit(1),
    )
    doc_tokens = checkpoint_rows(
        nest_columns(docs, **keys, tokens=token_count).drop("row")
    )
    sizes = checkpoint_rows(
        doc_tokens.groupBy("source").agg(F.sum("tokens").alias("size"))
    )
    budgets = source_budgets(sizes, budget_share, target_entropy, max_epochs)
    source_count = sizes.count()

    def assign_blocks(df: DataFrame) -> DataFrame:
        block_count = F.least(F.ceil(F.col("size") / block_tokens), F.lit(MAX_BLOCKS))
        return join_sized_summary(df, budgets, source_count, "source").withColumn(
            "block", F.pmod("draw", block_count)
        )

    schedule = checkpoint_rows(_block_schedule(assign_blocks(doc_tokens), seed))
    sampled = assign_blocks(nest_columns(docs, **keys)).join(
        broadcast_if_small(schedule), ["source", "block"]
    )
    output_columns = {
        name: F.col(name) for name in ("epoch", "position", "weight", "exponent")
    }
    return unnest_columns(
        sampled.filter("last_draw IS NULL OR draw <= last_draw"), **output_columns
    )
