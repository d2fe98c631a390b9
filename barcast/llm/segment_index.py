"""Pigeonhole filter for the Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Items are hashed into segments. If two sets differ in at most H items and H + 1 units are allocated to the segments, at
most two each, then some segment differs in fewer items than it has units: it is equal, or one deletion away. Probing
the inverted lists of those segments therefore finds every similar set, and each set can use the allocation with the
shortest lists.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.cluster.tasks import repartition_if_small
from barcast.llm.arrays import slice_batches
from barcast.llm.rows import checkpoint_rows
from barcast.llm.shingles import Similarity, shingle_sets


def prefilter_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``id``, ``size`` and ``is_alone`` for each id in a DataFrame with ``id`` and ``text``.

    ``is_alone`` marks texts with H + 1 segments that occur nowhere else: a zero-cost allocation with no candidates.
    This prunes most of a corpus before the much larger deletion neighbourhoods are built.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], similarity.width)
            views = similarity.views(sets)
            empty_rows = np.flatnonzero(sets.sizes == 0)
            rows = np.concatenate([views.rows, empty_rows])
            padding = (0, len(empty_rows))
            offsets = np.pad(views.offsets, padding, "edge").astype(np.int32)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "size": sets.sizes[rows],
                    "band": np.pad(views.bands, padding),
                    "is_home": np.pad(views.is_home, padding, constant_values=True),
                    "units": np.pad(views.max_differences + 1, padding),
                    "signatures": pa.ListArray.from_arrays(
                        offsets, views.signatures.view(np.int64)
                    ),
                }
            )

    schema = "id bigint, size bigint, band bigint, is_home boolean, units bigint, signatures array<bigint>"
    views = checkpoint_rows(
        repartition_if_small(texts).mapInArrow(compute_signatures, schema)
    )
    # Pack the band into the signature's low six bits to keep rows narrow in the only full-corpus shuffle.
    segments = views.selectExpr("id", "band", "explode(signatures) AS signature")
    signature_counts = segments.groupBy(
        F.expr("signature & -64 | band AS signature")
    ).agg(F.min("id").alias("id"), F.count("*"))
    unique_segments = signature_counts.toDF("signature", "id", "holders").filter(
        "holders = 1"
    )
    unique_counts = unique_segments.groupBy("id", F.expr("signature & 63 AS band")).agg(
        F.count("*").alias("free")
    )
    return (
        views.drop("signatures")
        .join(unique_counts, ["id", "band"], "left")
        .groupBy("id")
        .agg(
            F.max("size").alias("size"),
            F.expr(
                "bool_and(coalesce(free, 0) >= units) AND count_if(is_home) = 1 AS is_alone"
            ),
        )
    )


def _segment_entries(
    texts: DataFrame, similarity: Similarity, *, deletions: bool
) -> DataFrame:
    """Return one row per segment or, with ``deletions``, per single-item deletion from a segment.

    ``spare`` is the number of units that can be left unallocated.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            views = similarity.views(shingle_sets(batch["text"], similarity.width))
            segment_counts = np.diff(views.offsets)
            slots = views.slots if deletions else np.arange(len(views.signatures))
            signatures = (
                views.signatures[slots] - views.items if deletions else views.signatures
            )
            view_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)[
                slots
            ]
            entries = {
                "id": batch["id"].take(views.rows[view_indices]),
                "band": views.bands.astype(np.int8)[view_indices],
                "is_home": views.is_home[view_indices],
                "spare": (2 * segment_counts - views.max_differences - 1).astype(
                    np.int32
                )[view_indices],
                "segment": (slots - views.offsets[view_indices]).astype(np.int32),
                "signature": signatures.view(np.int64),
            }
            yield pa.record_batch(entries)

    return texts.mapInArrow(
        compute_signatures,
        "id bigint, band tinyint, is_home boolean, spare int, segment int, signature bigint",
    )


def _entries_with_match_counts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the entries that can match an entry of another text.

    ``wholes`` and ``cuts`` count the indexed full segments and deletion variants with the same signature.
    """
    full_segments = checkpoint_rows(
        _segment_entries(texts, similarity, deletions=False)
    )
    signatures = checkpoint_rows(full_segments.select("signature").distinct())
    variants = checkpoint_rows(
        _segment_entries(texts, similarity, deletions=True).join(
            signatures.hint("shuffle_hash"), "signature", "left_semi"
        )
    )
    entries = full_segments.withColumn("is_whole", F.lit(True)).unionByName(
        variants.withColumn("is_whole", F.lit(False))
    )
    match_counts = entries.groupBy("signature").agg(
        F.count("*").alias("entries"),
        F.expr("count_if(is_home AND is_whole) AS wholes"),
        F.expr("count_if(is_home AND NOT is_whole) AS cuts"),
        F.min("id").alias("leader"),
    )
    return entries.join(
        checkpoint_rows(match_counts.filter("entries > 1").drop("entries")).hint(
            "shuffle_hash"
        ),
        "signature",
    )


def build_index(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Build an inverted index for distinct texts: the lists each text must probe, and the postings in those lists.

    Returns ``id``, ``list``, ``is_probe`` and, for probes, ``leader``, the smallest id with that signature. A text is
    indexed in its own size band, with segments keyed by signature and deletion variants by their signature's bitwise
    complement.
    """
    entries = checkpoint_rows(
        _entries_with_match_counts(
            repartition_if_small(texts.select("id", "text")), similarity
        )
    )

    # A segment's first unit probes for exact matches. Its second probes for segments with one item more or fewer.
    probe_options = entries.selectExpr(
        *("id", "band", "spare", "segment", "leader"),
        """inline(if(
            is_whole,
            array(
                struct(1 AS unit, signature AS list, wholes - int(is_home) AS cost),
                struct(2 AS unit, ~signature AS list, cuts AS cost)
            ),
            array(struct(2 AS unit, signature AS list, wholes AS cost))
        ))""",
    ).filter("cost > 0")
    segment_costs = (
        probe_options.repartition("id", "band")
        .groupBy("id", "band", "spare", "segment")
        .agg(
            F.expr("sum(if(unit = 1, cost, 0)) AS first_cost"),
            F.expr("sum(if(unit = 2, cost, 0)) AS second_cost"),
            F.collect_list(F.struct("unit", "list", "leader")).alias("options"),
        )
    )
    # The second unit requires the first, so if it is cheaper both use their mean cost. Skip the most expensive units.
    units = segment_costs.selectExpr(
        "*", "explode(if(first_cost > 0, array(1, 2), array(2))) AS unit"
    )
    mean_cost = "(first_cost + second_cost) / 2"
    unit_cost = F.expr(
        f"if(unit = 1, least(first_cost, {mean_cost}), greatest(second_cost, {mean_cost}))"
    )
    cost_window = Window.partitionBy("id", "band").orderBy(
        unit_cost.desc(), "segment", F.desc("unit")
    )
    allocated = units.withColumn("place", F.row_number().over(cost_window)).filter(
        "place > spare"
    )
    probes = checkpoint_rows(
        allocated.selectExpr(
            "id", "inline(filter(options, option -> option.unit = unit))"
        ).drop("unit")
    )

    postings = entries.filter("is_home").selectExpr(
        "id", "if(is_whole, signature, ~signature) AS list"
    )
    probed_postings = postings.join(
        checkpoint_rows(probes.select("list").distinct()).hint("shuffle_hash"),
        "list",
        "left_semi",
    )
    return probes.selectExpr("*", "true AS is_probe").unionByName(
        probed_postings.selectExpr("*", "false AS is_probe"), allowMissingColumns=True
    )
