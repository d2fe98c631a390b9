"""Exact self-join of documents by the Jaccard similarity of their word shingles.

The segment index identifies candidate matches, but candidate pairs are never materialised. Texts are partitioned into
blocks that co-locate likely matches, and each text probes the blocks that its inverted lists point to.
"""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.cluster.skew import join_summary
from barcast.cluster.tasks import target_partition_count
from barcast.llm.arrays import slice_batches, lengths_to_offsets, concat_ranges
from barcast.llm.components import (
    LINK_SUMMARY_SCHEMA,
    connected_components,
    summarise_links,
)
from barcast.llm.rows import (
    broadcast_if_small,
    checkpoint_rows,
    checkpoint_step,
    with_running_total,
)
from barcast.llm.segment_index import build_index, prefilter_texts
from barcast.llm.shingles import Similarity, shingle_sets

# Per-row overhead added to a text's byte size, which bounds the row count of a block of short texts.
_ROW_BYTES = 512

# Target volume of probe texts that one task compares against a block, as a multiple of the block size.
_PROBE_BLOCKS = 4

# Only the texts in this leading fraction of each block probe other blocks in the first pass.
_PILOT_FRACTION = 1 / 16


def _with_text_stats(texts: DataFrame, width: int) -> DataFrame:
    """Deduplicate by id, normalise the text, and add its shingle set ``size``, byte ``weight`` and ``digest``."""

    def compute_stats(batch: pa.RecordBatch) -> pa.RecordBatch:
        normalised = [
            b" ".join(text.lower().split())
            for text in batch["text"].fill_null("").cast(pa.binary()).to_pylist()
        ]
        return pa.record_batch(
            {
                "id": batch["id"],
                "text": pa.array(normalised, pa.string()),
                "size": shingle_sets(batch["text"], width).sizes,
                "weight": [len(text) + _ROW_BYTES for text in normalised],
                "digest": pa.array(
                    [
                        hashlib.sha256(text).hexdigest() if text else None
                        for text in normalised
                    ],
                    pa.string(),
                ),
            }
        )

    deduplicated = (
        texts.repartition(target_partition_count(texts), "id")
        .groupBy("id")
        .agg(F.max("text").alias("text"))
    )
    schema = "id bigint, text string, size bigint, weight bigint, digest string"
    return deduplicated.mapInArrow(
        lambda batches: map(compute_stats, slice_batches(batches)), schema
    )


def _compare_shingles(group: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare each probe text with the block's earlier texts by exact shingle overlap and summarise the links."""
    sets = shingle_sets(group["text"].combine_chunks(), similarity.width, numbered=True)
    shingle_ids = sets.items.astype(np.intp)
    sizes = sets.sizes
    positions = group["place"].to_numpy()
    build_rows = np.flatnonzero(group["is_resident"].to_numpy())
    build_shingles = shingle_ids[
        concat_ranges(sets.offsets[build_rows], sizes[build_rows])
    ]
    postings = np.repeat(np.arange(len(build_rows)), sizes[build_rows])[
        np.argsort(build_shingles)
    ]
    counts = np.bincount(build_shingles, minlength=shingle_ids.max() + 1)
    starts = lengths_to_offsets(counts)

    probe_rows = np.flatnonzero(group["is_visitor"].to_numpy())
    matches = []
    for probe_row in probe_rows:
        shingles = shingle_ids[sets.offsets[probe_row] : sets.offsets[probe_row + 1]]
        overlap = np.bincount(
            postings[concat_ranges(starts[shingles], counts[shingles])],
            minlength=len(build_rows),
        )
        is_similar = similarity.is_met(
            overlap, sizes[build_rows] + len(shingles) - overlap
        )
        matches.append(
            build_rows[is_similar & (positions[build_rows] < positions[probe_row])]
        )
    left = probe_rows.repeat([len(rows) for rows in matches])
    right = np.concatenate([probe_rows[:0], *matches])
    return summarise_links(
        group["id"].to_numpy(), group["copies"].to_numpy(), left, right
    )


class _Blocks:
    """Indexed texts partitioned into blocks, ordered by size band, likely cluster and current component ``label``."""

    def __init__(
        self, texts: DataFrame, index: DataFrame, nodes: DataFrame, block_bytes: int
    ):
        ordered = with_running_total(
            nodes, "band", ["leader", "label", "id"], F.col("weight")
        )
        positioned = ordered.withColumn(
            "place", F.expr("shiftleft(bigint(band), 56) + before")
        )
        self._seats = checkpoint_rows(
            positioned.selectExpr(
                "id", "label", "weight", "place", f"place div {block_bytes} AS block"
            )
        )
        entries = index.join(broadcast_if_small(self._seats), "id")
        self._probes = entries.filter("is_probe").selectExpr(
            "list", "id", "label", "place", "block AS own_block"
        )
        self._postings = entries.filter("NOT is_probe").select("list", "block", "label")
        self._texts = texts
        self._block_bytes = block_bytes

    def first_visits(self) -> DataFrame:
        """Return a small set of first-pass (id, block) probes that connects most of each component.

        Every text probes its own block, and the pilot texts also probe the block of their first candidate.
        """
        first_blocks = checkpoint_rows(
            self._postings.groupBy("list").agg(F.min("block").alias("block"))
        )
        pilot_probes = self._probes.filter(
            F.col("place") % self._block_bytes < _PILOT_FRACTION * self._block_bytes
        )
        pilot_targets = (
            pilot_probes.join(first_blocks, "list")
            .groupBy("id")
            .agg(F.min("block").alias("block"))
        )
        return pilot_targets.union(self._seats.select("id", "block")).distinct()

    def open_visits(self) -> DataFrame:
        """Return (id, block) probes covering every block, up to a text's own, that has a candidate with another label.

        Texts with an inverted list's most common label only probe blocks containing other labels, so the cost of an
        already connected component is at most linear in its size.
        """
        counts = checkpoint_rows(
            self._postings.groupBy("list", "block", "label").count()
        )
        totals = counts.groupBy("list", "label").agg(F.sum("count").alias("count"))
        top_labels = checkpoint_rows(
            totals.groupBy("list").agg(F.max_by("label", "count").alias("usual"))
        )
        targets = counts.join(top_labels, "list").selectExpr(
            "list",
            "block",
            "explode(if(label = usual, array(false), array(false, true))) AS is_usual",
        )
        probes = self._probes.join(top_labels, "list").selectExpr(
            "list", "id", "own_block", "label = usual AS is_usual"
        )
        candidates = checkpoint_rows(probes).join(
            checkpoint_rows(targets.distinct()), ["list", "is_usual"]
        )
        return candidates.filter("block <= own_block").select("id", "block").distinct()

    def verify(self, probes: DataFrame, similarity: Similarity) -> DataFrame:
        """Verify the probes and return link summaries. Hot blocks are salted and replicated across several tasks."""
        probes = checkpoint_rows(
            probes.join(self._seats.select("id", "weight", "place"), "id")
        )
        num_salts = F.ceil(F.sum("weight") / (_PROBE_BLOCKS * self._block_bytes)).alias(
            "shifts"
        )
        block_salts = broadcast_if_small(
            checkpoint_rows(probes.groupBy("block").agg(num_salts))
        )
        columns = ("id", "place", "block")
        salt_expr = "pmod(xxhash64(id), shifts) AS shift"
        probe_side = probes.join(block_salts, "block").selectExpr(
            *columns, salt_expr, "true AS guest"
        )
        build_side = self._seats.join(block_salts, "block").selectExpr(
            *columns, "explode(sequence(0L, shifts - 1))", "false"
        )
        side_flags = [
            F.expr("bool_or(guest) AS is_visitor"),
            F.expr("bool_or(NOT guest) AS is_resident"),
        ]
        members = (
            probe_side.union(build_side).groupBy(*columns, "shift").agg(*side_flags)
        )
        member_texts = members.join(self._texts.select("id", "text", "copies"), "id")
        grouped = member_texts.repartition(
            target_partition_count(member_texts), "block", "shift"
        ).groupBy("block", "shift")
        return grouped.applyInArrow(
            lambda group: _compare_shingles(group, similarity), LINK_SUMMARY_SCHEMA
        )


def _link_texts(
    texts: DataFrame, similarity: Similarity, count_links: bool, block_bytes: int
) -> DataFrame:
    """Return link summaries with the same connected components as the similarity graph of the distinct texts."""
    spark = texts.sparkSession
    index = checkpoint_step(spark, lambda: build_index(texts, similarity))
    leaders = index.groupBy("id").agg(F.least(F.min("leader"), "id").alias("leader"))
    nodes = checkpoint_rows(
        leaders.join(
            texts.selectExpr(
                "id", "weight", "length(bin(size)) AS band", "id AS label"
            ),
            "id",
        )
    )
    blocks = _Blocks(texts, index, nodes, block_bytes)
    if count_links:
        return blocks.verify(blocks.open_visits(), similarity)

    initial_components = connected_components(
        blocks.verify(blocks.first_visits(), similarity)
    )
    labelled = nodes.join(
        initial_components.toDF("id", "root"), "id", "left"
    ).withColumn("label", F.coalesce("root", "id"))
    blocks = _Blocks(texts, index, labelled, block_bytes)
    return blocks.verify(blocks.open_visits(), similarity).union(
        initial_components.withColumn("links", F.lit(0))
    )


def link_similar_documents(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into the connected components of their Jaccard similarity graph.

    Text is tokenised on ASCII whitespace, and only A to Z are lowercased. A document's shingle set holds its distinct
    sequences of ``width`` consecutive words, or the whole text if it is shorter. Two documents are linked if the
    Jaccard similarity of their sets is greater than or equal to ``threshold``, with no false positives or negatives.
    Returns one row per id: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Exact duplicates are indexed once, and texts that are already connected are not compared again. ``count_links`` adds
    ``n_links``, the number of directly linked documents; this takes time quadratic in the size of the largest group of
    distinct near-duplicates. A task holds one block of ``block_bytes`` of text and a few blocks' worth of probe texts.

    A text that is null or has no words has an empty shingle set and is never linked. Long texts are not truncated. Rows
    with a null id are dropped, and rows that share an id are treated as one document, using the maximum ``text``. Other
    columns are ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold above 0 and at most 1")
    spark = docs.sparkSession
    similarity = Similarity(width, Fraction(threshold).limit_denominator(1_000_000))
    corpus = docs.selectExpr("bigint(doc_id) AS id", "text").filter("id IS NOT NULL")

    def assign_components() -> DataFrame:
        prefiltered = checkpoint_step(
            spark, lambda: prefilter_texts(corpus, similarity)
        )
        candidate_ids = broadcast_if_small(
            prefiltered.filter("NOT is_alone").select("id")
        )
        candidates = checkpoint_rows(
            _with_text_stats(corpus.join(candidate_ids, "id", "left_semi"), width)
        )
        canonical_ids = (
            candidates.groupBy("digest")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
            .dropna()
        )
        texts = checkpoint_rows(
            candidates.join(
                broadcast_if_small(checkpoint_rows(canonical_ids.drop("digest"))), "id"
            )
        )

        summaries = checkpoint_step(
            spark, lambda: _link_texts(texts, similarity, count_links, block_bytes)
        )
        components_by_digest = (
            texts.selectExpr("id AS node", "digest", "copies")
            .join(
                summaries.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(connected_components(summaries), "node", "left")
            .selectExpr(
                "digest",
                "coalesce(component, node) AS component",
                "copies - 1 + coalesce(links, 0) AS links",
            )
        )
        linked = join_summary(
            candidates.select("id", "size", "digest"),
            components_by_digest,
            "digest",
            "left",
        )
        return (
            linked.selectExpr(
                "id", "size", "coalesce(component, id)", "coalesce(links, 0)"
            )
            .union(prefiltered.filter("is_alone").selectExpr("id", "size", "id", "0L"))
            .toDF("doc_id", "n_shingles", "component_id", "n_links")
        )

    result = checkpoint_step(spark, assign_components)
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`link_similar_documents` component, with all its columns.

    Rows that share an id are deduplicated to one with the maximum ``text``. Rows with a null id are kept without being
    compared.
    """
    components = link_similar_documents(docs, width=width, threshold=threshold)
    near_duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    repeated_ids = checkpoint_rows(
        docs.groupBy("doc_id")
        .agg(F.count("doc_id").alias("rows"))
        .filter("rows > 1")
        .select("doc_id")
    )
    unique_docs = docs.join(
        broadcast_if_small(near_duplicate_ids.union(repeated_ids)),
        "doc_id",
        "left_anti",
    ).to(docs.schema)
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        broadcast_if_small(repeated_ids.subtract(near_duplicate_ids)),
        "doc_id",
        "left_semi",
    )
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))
