"""Near-duplicate vector detection using a pivot-permutation index (based on Amato and Savino, 2008).

Similar vectors rank a set of reference points (pivots) similarly. Each vector is added to the posting lists of its
nearest pivots, and two vectors in a list are compared if their rankings share enough pivots. The lists store
int8-quantized sketches; only vectors that pass the sketch prefilter are shuffled in full for the exact cosine check.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from barcast.cluster.passes import reduce_batches, to_arrays, to_matrix
from barcast.cluster.skew import join_summary
from barcast.cluster.tasks import target_partition_count
from barcast.llm.arrays import concat_ranges
from barcast.llm.components import (
    LINK_SUMMARY_SCHEMA,
    connected_components,
    summarise_links,
)
from barcast.llm.rows import broadcast_if_small, checkpoint_rows, checkpoint_step
from barcast.llm.vectors import IS_FINITE, deduplicate_vectors_by_id

# Maximum number of vector-to-pivot similarity scores a task holds in memory at once.
_MAX_SCORES = 1 << 22

# Number of longest posting lists checked for dense clusters (balls). Other clusters are compared pairwise in tiles.
_MAX_BALLS = 1_024

# Grouping key of a tile: the vector dimension, the pivot, and the two posting list blocks being compared.
TileKey = tuple[pa.Scalar, ...]


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    A vector is represented by its ``ranked`` nearest pivots and indexed under the first ``listed``. Two vectors are
    compared if they share a posting list and ``min_shared`` ranked pivots. Pivots are seeded random directions, so
    recall depends only on a pair's angle: about 0.98 at a cosine similarity of 0.9 with the defaults, and higher for
    closer pairs. The pivot count grows with the square root of the row count, up to ``max_pivots``. Posting lists
    longer than ``tile_rows`` are split into blocks, and each pair of blocks (a tile) is one unit of work for a task.
    """

    ranked: int = 20
    listed: int = 8
    min_shared: int = 3
    max_pivots: int = 65_536
    tile_rows: int = 1_024
    seed: int = 0

    def pivot_count(self, num_vectors: int) -> int:
        """Return the pivot count that balances the cost of ranking pivots against searching their posting lists."""
        return max(min(8 * math.isqrt(num_vectors), self.max_pivots), 4 * self.ranked)

    def sketch_layout(self, dim: int) -> np.dtype:
        """Return the structured dtype of a sketch: a vector's pivot ranking and int8-quantized components."""
        pivot_type = np.min_scalar_type(max(self.max_pivots, 4 * self.ranked) - 1)
        return np.dtype(
            [("ranking", pivot_type, (self.ranked,)), ("codes", np.int8, (dim,))]
        )


def _scaled(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosines and avoids overflow or underflow when squaring."""
    matrix = to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _scaled(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Quantize vectors to int8, scaling each by its maximum absolute value."""
    return np.rint(127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
        np.int8
    )


def cosine_upper_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return upper bounds on the original vectors' pairwise cosines, given two outputs of :func:`quantize_vectors`.

    Quantization error is at most 0.5 per component, which bounds each vector's angular error, and a cosine
    changes by no more than its angle does.
    """
    norms = [np.linalg.norm(codes, axis=1) for codes in (left, right)]
    angle_errors = [
        np.arcsin(np.minimum(0.501 * math.sqrt(left.shape[1]) / norm, 1))
        for norm in norms
    ]
    return (left / norms[0][:, None]) @ (right.T / norms[1]) + np.add.outer(
        *angle_errors
    )


def _batch_by_dimension(
    batch: pa.RecordBatch, scores_per_row: int
) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Group a batch's vectors by dimension and split each group into chunks whose scores fit in memory."""
    chunk_size = max(_MAX_SCORES // max(scores_per_row, 1), 1)
    for dim in batch["width"].unique():
        group = batch.filter(pc.equal(batch["width"], dim))
        yield dim.as_py(), [
            group[start : start + chunk_size]
            for start in range(0, len(group), chunk_size)
        ]


def _with_pivot_rankings(
    points: DataFrame, pivot_count: int, index: PivotIndex
) -> DataFrame:
    """Add ``pivots`` (posting list keys) and ``sketch`` columns. Every task generates the same pivots from the seed."""

    def rank_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, chunks in (
            group
            for batch in batches
            for group in _batch_by_dimension(batch, pivot_count)
        ):
            pivots = np.random.default_rng(index.seed).standard_normal(
                (dim, pivot_count), np.float32
            )
            pivots /= np.linalg.norm(pivots, axis=0)
            for chunk in chunks:
                vectors = _scaled(chunk["vector"])
                sketches = np.empty(len(chunk), index.sketch_layout(dim))
                distances = -vectors.astype(np.float32) @ pivots
                nearest = np.argpartition(distances, index.ranked, axis=1)[
                    :, : index.ranked
                ]
                order = np.lexsort(
                    (nearest, np.take_along_axis(distances, nearest, axis=1))
                )
                ranking = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
                sketches["ranking"], sketches["codes"] = ranking, quantize_vectors(
                    vectors
                )
                with_pivots = chunk.append_column(
                    "pivots", to_arrays(ranking[:, : index.listed])
                )
                yield with_pivots.append_column(
                    "sketch", pa.array(sketches.view(f"V{sketches.itemsize}").tolist())
                )

    return points.mapInArrow(
        rank_pivots, f"{points.schema.toDDL()}, pivots array<int>, sketch binary"
    )


def _postings(points: DataFrame, *columns: str) -> DataFrame:
    return points.select("width", F.explode("pivots").alias("pivot"), *columns)


def _with_balls(points: DataFrame, threshold: float, index: PivotIndex) -> DataFrame:
    """Add ``ball``, identifying an oversized posting list whose centroid is within half the threshold angle, if any.

    All pairs within a ball meet the threshold, so large clusters of near-duplicates need no pairwise comparison.
    """
    postings = _postings(points, "vector")
    list_sizes = (
        postings.groupBy("width", "pivot")
        .count()
        .filter(F.col("count") > index.tile_rows)
    )
    hot_keys = checkpoint_rows(
        list_sizes.orderBy(F.desc("count"), "width", "pivot").limit(_MAX_BALLS)
    )

    def sum_by_pivot(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for dim, chunks in _batch_by_dimension(batch, 1):
            for chunk in chunks:
                with_counts = np.column_stack(
                    [_normalize_vectors(chunk["vector"]), np.ones(len(chunk))]
                )
                pivots, pivot_indices = np.unique(chunk["pivot"], return_inverse=True)
                sums = np.column_stack(
                    [np.bincount(pivot_indices, column) for column in with_counts.T]
                )
                yield from (
                    (dim << 32 | pivot, total)
                    for pivot, total in zip(pivots.tolist(), sums)
                )

    hot_postings = postings.join(F.broadcast(hot_keys), ["width", "pivot"]).select(
        "width", "pivot", "vector"
    )
    means = {
        key: total[:-1] / total[-1]
        for key, total in reduce_batches(hot_postings, sum_by_pivot).items()
    }
    densest_first = sorted(
        (-np.linalg.norm(mean), key, mean) for key, mean in means.items() if mean.any()
    )
    centroids = points.sparkSession.sparkContext.broadcast(
        [mean / -neg_norm for neg_norm, _, mean in densest_first]
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def assign_balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, chunks in (
            group
            for batch in batches
            for group in _batch_by_dimension(batch, len(centroids.value))
        ):
            ball_ids = np.array(
                [
                    i
                    for i, centroid in enumerate(centroids.value)
                    if len(centroid) == dim
                ]
                + [-1]
            )
            centroid_matrix = np.reshape(
                [centroids.value[i] for i in ball_ids[:-1]], (-1, dim)
            )
            for chunk in chunks:
                is_inside = (
                    _normalize_vectors(chunk["vector"]) @ centroid_matrix.T
                    >= min_cosine
                )
                assignments = ball_ids[
                    np.column_stack([is_inside, np.ones(len(chunk), bool)]).argmax(
                        axis=1
                    )
                ]
                yield chunk.append_column(
                    "ball", pa.array(assignments, mask=assignments < 0)
                )

    return points.mapInArrow(assign_balls, f"{points.schema.toDDL()}, ball bigint")


def count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each pair of ``left`` and ``right`` rows, using an inverted index of ``right``."""
    order = np.argsort(right, axis=None)
    pivots = right.ravel()[order]
    right_rows = order // right.shape[1]
    counts = np.zeros((len(left), len(right)), np.int16)
    for column in left.T:
        starts = np.searchsorted(pivots, column)
        lengths = np.searchsorted(pivots, column, side="right") - starts
        counts[
            np.repeat(np.arange(len(left)), lengths),
            right_rows[concat_ranges(starts, lengths)],
        ] += 1
    return counts


def _group_into_tiles(postings: DataFrame, index: PivotIndex) -> GroupedData:
    """Split posting lists into blocks and replicate each vector to every block pair (``low``, ``high``) it is part of.

    Each list's most common ball is assigned the last blocks, which are not paired with each other.
    """
    keys = ["width", "pivot"]
    ball_counts = (
        postings.groupBy(*keys, "ball")
        .count()
        .withColumn("inside", F.expr("if(ball IS NULL, 0, count)"))
    )
    block_counts = ball_counts.groupBy(*keys).agg(
        F.max_by("ball", "inside").alias("usual_ball"),
        F.ceil((F.sum("count") - F.max("inside")) / index.tile_rows).alias("loose"),
        F.ceil(F.max("inside") / index.tile_rows).alias("tight"),
    )
    replicas = (
        postings.join(
            broadcast_if_small(checkpoint_rows(block_counts.filter("loose > 0"))), keys
        )
        .withColumn(
            "part",
            F.expr(
                "if(ball = usual_ball, loose + pmod(hash(id), tight), pmod(hash(id), loose))"
            ),
        )
        .withColumn(
            "other",
            F.expr("explode(sequence(0L, if(part < loose, loose + tight, loose) - 1))"),
        )
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .drop("usual_ball", "loose", "tight", "other")
    )
    return replicas.repartition(
        target_partition_count(postings), *keys, "low", "high"
    ).groupBy(*keys, "low", "high")


def _decode_sketches(key: TileKey, tile: pa.Table, index: PivotIndex) -> np.ndarray:
    return np.frombuffer(
        b"".join(tile["sketch"].to_numpy()), index.sketch_layout(key[0].as_py())
    )


def _find_candidate_pairs(
    key: TileKey, tile: pa.Table, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both blocks' row indices and a mask of pairs that share enough pivots but no ball or earlier list."""
    _, pivot, low, high = (value.as_py() for value in key)
    left, right = (
        np.flatnonzero(tile["part"].to_numpy() == block) for block in (low, high)
    )
    rankings = _decode_sketches(key, tile, index)["ranking"].astype(np.int32)
    top_pivots = rankings[:, : index.listed]
    is_candidate = (
        count_shared_pivots(
            np.where(top_pivots[left] < pivot, top_pivots[left], -1), top_pivots[right]
        )
        == 0
    )
    ball_ids = tile["ball"].fill_null(-1).to_numpy()
    is_candidate &= (ball_ids[left, None] != ball_ids[right]) | (ball_ids[right] < 0)
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    left = left[is_candidate.any(axis=1)]
    is_candidate = is_candidate[is_candidate.any(axis=1)]
    # All vectors in a posting list share its pivot, so only the other pivots need to be counted.
    other_pivots = np.where(rankings[left] == pivot, -1, rankings[left])
    return (
        left,
        right,
        is_candidate
        & (1 + count_shared_pivots(other_pivots, rankings[right]) >= index.min_shared),
    )


def _prefilter_by_sketch(
    points: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return each ``id`` in a candidate pair whose sketch bound meets the threshold, and those pairs' ``pivots``."""

    def filter_tile(key: TileKey, tile: pa.Table) -> pa.Table:
        left, right, may_match = _find_candidate_pairs(key, tile, index)
        codes = _decode_sketches(key, tile, index)["codes"]
        may_match &= cosine_upper_bounds(codes[left], codes[right]) >= threshold
        return tile.select(["id", "pivot"]).take(
            np.union1d(left[may_match.any(axis=1)], right[may_match.any(axis=0)])
        )

    candidates = _group_into_tiles(
        _postings(points, "id", "ball", "sketch"), index
    ).applyInArrow(filter_tile, "id bigint, pivot int")
    return checkpoint_rows(
        candidates.groupBy("id").agg(F.collect_set("pivot").alias("pivots"))
    )


def _link_summaries(
    points: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Summarise the links within balls and posting lists. Each pair is verified only in its first shared list."""

    def verify_pairs(key: TileKey, tile: pa.Table) -> pa.Table:
        left, right, is_candidate = _find_candidate_pairs(key, tile, index)
        vectors = _scaled(tile["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        rows, columns = np.nonzero(is_candidate & (cosines >= threshold))
        return summarise_links(
            tile["id"].to_numpy(), tile["copies"].to_numpy(), left[rows], right[columns]
        )

    candidates = checkpoint_rows(
        points.drop("pivots").join(
            broadcast_if_small(_prefilter_by_sketch(points, threshold, index)), "id"
        )
    )
    tiles = _group_into_tiles(
        _postings(candidates, "id", "ball", "sketch", "vector", "copies"), index
    )
    ball_stats = points.groupBy("ball").agg(
        F.min("id").alias("first"), F.sum("copies").alias("total")
    )
    intra_ball_links = points.join(F.broadcast(ball_stats), "ball").selectExpr(
        "id", "first", "total - copies"
    )
    return tiles.applyInArrow(verify_pairs, LINK_SUMMARY_SCHEMA).union(intra_ball_links)


def link_similar_vectors(
    df: DataFrame,
    *,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold`` and find connected components.

    Returns one row per id: the id, ``n_links`` (number of directly linked vectors), ``component_id`` (smallest id in
    the component) and ``kept`` (whether the id equals ``component_id``). There are no false positives; see
    :class:`PivotIndex` for recall. Exact duplicates are indexed once, large dense clusters are linked without pairwise
    comparison, and tasks emit link counts and spanning trees instead of pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different dimensions. Rows with a null id are dropped. Rows are deduplicated by id, keeping the greatest
    vector. Other columns are ignored, and empty input produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    digest = F.expr(
        f"if({IS_FINITE} AND exists(vector, x -> x != 0), sha2(string(vector), 256), NULL)"
    )
    vectors = checkpoint_rows(
        deduplicate_vectors_by_id(df, id_column, vector_column).withColumn(
            "digest", digest
        )
    )
    valid_df = vectors.filter("digest IS NOT NULL")
    distinct_df = valid_df.groupBy("digest", F.size("vector").alias("width")).agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )

    def build_index() -> DataFrame:
        ranked = checkpoint_rows(
            _with_pivot_rankings(
                distinct_df, index.pivot_count(valid_df.count()), index
            )
        )
        return _with_balls(ranked, threshold, index)

    points = checkpoint_step(df.sparkSession, build_index)
    summaries = checkpoint_rows(_link_summaries(points, threshold, index))
    links_by_digest = (
        points.selectExpr("id AS node", "digest", "copies")
        .join(
            summaries.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(summaries), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, node) AS component",
        )
    )
    return join_summary(
        vectors.select("id", "digest"),
        links_by_digest.filter("links > 0"),
        "digest",
        "left",
    ).select(
        F.col("id").alias(id_column),
        F.expr("coalesce(links, 0) AS n_links"),
        F.expr("coalesce(component, id) AS component_id"),
        F.expr("coalesce(component, id) = id AS kept"),
    )
