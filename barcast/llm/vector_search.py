"""Exact top-k inner product search, with cover trees over both the queries and the data.

The data tree's first level is a set of cells, split into blocks that Spark distributes across tasks; lower levels are
built within each task. Each query first searches one block of its nearest cell, its home block. The kth score found
there is a lower bound, so query groups are then routed only to cells that their covering radius cannot prune.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.cluster.results import create_small_df
from barcast.cluster.tasks import target_partition_count
from barcast.llm.cover_tree import (
    LOWEST,
    QUERY_LEAF_ROWS,
    Node,
    covering_net,
    dual_tree_search,
)
from barcast.llm.rows import checkpoint_rows
from barcast.llm.vectors import IS_FINITE, deduplicate_vectors_by_id, padded_matrix

_SAMPLE_ROWS_PER_CELL = 8
_ROWS_PER_CHUNK = 1_024
_HIT_SCHEMA = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()})

# Components are clamped to this bound, far beyond the float32 range, so their squares stay finite once quantised.
_MAX_COMPONENT = 1e100


@dataclass(frozen=True)
class _Quantizer:
    """Quantises vectors to points with integer coordinates."""

    width: int
    scale: int

    def points(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        matrix = np.clip(
            padded_matrix(batch["vector"], self.width), -_MAX_COMPONENT, _MAX_COMPONENT
        )
        return np.floor(self.scale * matrix)


def _cell_centres(
    data: DataFrame, row_count: int, cell_count: int, quantizer: _Quantizer
) -> np.ndarray:
    """Select well-separated centres from a deterministic sample. They affect only pruning, never the result."""
    sample_size = _SAMPLE_ROWS_PER_CELL * cell_count
    id_hash = F.xxhash64("id")
    sampled = data.filter(
        F.pmod(id_hash, F.lit(max(row_count // (4 * sample_size), 1))) == 0
    )
    points = quantizer.points(sampled.orderBy(id_hash).limit(sample_size).toArrow())
    return (
        points[covering_net(points, 0, 0, cell_count)[0]]
        if len(points)
        else np.zeros((1, quantizer.width))
    )


def _assign_cells(
    vectors: DataFrame, centres: Broadcast, quantizer: _Quantizer
) -> DataFrame:
    """Add each vector's nearest ``cell`` and its ``distance`` from the centre."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squared_norms = (centres.value**2).sum(axis=1)
        for batch in batches:
            for chunk in (
                batch[start : start + _ROWS_PER_CHUNK]
                for start in range(0, len(batch), _ROWS_PER_CHUNK)
            ):
                points = quantizer.points(chunk)
                cells = (squared_norms - 2 * points @ centres.value.T).argmin(axis=1)
                distances = np.linalg.norm(points - centres.value[cells], axis=1)
                yield chunk.append_column("cell", pa.array(cells)).append_column(
                    "distance", pa.array(distances)
                )

    return vectors.mapInArrow(
        assign_batches, f"{vectors.schema.toDDL()}, cell bigint, distance double"
    )


def _with_candidate_cells(
    queries: DataFrame,
    centres: Broadcast,
    radii: dict[int, float],
    quantizer: _Quantizer,
) -> DataFrame:
    """Add the candidate ``cells``, whose score upper bound reaches the lowest ``floor`` in the query's tree leaf."""
    cells = np.array(list(radii), np.int64)
    cell_radii = np.array(list(radii.values()))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            lower_bounds = batch["floor"].to_numpy()
            for leaf in Node(quantizer.points(batch), QUERY_LEAF_ROWS).leaves():
                is_candidate = (
                    leaf.best_possible(centres.value[cells], cell_radii)
                    >= lower_bounds[leaf.members].min()
                )
                candidate_cells = pa.array(
                    [cells[is_candidate]] * len(leaf.members), pa.list_(pa.int64())
                )
                yield batch.take(leaf.members).append_column("cells", candidate_cells)

    partitioned = queries.repartition("cell", "home").sortWithinPartitions("cell")
    return partitioned.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, cells array<bigint>"
    )


def _search_blocks(
    probes: DataFrame,
    data: DataFrame,
    quantizer: _Quantizer,
    k: int,
    exclude_self: bool,
    block_rows: int,
) -> DataFrame:
    """Search each block for the queries routed to it, salting them into groups of about ``block_rows`` queries."""
    loads = (
        probes.groupBy("cell", "block")
        .count()
        .groupBy("cell")
        .agg(F.max("count").alias("load"))
    )
    salt_counts = F.broadcast(
        checkpoint_rows(
            loads.select("cell", F.ceil(F.col("load") / block_rows).alias("shifts"))
        )
    )
    keys = ["cell", "block", "shift"]
    query_side = probes.join(salt_counts, "cell").selectExpr(
        "cell AS cell",
        "block AS block",
        "pmod(xxhash64(id, cell), shifts) AS shift",
        "id",
        "vector",
        "floor",
    )
    data_side = data.join(salt_counts, "cell").selectExpr(
        "cell", "block", "explode(sequence(0L, shifts - 1)) AS shift", "id", "vector"
    )

    def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(queries) or not len(block):
            return _HIT_SCHEMA.empty_table()
        block = block.sort_by("id")
        query_ids = queries["id"].to_numpy()
        ids = block["id"].to_numpy()
        excluded = np.where(
            np.isin(query_ids, ids) & exclude_self, np.searchsorted(ids, query_ids), -1
        )
        bounds = queries["floor"].to_numpy()
        rows, cols, scores = dual_tree_search(
            quantizer.points(queries), quantizer.points(block), k, bounds, excluded
        )
        return pa.table([query_ids[rows], ids[cols], scores], schema=_HIT_SCHEMA)

    left, right = (
        df.repartition(target_partition_count(data), *keys).groupBy(*keys)
        for df in (query_side, data_side)
    )
    return left.cogroup(right).applyInArrow(
        search_block, "query_id bigint, id bigint, score bigint"
    )


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    *,
    k: int = 10,
    scale: int = 1024,
    exclude_self: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 8_192,
    max_cells: int = 4_096,
) -> DataFrame:
    """Return the ``k`` highest-scoring data rows per query as ``query_id``, ``rank``, the id column and ``score``.

    Each component x is quantised to floor(``scale`` * x), and the score is the exact integer inner product, clamped to
    64 bits. Ranks start at 1 and ties go to the smaller id. With ``exclude_self``, a query never matches its own id.
    Up to ``max_cells`` cell centres are chosen from a sample of eight rows per cell. Every cell is searched in blocks
    of about ``block_rows``, so even a large group of identical vectors is distributed across tasks.

    Rows with a null id are dropped, as are vectors that are null or contain a null or non-finite value. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. A query returns fewer than ``k``
    rows if there are fewer candidates, and an empty input gives an empty result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    spark = data.sparkSession
    queries = checkpoint_rows(
        deduplicate_vectors_by_id(queries, id_column, vector_column).filter(IS_FINITE)
    )
    data = checkpoint_rows(
        deduplicate_vectors_by_id(data, id_column, vector_column).filter(IS_FINITE)
    )
    row_count = data.count()
    quantizer = _Quantizer(
        data.union(queries).agg(F.max(F.size("vector"))).first()[0] or 1, scale
    )
    cell_count = min(math.ceil(max(row_count, 1) / block_rows), max_cells)
    centres = spark.sparkContext.broadcast(
        _cell_centres(data, row_count, cell_count, quantizer)
    )

    data = checkpoint_rows(_assign_cells(data, centres, quantizer))
    cells = (
        data.groupBy("cell")
        .agg(F.ceil(F.count("*") / block_rows), F.max("distance"))
        .collect()
    )
    block_counts = F.broadcast(
        create_small_df(spark, [row[:2] for row in cells], "cell bigint, blocks bigint")
    )
    block_id = F.expr("pmod(xxhash64(id), coalesce(blocks, 1))")
    data = data.join(block_counts, "cell").withColumn("block", block_id)
    queries = _assign_cells(queries, centres, quantizer).join(
        block_counts, "cell", "left"
    )
    queries = checkpoint_rows(
        queries.select("id", "vector", "cell", block_id.alias("home"))
    )

    initial_probes = queries.withColumns(
        {"block": F.col("home"), "floor": F.lit(LOWEST)}
    )
    initial_hits = checkpoint_rows(
        _search_blocks(initial_probes, data, quantizer, k, exclude_self, block_rows)
    )
    kth_scores = (
        initial_hits.groupBy("query_id")
        .agg(F.when(F.count("*") == k, F.min("score")))
        .toDF("id", "floor")
    )
    bounded = queries.join(kth_scores, "id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(LOWEST))
    )
    remaining_probes = (
        checkpoint_rows(
            _with_candidate_cells(
                bounded, centres, {cell: radius for cell, _, radius in cells}, quantizer
            )
        )
        .selectExpr(
            "id",
            "vector",
            "floor",
            "cell AS home_cell",
            "home",
            "explode(cells) AS cell",
        )
        .join(block_counts, "cell")
        .withColumn("block", F.expr("explode(sequence(0L, blocks - 1))"))
        .filter("cell != home_cell OR block != home")
    )
    hits = initial_hits.union(
        _search_blocks(remaining_probes, data, quantizer, k, exclude_self, block_rows)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    ).filter(F.col("rank") <= k)
