"""Co-locate similar documents in shards of near-equal byte size, using a k-d tree over their metadata."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.rows import (
    broadcast_if_small,
    checkpoint_rows,
    checkpoint_step,
    unnest_columns,
    with_running_total,
    nest_columns,
)

_UNIT_KEY = ["text_hash", "member"]


def categorical_dimension(name: str) -> Column:
    """Hash a categorical column into a numeric dimension, so equal values get equal coordinates."""
    return F.xxhash64(name).cast("double")


def _document_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def _coordinate(dimension: Column) -> Column:
    value = dimension.cast("double")
    return F.when(F.abs(value) < math.inf, value).otherwise(0.0)


def _per_axis(axis_count: int, expr_template: str) -> Column:
    return F.array(
        *(F.expr(expr_template.format(f"point[{axis}]")) for axis in range(axis_count))
    )


def _split_nodes(
    units: DataFrame, root_widths: Sequence[float], shards: int
) -> DataFrame:
    """Split each node, which covers the shard range ``[low, high)``, at the weighted median of its widest axis.

    Nodes with an odd number of shards are split proportionally, and leaves are unchanged.
    """
    widths = F.zip_with(
        _per_axis(len(root_widths), "max({0}) - min({0})"),
        F.lit(list(root_widths)),
        F.try_divide,
    )
    widest_axis = F.coalesce(
        F.array_position(widths, F.array_max(widths)), F.lit(1)
    ).cast("int")
    axes = units.groupBy("low").agg(widest_axis.alias("axis"))
    projected = units.join(broadcast_if_small(axes, shards), "low").withColumn(
        "coordinate", F.expr("point[axis - 1]")
    )
    ranked = with_running_total(
        projected, "low", ["coordinate", *_UNIT_KEY], F.col("bytes")
    )
    midpoint = F.expr("int((low + high) div 2)")
    left_share = (midpoint - F.col("low")) / (F.col("high") - F.col("low"))
    is_left = F.col("before") + F.col("bytes") / 2 < F.col("total") * left_share
    child_bounds = {
        "low": F.when(is_left, F.col("low")).otherwise(midpoint),
        "high": F.when(is_left, midpoint).otherwise(F.col("high")),
    }
    return ranked.withColumns(child_bounds).select(*units.columns)


def assign_shards(
    docs: DataFrame,
    *,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    dimensions: Sequence[Column] | None = None,
    group_share: float = 0.02,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assign each document to a shard.

    Returns ``doc_id``, ``size``, ``text_hash``, ``shard``, ``slot`` and the pass-through columns in ``carry``.

    A document's size is its text's UTF-8 byte length plus one. The shard count is ``shards`` or, if that is None, the
    total size divided by ``target_bytes``, rounded up. Each tree node is split at the exact size-weighted median of the
    dimension with the widest range relative to the whole corpus. The numeric ``dimensions`` default to language, source
    and log size. ``slot`` is the document's zero-based position within its shard, in id order.

    Identical texts share a shard unless their combined size exceeds ``group_share`` of a shard. They then stay adjacent
    but may be split across shards to keep sizes balanced. Only ids and coordinates are shuffled, never texts.

    Null text is treated as empty, and null or non-finite coordinates as 0. Ties at a median are broken by text hash and
    id. Duplicate rows share a shard and get separate slots, as do identical texts with a null id. Some shards are empty
    if there are too few documents or one is larger than several shards. Empty input returns no rows. Other columns are
    ignored.
    """
    if target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError("target_bytes and shards must be positive")
    dimensions = dimensions or [
        categorical_dimension("lang"),
        categorical_dimension("source"),
        F.log(_document_size()),
    ]
    passthrough = {
        f"carried_{index}": value for index, value in enumerate((carry or {}).values())
    }
    point = F.array(*map(_coordinate, dimensions))
    nested = nest_columns(
        docs,
        doc_id=F.col("doc_id"),
        size=_document_size(),
        text_hash=F.xxhash64("text"),
        point=point,
        **passthrough,
    )
    points = checkpoint_rows(nested.drop("row"))
    total_bytes, root_widths = points.agg(
        F.sum("size"), _per_axis(len(dimensions), "nvl(max({0}) - min({0}), 0)")
    ).first()
    shards = shards or math.ceil((total_bytes or 1) / target_bytes)

    min_point = _per_axis(len(dimensions), "min({0})").alias("point")
    groups = checkpoint_rows(
        points.groupBy("text_hash").agg(F.sum("size").alias("bytes"), min_point)
    )
    is_large = F.col("bytes") > group_share * (total_bytes or 0) / shards
    large_groups = groups.filter(is_large).select("text_hash", "point")
    members = points.drop("point").join(
        broadcast_if_small(large_groups), "text_hash", "left"
    )
    members = members.withColumn(
        "member", F.expr("if(point IS NULL, 0, xxhash64(doc_id))")
    )
    split_groups = (
        members.filter("point IS NOT NULL")
        .groupBy(*_UNIT_KEY, "point")
        .agg(F.sum("size").alias("bytes"))
    )
    units = (
        groups.filter(~is_large)
        .withColumn("member", F.lit(0))
        .unionByName(split_groups)
    )

    units = checkpoint_rows(units.withColumns({"low": F.lit(0), "high": F.lit(shards)}))
    for _ in range((shards - 1).bit_length()):
        units = checkpoint_step(
            docs.sparkSession,
            lambda nodes=units: _split_nodes(nodes, root_widths, shards),
        )

    leaves = units.select(*_UNIT_KEY, F.col("low").alias("shard"))
    assignment = checkpoint_rows(members.drop("point").join(leaves, _UNIT_KEY))
    numbered = with_running_total(
        assignment, "shard", ["doc_id", "text_hash"], F.lit(1)
    )
    extra_columns = [
        F.col(internal_name).alias(name)
        for internal_name, name in zip(passthrough, carry or ())
    ]
    return numbered.select(
        "doc_id",
        "size",
        "text_hash",
        "shard",
        F.col("before").alias("slot"),
        *extra_columns,
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents to a new folder with one Parquet file per ``shard=N`` partition, sorted by slot.

    ``assignment`` is the output of :func:`assign_shards`. Any existing ``shard`` column is replaced.
    """
    shard_lookup = assignment.groupBy(
        F.struct("doc_id", "text_hash").alias("key"), "shard"
    ).agg(F.min("slot").alias("slot"))
    keyed = nest_columns(
        docs, key=F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    sorted_docs = (
        keyed.join(shard_lookup, "key")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
    )
    unnest_columns(sorted_docs, shard=F.col("shard")).write.partitionBy(
        "shard"
    ).parquet(path)
