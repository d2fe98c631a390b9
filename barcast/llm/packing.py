"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece is in size class k if k such pieces fit in a sequence and k + 1 do not. Any k pieces of class k then form a
sequence, so workers can pack without coordination.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.cluster.tasks import repartition_if_small
from barcast.llm.arrays import slice_batches, lengths_to_offsets, release_memory
from barcast.llm.rows import checkpoint_rows
from barcast.llm.tokens import (
    default_tokenizer_path,
    broadcast_tokenizer,
    get_worker_encoder,
)

CAPACITY = 4096

_ID_BYTES = 4
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_MAX_PIECES_PER_BUCKET = 1_000_000


def piece_lengths(token_count: int, capacity: int, max_slack: float) -> list[int]:
    """Return a document's piece lengths, each leaving at most ``max_slack`` of its size class's slot unused.

    If the remainder is too short for its slot, a piece that fills a slot of the next class is split off.
    """
    full_pieces, remainder = divmod(token_count, capacity)
    lengths = [capacity] * full_pieces
    while remainder:
        per_sequence = capacity // remainder
        is_within_slack = remainder * per_sequence >= (1 - max_slack) * capacity
        lengths.append(remainder if is_within_slack else capacity // (per_sequence + 1))
        remainder -= lengths[-1]
    return lengths


def cut_documents(
    docs: DataFrame,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 2,
    capacity: int = CAPACITY,
    max_slack: float = 0.03,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` and split the token ids into pieces that pack efficiently.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    ``max_slack`` trades padding against splits: at 1, only documents longer than ``capacity`` are split.

    Null or empty text yields only ``end_id``, and long text is never truncated. Each row is split independently,
    including duplicates and rows with a null id. Other columns are ignored. Empty input returns no rows.
    """
    if capacity < 1 or not 0 <= max_slack <= 1:
        raise ValueError("capacity must be positive and max_slack between 0 and 1")
    tokenizer_broadcast = broadcast_tokenizer(
        docs.sparkSession, tokenizer_path or default_tokenizer_path()
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = get_worker_encoder(tokenizer_broadcast).encode(batch["text"])
            ids, token_counts = (
                np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
                np.diff(offsets) + 1,
            )
            splits = [
                piece_lengths(token_count, capacity, max_slack)
                for token_count in token_counts.tolist()
            ]
            rows = np.repeat(np.arange(len(batch)), [len(split) for split in splits])
            lengths = np.concatenate(splits)
            piece_offsets = lengths_to_offsets(lengths)
            buffers = [
                None,
                pa.py_buffer((_ID_BYTES * piece_offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": piece_offsets[:-1]
                    - lengths_to_offsets(token_counts)[rows],
                    "length": lengths,
                    "doc_tokens": token_counts[rows],
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                }
            )

    return repartition_if_small(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    ).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def _fill_sequences(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's sequence index. Leftovers from all size classes are packed by first-fit decreasing."""
    size_classes = capacity // lengths
    sequences = np.full(len(lengths), -1)
    sequence_count = 0
    for per_sequence in np.unique(size_classes):
        indices = np.flatnonzero(size_classes == per_sequence)
        full_count = len(indices) // per_sequence
        sequences[indices[: full_count * per_sequence]] = sequence_count + np.arange(
            full_count
        ).repeat(per_sequence)
        sequence_count += full_count
    unassigned = np.flatnonzero(sequences < 0)
    remaining_capacity = np.full(len(np.unique(size_classes)) * 2, capacity)
    for piece in unassigned[np.argsort(-lengths[unassigned], kind="stable")]:
        first_fit = np.argmax(remaining_capacity >= lengths[piece])
        remaining_capacity[first_fit] -= lengths[piece]
        sequences[piece] = sequence_count + first_fit
    return sequences


def place_pieces(
    pieces: DataFrame, *, capacity: int = CAPACITY, lane_sequences: int = 2048
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``.

    Pieces are hash-partitioned into buckets of about ``lane_sequences`` sequences, each packed independently after one
    shuffle. Offsets are contiguous from 0, while sequence ids may have gaps. Pieces in the same size class are packed
    in order of id and start. Other columns pass through, but existing ``sequence_id`` and ``offset`` are replaced.
    """
    checkpointed = checkpoint_rows(pieces.drop("sequence_id", "offset"))
    summary = checkpointed.selectExpr(
        "count(*)", "sum(length)", "min(length)", "max(length)"
    )
    piece_count, token_count, shortest, longest = summary.first()
    if piece_count and not 1 <= shortest <= longest <= capacity:
        raise ValueError(
            f"pieces must have 1 to {capacity} tokens, got {shortest} to {longest}"
        )
    bucket_count = math.ceil(
        max(
            (token_count or 1) / (lane_sequences * capacity),
            piece_count / _MAX_PIECES_PER_BUCKET,
        )
    )

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        release_memory()
        by_id = pc.sort_indices(
            bucket, [(name, "ascending") for name in ("doc_id", "start", "length")]
        ).to_numpy()
        sequences = _fill_sequences(bucket["length"].to_numpy()[by_id], capacity)
        order = np.argsort(sequences, kind="stable")
        bucket = bucket.take(by_id[order])
        sequences = sequences[order]
        offsets = lengths_to_offsets(bucket["length"].to_numpy())[:-1]
        output_columns = {
            "sequence_id": sequences * bucket_count + bucket["sequence_id"].to_numpy(),
            "offset": offsets - offsets[np.searchsorted(sequences, sequences)],
        }
        return pa.table(dict(zip(bucket.column_names, bucket.columns)) | output_columns)

    # Each bucket is one task. The bucket id is also its first sequence id; later ids increase by the bucket count.
    bucketed = checkpointed.withColumn(
        "sequence_id", F.pmod(F.hash("doc_id", "start", "length"), F.lit(bucket_count))
    )
    schema = f"{checkpointed.schema.toDDL()}, sequence_id bigint, offset bigint"
    return (
        bucketed.repartitionById(bucket_count, "sequence_id")
        .groupBy("sequence_id")
        .applyInArrow(pack_bucket, schema)
    )


def build_sequences(
    pieces: DataFrame, *, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids``, and its pieces' ``doc_ids`` and ``lengths`` in order.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("tokens")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        ids, _ID_BYTES * capacity, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        F.when(F.bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )
