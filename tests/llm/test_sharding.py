"""Tests for k-d tree sharding: split boundaries, shard balance and output files."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from barcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, generate_text, with_clashing_columns


def test_splits_widest_dimension_until_leaves_reach_target_size(spark):
    docs = documents(spark, [(doc_id, f"{doc_id:09}") for doc_id in range(256)])
    assignments_df = assign_shards(
        docs,
        target_bytes=330,
        dimensions=[F.expr("doc_id div 16"), F.expr("doc_id % 16 * 1000")],
    )
    for row in assignments_df.collect():
        x, y = divmod(row.doc_id, 16)
        assert row.shard == 4 * (x // 8) + 2 * (y // 8) + x % 8 // 4


def test_balances_skewed_data_without_splitting_small_groups(spark):
    texts = (
        [generate_text(20, "hot")] * 1000
        + [generate_text(i % 40, i // 3 * 3) for i in range(1500)]
        + [generate_text(9, 0)] * 4
    )
    rows = [
        (doc_id, text, "ab"[doc_id % 2], f"s{doc_id % 7 // 3}")
        for doc_id, text in enumerate(texts)
    ]
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in assign_shards(documents(spark, rows), shards=5).collect():
        assert row.size == len(texts[row.doc_id].encode()) + 1
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert set(shard_sizes) == set(range(5)) and max(shard_sizes.values()) < 1.02 * min(
        shard_sizes.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [
        text for text, shards in shards_by_text.items() if len(shards) > 1
    ] == texts[:1]


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "x"),
        (None, "x"),
        (4, "long " * 100_000),
        (4, "other"),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "size", "slot", "point", "shard"
    )
    dimensions = [F.lit(math.nan), F.col("doc_id")]
    assignments_df = assign_shards(
        docs, shards=4, dimensions=dimensions, carry={"point": F.col("point")}
    )
    assert sorted(
        row.size for row in assignments_df.filter("point = 'mine'").collect()
    ) == [1, 1, 2, 2, 3, 3, 6, 500_001]
    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(written_df.drop("shard").collect()) == Counter(
        docs.drop("shard").collect()
    )
    assert Counter(written_df.select("doc_id", "shard").collect()) == Counter(
        assignments_df.select("doc_id", "shard").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(documents(spark, []), shards=2).count()
        == assign_shards(documents(spark, [])).count()
        == 0
    )
