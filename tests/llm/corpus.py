"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barcast.cluster.results import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for four synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko ta ti na ni mo ru".split(),
    "br": "bre ster ung sch ein ück ber".split(),
    "él": "é eau on oi que ment çe lè".split(),
    "zv": "жа во при ств ол ки".split(),
}


def generate_text(num_words: int, seed: object, lang: str = "ka") -> str:
    """Generate seeded random text in one of the synthetic languages."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    col_names = ("doc_id", "text", "lang", "source")
    return create_small_df(
        spark,
        [dict(zip(col_names, row), n_chars=len(row[1] or "")) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def with_clashing_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    common_cols = ("row", "key", "count", "total", "before", "_range")
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in dict.fromkeys((*common_cols, *col_names))),
    )


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by the ``key`` column, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
