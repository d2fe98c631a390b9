"""Detect credentials in text and distinguish live secrets from examples by how many owners share each value."""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.cluster.skew import join_summary
from barcast.llm.rows import (
    broadcast_if_small,
    checkpoint_rows,
    unnest_columns,
    nest_columns,
)

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Values come from capture ``group`` of each leftmost, non-overlapping match of the Java regex ``pattern``. The group
    must be at the end of the match. Values that do not match ``accept`` are dropped. Values of a ``speculative`` rule
    have no distinctive format, so they are reported only if they have a single owner in the corpus.
    """

    kind: str
    pattern: str
    group: int = 0
    accept: str = ""
    speculative: bool = False


ASSIGNMENT = Rule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    2,
    "^.{6}",
)
ACCESS_KEY = Rule("access", "AKIA[A-Z0-9]{16,}")
HEX_STRING = Rule("hex", "[0-9a-f]{24,}")
# Long mixed-case strings with at least three letter-to-digit transitions, which is typical of generated keys.
RANDOM_STRING = Rule(
    "random",
    "[A-Za-z0-9+_-]{20,}",
    accept="^(?=.*[a-z])(?=.*[A-Z])(?>.*?[A-Za-z][0-9]){3}",
    speculative=True,
)

FORMAT_RULES = (ASSIGNMENT, ACCESS_KEY, HEX_STRING)
RULES = (*FORMAT_RULES, RANDOM_STRING)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling, which is O(n log n) whereas appending to an array would be O(n^2)."""

    def add_shifted(sums: Column, step: Column) -> Column:
        updated = F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - step), F.lit(0)),
        )
        return F.when(step < F.size(sums), updated).otherwise(sums)

    return F.aggregate(
        F.expr("transform(sequence(0, 30), bit -> shiftleft(1, bit))"),
        numbers,
        add_shifted,
    )


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return a rule's matches, with offsets derived from the lengths of the matches and the gaps between them."""
    full_matches, values = (
        F.regexp_extract_all(text, F.lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    strides = F.zip_with(
        F.split(text, rule.pattern),
        full_matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def build_candidate(match: Column, end: Column) -> Column:
        candidate = F.struct(
            (end - F.length(match.value)).alias("start"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
            F.sha2(match.value, 256).alias("digest"),
            (end - F.length(match.whole)).alias("match_start"),
        )
        return F.when(match.value.rlike(rule.accept), candidate)

    matches = F.zip_with(
        full_matches,
        values,
        lambda match, value: F.struct(match.alias("whole"), value.alias("value")),
    )
    candidates = F.zip_with(matches, _prefix_sums(strides), build_candidate)
    return F.when(text.rlike(rule.pattern), F.array_compact(candidates)).otherwise(
        F.array()
    )


def count_ownership(candidates: DataFrame) -> DataFrame:
    """Count distinct ``owners`` and ``repositories`` per ``digest``, with map-side aggregation before every shuffle."""
    occurrences = candidates.select("digest", "owner", "repository").distinct()
    per_owner = occurrences.groupBy("digest", "owner").agg(F.count("*").alias("held"))
    return per_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("held").alias("repositories")
    )


def _with_findings(
    docs: DataFrame,
    *,
    owner: str = "source",
    repository: str = "doc_id",
    rules: Sequence[Rule] = RULES,
    example_owners: int = 5,
    example_repositories: int = 10,
) -> DataFrame:
    """Return the documents nested in ``row``, with a ``findings`` column."""
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    keyed = nest_columns(
        docs,
        key=join_key,
        owner=F.col(owner),
        repository=F.col(repository),
        text=F.col("text"),
    )
    matches = F.concat(*(_find_matches(F.col("text"), rule) for rule in rules))
    candidates = checkpoint_rows(
        keyed.select("key", "owner", "repository", F.inline(matches))
    )

    is_example = (F.col("owners") >= example_owners) & (
        F.col("repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE).when(F.col("owners") > 1, SHARED).otherwise(LIVE)
    )
    classified = join_summary(
        candidates, count_ownership(candidates), "digest"
    ).withColumn("verdict", verdict)
    is_speculative = F.col("kind").isin(
        [rule.kind for rule in rules if rule.speculative]
    )
    spans = classified.filter(~is_speculative | (F.col("verdict") == LIVE)).select(
        "key",
        F.struct(
            "start", "end", "kind", "verdict", "owners", "repositories", "match_start"
        ).alias("finding"),
    )
    doc_findings = (
        spans.distinct()
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("finding")).alias("findings"))
    )
    joined = keyed.join(
        broadcast_if_small(doc_findings, candidates.count()), "key", "left"
    )
    return joined.withColumn("findings", F.coalesce("findings", F.array()))


def scan_secrets(docs: DataFrame, **settings) -> DataFrame:
    """Add ``findings`` to documents with ``doc_id`` and ``text``, replacing any existing column of that name.

    A finding has ``start`` and ``end`` (zero-based code point offsets, end exclusive), its rule's ``kind``, the counts
    of distinct ``owners`` and ``repositories`` with the same value anywhere in the corpus, and a ``verdict``:
    ``example`` with at least ``example_owners`` (5) and ``example_repositories`` (10), ``live`` with one owner, and
    ``shared`` otherwise. Findings are sorted by start, end and kind; those from different ``rules`` may overlap.
    ``start`` is the offset of the value; ``match_start`` is that of the full match, such as the name in an assignment.
    The ``owner`` and ``repository`` settings are column names and default to ``source`` and ``doc_id``.

    Values are compared by SHA-256 and never stored. Null and empty texts have no findings, and long texts are never
    truncated. A null owner or repository counts as a distinct value. Every input row is returned once; duplicate rows
    do not inflate the counts. Empty input returns no rows.
    """
    return unnest_columns(_with_findings(docs, **settings), findings=F.col("findings"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Merge overlapping or adjacent spans and replace each merged span in ``text`` with ``mask``."""
    start_events = F.transform(
        spans, lambda span: F.struct(span.start.alias("at"), F.lit(-1).alias("closes"))
    )
    end_events = F.transform(
        spans, lambda span: F.struct(span.end.alias("at"), F.lit(1).alias("closes"))
    )
    events = F.sort_array(F.concat(start_events, end_events))
    depths = _prefix_sums(F.transform(events, lambda event: -event.closes))
    merged_bounds = F.zip_with(
        events,
        depths,
        lambda event, depth: F.when(2 * depth + event.closes == 1, event.at),
    )
    offsets = F.concat(
        F.array(F.lit(0)), F.array_compact(merged_bounds), F.array(F.length(text))
    )

    def join_unmasked(encoded: Column) -> Column:
        # UTF-32 can be sliced without scanning from the start. Decoding strips one BOM, so prepend one to each slice.
        def decode_slice(index: Column) -> Column:
            start = encoded.cuts[index]
            end = encoded.cuts[index + 1]
            code_units = F.substring(encoded.units, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), code_units), "UTF-32")

        return F.array_join(
            F.transform(
                F.sequence(F.lit(0), F.size(encoded.cuts) - 2, F.lit(2)), decode_slice
            ),
            mask,
        )

    return F.transform(
        F.array(
            F.struct(F.encode(text, "UTF-32").alias("units"), offsets.alias("cuts"))
        ),
        join_unmasked,
    )[0]


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]", **settings) -> DataFrame:
    """Mask every finding in ``text``, except those classified as examples.

    See :func:`scan_secrets` for settings and edge cases. All other text and columns are unchanged.
    """
    sensitive = F.filter("findings", lambda finding: finding.verdict != EXAMPLE)
    scanned = _with_findings(docs, **settings).withColumn("findings", sensitive)
    text, spans = F.col("text"), F.col("findings")
    return unnest_columns(
        scanned,
        text=F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(text),
    )
