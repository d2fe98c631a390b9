"""Point-in-time classification of web captures against the blocklists and allowlists in effect at fetch time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.cluster.skew import join_sized_summary, join_summary
from barcast.llm.rows import checkpoint_rows, unnest_columns, nest_columns

# Optional scheme and user, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"

# Time buckets are 2 ** level microseconds wide, where level is a multiple of _LEVEL_STEP.
_LEVEL_STEP = 4
_TOP_LEVEL = 60

# A rule's history is partitioned for sorting into periods of 2 ** 36 microseconds, about 19 hours.
_PERIOD_LEVEL = 36


def _to_epoch_micros(name: str) -> Column:
    return F.expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', CAST({name} AS timestamp_ntz))"
    )


def _from_epoch_micros(name: str) -> Column:
    return F.expr(
        f"timestampadd(MICROSECOND, {name}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )


def _host_labels(url_column: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_column, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_column: str) -> Column:
    return F.array_remove(
        F.split(F.regexp_extract(url_column, _URL_PATTERN, 2), "/"), ""
    )


def _rule_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped entries into validity intervals per list and rule.

    Returns ``list_name``, ``rule``, its counts of host ``labels`` and path ``segments``, ``blocks``, and ``start`` and
    ``end`` in microseconds; ``end`` is exclusive, and null if the rule is still active. A rule's intervals never
    overlap. The window is also partitioned by period, so a rule with many entries does not skew a single task.
    """
    valid_entries = entries.filter(
        "dated_at IS NOT NULL AND action IN ('block', 'allow', 'remove')"
    )
    parsed = valid_entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        _rule_key(_host_labels("pattern"), _path_segments("pattern")).alias("rule"),
        F.size(_host_labels("pattern")).alias("labels"),
        F.size(_path_segments("pattern")).alias("segments"),
        _to_epoch_micros("dated_at").alias("start"),
        F.expr("array_position(array('remove', 'allow', 'block'), action) AS severity"),
    ).filter("labels > 0")
    events = parsed.groupBy("list_name", "rule", "labels", "segments", "start").agg(
        F.max("severity").alias("severity")
    )
    events = checkpoint_rows(
        events.withColumn("period", F.shiftright("start", _PERIOD_LEVEL))
    )

    keys = ["list_name", "rule", "period"]
    next_period_start = F.lead(F.min("start")).over(
        Window.partitionBy("list_name", "rule").orderBy("period")
    )
    periods = events.groupBy(*keys).agg(next_period_start.alias("following"))
    end = F.coalesce(
        F.lead("start").over(Window.partitionBy(*keys).orderBy("start")), "following"
    )
    intervals = events.join(periods, keys).withColumn("end", end).filter("severity > 1")
    return intervals.selectExpr(
        "list_name",
        "rule",
        "labels",
        "segments",
        "severity = 3 AS blocks",
        "start",
        "end",
    )


def _bucket_intervals(intervals: DataFrame) -> DataFrame:
    """Assign each interval to the one or two time buckets it overlaps, at a level chosen from its length.

    Intervals of the same list and rule do not overlap, so a bucket holds at most ``2 ** _LEVEL_STEP + 2`` of them.
    """
    level = F.expr(
        f"int(least(ceil(log2(end - start) / {_LEVEL_STEP}) * {_LEVEL_STEP}, {_TOP_LEVEL}))"
    )
    buckets = F.expr(
        "explode(sequence(shiftright(start, level), coalesce(shiftright(end - 1, level), 0)))"
    )
    return intervals.withColumn("level", level).withColumn("bucket", buckets)


def _expand_candidate_rules(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into its candidate rule keys, one per domain suffix and path prefix."""
    parsed = captures.select(
        "capture",
        "time",
        _host_labels("url").alias("labels"),
        _path_segments("url").alias("segments"),
    )
    with_host = parsed.filter("size(labels) > 0")
    hosts = with_host.withColumn(
        "label_count",
        F.expr(f"explode(sequence(1, least(size(labels), {max_labels})))"),
    )
    paths = hosts.withColumn(
        "depth", F.expr(f"explode(sequence(0, least(size(segments), {max_segments})))")
    )
    rule = _rule_key(
        F.expr("slice(labels, -label_count, label_count)"),
        F.expr("slice(segments, 1, depth)"),
    )
    return paths.select("capture", "time", rule.alias("rule"))


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture (``url``, ``fetched_at``) using the list entries active at its fetch time.

    An entry has ``list_name``, ``pattern``, ``action`` and ``dated_at``. The pattern is a domain, which also matches
    its subdomains, with an optional path, which also matches its subpaths. The action is ``block``, ``allow`` or
    ``remove``, and applies from ``dated_at`` until the list's next entry for that pattern (exclusive). Scheme, user,
    port, query, fragment and host case are ignored. Among active rules, precedence goes to the longest host, then
    the longest path, then block over allow, then the list name that sorts last.

    Adds ``blocked``, ``active_rules`` and the winning rule's ``list_name``, ``rule``, ``valid_from`` and ``valid_to``,
    overwriting columns with those names. The as-of join is an equi-join on rule and time bucket, so neither a very
    common host nor a rule with a long history causes row explosion.

    Returns one row per input row, preserving duplicates. A capture with a null or hostless URL or a null fetch time
    matches no rule and is not blocked. Nothing is blocked if ``entries`` is empty. Entries without a host, date or
    known action are ignored, and a null list name is treated as an empty string. For entries with the same timestamp,
    block overrides allow and allow overrides remove.
    """
    intervals = checkpoint_rows(_bucket_intervals(validity_intervals(entries)))
    row_count, max_labels, max_segments = intervals.agg(
        F.count("*"), F.max("labels"), F.max("segments")
    ).first()
    slot = F.concat_ws(" ", "rule", "level", "bucket").alias("slot")
    details = F.struct(
        "labels", "segments", "blocks", "list_name", "rule", "start", "end"
    )
    levels_by_rule = checkpoint_rows(
        intervals.groupBy("rule").agg(F.collect_set("level").alias("levels"))
    )
    intervals_by_slot = checkpoint_rows(
        intervals.groupBy(slot).agg(F.collect_list(details).alias("intervals"))
    )

    time = _to_epoch_micros("fetched_at")
    keyed = nest_columns(
        captures,
        capture=F.sha2(F.concat(time, F.lit(" "), "url"), 256),
        url=F.col("url"),
        time=time,
    )
    candidates = _expand_candidate_rules(
        keyed.filter("time IS NOT NULL"), max_labels or 1, max_segments or 0
    )
    matched = join_sized_summary(
        candidates, levels_by_rule, row_count, "rule"
    ).withColumn("level", F.explode("levels"))
    probes = (
        matched.withColumn("bucket", F.expr("shiftright(time, level)"))
        .select("capture", "time", slot)
        .distinct()
    )
    active_rules = join_sized_summary(
        probes, intervals_by_slot, row_count, "slot"
    ).selectExpr(
        "capture",
        "explode(filter(intervals, it -> it.start <= time AND (it.end IS NULL OR time < it.end))) AS entry",
    )
    winning_rules = active_rules.groupBy("capture").agg(
        F.max("entry").alias("entry"), F.count("*").alias("active")
    )
    return unnest_columns(
        join_summary(keyed, winning_rules, "capture", "left"),
        blocked=F.coalesce("entry.blocks", F.lit(False)),
        active_rules=F.coalesce("active", F.lit(0)),
        list_name=F.col("entry.list_name"),
        rule=F.col("entry.rule"),
        valid_from=_from_epoch_micros("entry.start"),
        valid_to=_from_epoch_micros("entry.end"),
    )
