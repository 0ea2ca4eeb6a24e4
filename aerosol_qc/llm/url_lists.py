"""Point-in-time URL filtering against block and allow lists, as of each page's fetch time. Uses no Python workers.

A list is a change log whose entries have a `pattern`, an `effective_at` timestamp, and an `action` of "block", "allow"
or "remove". A pattern is a host, which also matches its subdomains, and an optional path, which matches everything
below it. Each entry is valid until the next entry for the same pattern.

To avoid skew, no step loads a pattern's full history or all of a host's captures into one task. Both are partitioned
by time period, and the captures within a period are salted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.session import materialize, shuffle_partitions

PERIOD_DAYS = 30
MULTI_PERIOD_SENTINEL = -(2**62)
CAPTURE_KEY = ["url", "fetched_at"]

# In ascending order of precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Matches an optional scheme and user info, the host, an optional port, and the path without query or fragment.
URL_REGEX = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^:/?#\s]*)[^/?#]*([^?#\s]*)"


def _extract_host_labels(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_col, URL_REGEX, 1)), r"\."), ""
    )


def _extract_path_segments(url_col: str) -> Column:
    path = F.regexp_extract(url_col, URL_REGEX, 2)
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.array_remove(F.split(F.coalesce(decoded, path), "/"), "")


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _period_index(timestamp_col: str) -> Column:
    return F.floor(F.unix_date(F.col(timestamp_col).cast("date")) / PERIOD_DAYS)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the intervals `[valid_from, valid_to)` in which each normalised `pattern` had a block or allow `action`.

    `valid_to` is null for open-ended intervals. Duplicate entries, and entries without a host, a timestamp or a known
    action, are ignored.
    """
    labels = _extract_host_labels("pattern")
    segments = _extract_path_segments("pattern")
    actions = F.array(*map(F.lit, ACTIONS))
    parsed = entries.select(
        _build_url_pattern(labels, segments).alias("pattern"),
        F.array_size(labels).alias("labels"),
        F.array_size(segments).alias("segments"),
        F.col("effective_at").alias("valid_from"),
        F.array_position(actions, F.lower("action")).cast("int").alias("precedence"),
    ).filter("labels > 0 AND precedence > 0 AND valid_from IS NOT NULL")
    changes = parsed.groupBy(
        "pattern",
        "labels",
        "segments",
        "valid_from",
        _period_index("valid_from").alias("period"),
    ).agg(F.element_at(actions, F.max("precedence")).alias("action"))
    first_changes = changes.groupBy("pattern", "period").agg(
        F.min("valid_from").alias("first")
    )
    next_changes = first_changes.withColumn(
        "next", F.lead("first").over(Window.partitionBy("pattern").orderBy("period"))
    )
    period_window = Window.partitionBy("pattern", "period").orderBy("valid_from")
    intervals = changes.join(next_changes, ["pattern", "period"]).withColumn(
        "valid_to", F.coalesce(F.lead("valid_from").over(period_window), "next")
    )
    return intervals.filter("action != 'remove'").select(
        "pattern", "labels", "segments", "action", "valid_from", "valid_to"
    )


def _generate_candidate_patterns(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Generate every pattern that matches each distinct capture, up to the longest host and path in the list."""
    distinct_captures = captures.select(*CAPTURE_KEY).dropna().distinct()
    parsed = distinct_captures.withColumns(
        {"labels": _extract_host_labels("url"), "path": _extract_path_segments("url")}
    ).filter("size(labels) > 0")
    label_counts = F.sequence(
        F.lit(1), F.least(F.array_size("labels"), F.lit(max_labels))
    )
    path_depths = F.sequence(
        F.lit(0), F.least(F.array_size("path"), F.lit(max_segments))
    )
    exploded = parsed.withColumn("size", F.explode(label_counts)).withColumn(
        "depth", F.explode(path_depths)
    )
    return exploded.select(
        *CAPTURE_KEY,
        _build_url_pattern(
            F.slice("labels", -F.col("size"), F.col("size")),
            F.slice("path", 1, F.col("depth")),
        ).alias("pattern"),
        _period_index("fetched_at").alias("period"),
        F.pmod(
            F.xxhash64(*CAPTURE_KEY), F.lit(shuffle_partitions(captures.sparkSession))
        ).alias("salt"),
    )


def _join_overlapping_periods(
    intervals: DataFrame, fetch_ranges: DataFrame
) -> DataFrame:
    """Join each interval to the periods of its pattern whose `[earliest, latest]` fetch range it overlaps.

    A single-period interval is compared only with that period. Other intervals are compared with every period, but at
    most one of them starts in each period, which bounds the fan-out.
    """
    start_period = _period_index("valid_from")
    keyed_intervals = intervals.withColumn(
        "home",
        F.when(_period_index("valid_to") == start_period, start_period).otherwise(
            MULTI_PERIOD_SENTINEL
        ),
    )
    keyed_ranges = fetch_ranges.withColumn(
        "home", F.explode(F.array("period", F.lit(MULTI_PERIOD_SENTINEL)))
    )
    joined = keyed_intervals.join(keyed_ranges, ["pattern", "home"])
    return joined.filter("valid_from <= latest AND coalesce(valid_to > earliest, true)")


def _join_active_entries(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join candidates to their pattern's intervals by sorting both by time and forward-filling the latest one."""
    fetch_ranges = candidates.groupBy("pattern", "period").agg(
        F.min("fetched_at").alias("earliest"),
        F.max("fetched_at").alias("latest"),
        F.collect_set("salt").alias("salts"),
    )
    interval_starts = _join_overlapping_periods(intervals, fetch_ranges).select(
        "pattern",
        "period",
        F.explode("salts").alias("salt"),
        F.col("valid_from").alias("fetched_at"),
        F.struct(
            "labels", "segments", "pattern", "action", "valid_from", "valid_to"
        ).alias("begun"),
    )
    time_window = Window.partitionBy("pattern", "period", "salt").orderBy(
        "fetched_at", F.isnull("begun")
    )
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = candidates.unionByName(interval_starts, allowMissingColumns=True)
    forward_filled = timeline.withColumn(
        "entry", F.last("begun", ignorenulls=True).over(running_window)
    )
    return forward_filled.filter(
        "begun IS NULL AND entry IS NOT NULL AND coalesce(fetched_at < entry.valid_to, true)"
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each row as a `capture` struct with a `blocked` flag. Rows must have `url` and `fetched_at` columns.

    Among the matching entries valid at fetch time, the one with the longest host, then the longest path, takes
    precedence, and its `pattern`, `valid_from` and `valid_to` are included. Captures with no matching entry, host or
    timestamp are not blocked. Host matching ignores case, port and user info, and paths are percent-decoded.
    """
    intervals = materialize(build_validity_intervals(entries))
    max_labels, max_segments = intervals.agg(F.max("labels"), F.max("segments")).first()
    active_entries = _join_active_entries(
        _generate_candidate_patterns(captures, max_labels or 1, max_segments or 0),
        intervals,
    )
    best_matches = materialize(
        active_entries.groupBy(*CAPTURE_KEY).agg(F.max("entry").alias("entry"))
    )
    joined = captures.select(F.struct("*").alias("capture"), *CAPTURE_KEY).join(
        best_matches, CAPTURE_KEY, "left"
    )
    is_blocked = F.col("entry.action").eqNullSafe("block").alias("blocked")
    return joined.select(
        "capture", is_blocked, "entry.pattern", "entry.valid_from", "entry.valid_to"
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the rows that `classify_captures` flags as blocked, preserving all input columns."""
    return (
        classify_captures(captures, entries).filter("NOT blocked").select("capture.*")
    )
