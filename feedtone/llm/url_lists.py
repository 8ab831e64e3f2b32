"""Match web captures against the URL blocklists and allowlists in effect at fetch time.

An entry is a host, which also matches its subdomains, and an optional path prefix:
``example.org`` or ``forum.example.org/members``. Each capture is exploded into the few candidate
entries that could match it. For candidates that have ever been listed, an as-of join finds the only
validity interval that can contain the fetch time, so the cost per capture does not depend on how
often an entry has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtone.functions.arrays import let
from feedtone.llm.as_of import join_as_of
from feedtone.llm.frames import pack_rows, content_digest, unpack_rows
from feedtone.operators.joins import join_stored
from feedtone.storage.scratch import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log to intervals with ``action``, ``valid_from`` and exclusive ``valid_to``.

    Each change has a ``list_name``, an ``entry``, an ``effective_at`` timestamp and an ``action``
    (``block``, ``allow`` or ``remove``). It is valid until the same list sets a different action
    for that entry; ``valid_to`` is null if it never does. For simultaneous changes, the precedence
    is ``block``, then ``allow``, then ``remove``. Changes without a host, a timestamp or a known
    action are ignored.
    """
    entry = F.col("entry")
    priority = F.array_position(
        F.lit([REMOVE, ALLOW, BLOCK]), F.lower(F.trim("action"))
    )
    valid_changes = changes.filter((priority > 0) & F.col("effective_at").isNotNull())
    deduplicated = (
        valid_changes.filter(F.size(_host_labels(entry)) > 0)
        .groupBy(
            "list_name",
            _format_entry(_host_labels(entry), _path_segments(entry)).alias("entry"),
            "effective_at",
        )
        .agg(F.max_by(F.lower(F.trim("action")), priority).alias("action"))
    )
    entry_window = Window.partitionBy("list_name", "entry").orderBy("effective_at")
    transitions = deduplicated.withColumn(
        "before", F.lag("action").over(entry_window)
    ).filter(~F.col("action").eqNullSafe(F.col("before")))
    intervals = transitions.select(
        "list_name",
        "entry",
        "action",
        F.col("effective_at").alias("valid_from"),
        F.lead("effective_at").over(entry_window).alias("valid_to"),
    )
    return intervals.filter(F.col("action") != REMOVE)


def apply_url_lists(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Flag blocked captures using the list entries that matched ``url`` at ``fetched_at``.

    Adds ``blocked``, ``n_active`` (the number of matching entries), and the ``list_name``,
    ``entry``, ``valid_from`` and ``valid_to`` of the best match, replacing columns of the same
    names. The best match has the longest host, then the longest path; ties go to ``block``, then to
    the list name that sorts last.

    Matching ignores the scheme, user, port, query, fragment and empty parts of a URL, and only the
    path is case-sensitive. A capture without a host or a timestamp matches nothing and is not
    blocked. Duplicate rows get the same result. Empty ``captures`` returns no rows, and empty
    ``changes`` blocks nothing.
    """
    intervals = materialize(build_validity_intervals(changes))
    n_labels = F.size(_host_labels(F.col("entry")))
    n_segments = F.size(_path_segments(F.col("entry")))
    max_depths = intervals.agg(
        *(F.zeroifnull(F.max(n)) for n in (n_labels, n_segments))
    ).first()

    url = F.col("url").cast("string")
    fetched_at = F.col("fetched_at")
    fetch_key = content_digest(F.concat_ws(" ", F.xxhash64(fetched_at), url))
    fetches = captures.select(url.alias("url"), fetched_at).dropna().distinct()
    candidate_entry = F.explode(_covering_entries(F.col("url"), *max_depths)).alias(
        "entry"
    )
    candidates = fetches.select(fetch_key.alias("fetch"), fetched_at, candidate_entry)
    join_keys = ["entry", "list_name"]
    matched = join_stored(
        candidates, materialize(intervals.select(join_keys).distinct()), "entry"
    )
    latest = join_as_of(
        matched, intervals, join_keys, at="fetched_at", since="valid_from"
    )
    active = latest.filter("fetched_at < valid_to OR valid_to IS NULL")
    match_cols = ("list_name", "entry", "valid_from", "valid_to")
    is_blocked = (F.col("action") == BLOCK).alias("blocked")
    best_matches = active.groupBy("fetch").agg(
        F.count("*").alias("n_active"),
        F.max(F.struct(n_labels, n_segments, is_blocked, *match_cols)).alias("top"),
    )
    decisions = best_matches.select(
        "fetch", "n_active", *(f"top.{name}" for name in ("blocked", *match_cols))
    )
    joined = join_stored(
        pack_rows(captures, fetch=fetch_key), materialize(decisions), "fetch", "left"
    )
    return unpack_rows(
        joined.fillna({"blocked": False, "n_active": 0}),
        "blocked",
        "n_active",
        *match_cols,
    )


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _format_entry(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _covering_entries(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every combination of host suffix and path prefix, up to the given depths."""

    def depth_range(parts: Column, max_depth: int) -> Column:
        return F.sequence(F.lit(0), F.least(F.size(parts), F.lit(max_depth)))

    def build_entries(labels: Column, segments: Column) -> Column:
        def entries_for_suffix(n_labels: Column) -> Column:
            host = F.slice(labels, -n_labels, n_labels)
            depths = depth_range(segments, max_segments)
            return F.transform(
                depths, lambda depth: _format_entry(host, F.slice(segments, 1, depth))
            )

        return F.flatten(
            F.transform(
                F.array_remove(depth_range(labels, max_labels), 0), entries_for_suffix
            )
        )

    return let(
        _host_labels(url),
        lambda labels: let(
            _path_segments(url), lambda segments: build_entries(labels, segments)
        ),
    )
