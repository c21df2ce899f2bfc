"""Classify URL captures against the blocklists and allowlists in effect at fetch time.

Uses only built-in Spark expressions. Timestamps are compared as wall-clock times, without a time zone.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.llm.tables import unique_column_name
from crosstally.operators.ordered_groups import (
    SLICE_ROWS,
    OrderedGroups,
    next_non_null,
    previous_non_null,
)
from crosstally.workspace import materialize, scratch_tables

# Matches scheme, user, host (group 1), port and path (group 2). List entries have only a host and an optional path.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#]*)"

# Time bins are 2 ** (level * _LEVEL_BITS) seconds wide. A single top-level bin covers the entire calendar range.
_LEVEL_BITS = 4
_TOP_LEVEL = 10


def build_validity_intervals(
    entries: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Convert timestamped list entries into validity intervals for each list and rule.

    An entry has ``list_name``, ``pattern``, ``action`` (``add`` or ``remove``) and ``effective_at``. A pattern is a
    domain, which also matches subdomains, with an optional path, which also matches subpaths. Returns ``list_name``,
    ``domain``, ``path`` (an array of segments), ``valid_from`` and ``valid_to`` (exclusive, or null if still valid).

    Adding a listed rule or removing an unlisted one is a no-op, and an add overrides a remove with the same timestamp.
    Entries with a null field, no domain or an unknown action are ignored. The history of a rule with more than about
    ``slice_rows`` distinct timestamps is split across tasks.
    """
    rule_keys = ["list_name", "domain", "path"]
    events = entries.filter(F.col("action").isin("add", "remove")).select(
        "list_name",
        F.nullif(F.array_join(_host_labels("pattern"), "."), F.lit("")).alias("domain"),
        _path_segments("pattern").alias("path"),
        F.col("effective_at").try_cast("timestamp_ntz").alias("valid_from"),
        (F.col("action") == "add").alias("listed"),
    )
    deduplicated = materialize(
        events.dropna()
        .groupBy(*rule_keys, "valid_from")
        .agg(F.bool_or("listed").alias("listed"))
    )
    history = OrderedGroups.of(
        deduplicated, rule_keys, ["valid_from"], slice_rows
    ).annotate(was_listed=previous_non_null("listed"))
    changes = history.transform(
        lambda df: df.filter("listed != coalesce(was_listed, false)")
    )
    intervals = changes.annotate(valid_to=next_non_null("valid_from")).rows
    return intervals.filter("listed").select(*rule_keys, "valid_from", "valid_to")


def classify_captures(
    captures: DataFrame, intervals: DataFrame, allow_lists: Collection[str] = ()
) -> DataFrame:
    """Join each row's ``url``, as of its ``fetched_at``, to the output of `build_validity_intervals`.

    Adds ``lists`` (sorted names of all lists matching at that time), the deciding ``rule``, and ``blocked``. Precedence
    goes to the longest domain, then the longest path, then rules in ``allow_lists``. Host matching ignores case, port
    and trailing dot; path segments must match exactly. Every row is returned once. A row with a null timestamp or no
    host matches no list, has no rule and is not blocked.
    """
    fetch_time = F.col("fetched_at").try_cast("timestamp_ntz")
    distinct_captures = (
        captures.select("url", fetch_time.alias("moment")).dropna().distinct()
    )
    is_allow_rule = F.col("list_name").isin(list(allow_lists))
    rule = F.concat_ws("/", "domain", "path")
    best_match = F.max(
        F.struct(
            F.length("domain"),
            "depth",
            is_allow_rule.alias("allows"),
            rule.alias("rule"),
        )
    )
    result_col = unique_column_name(captures, "_verdict")
    with scratch_tables(captures.sparkSession) as stage:
        binned = stage(_bin_intervals(intervals))
        matches = _join_active_rules(
            distinct_captures,
            stage(binned.select("domain", "depth", "level").distinct()),
            binned,
        )
        results = matches.groupBy("url", "moment").agg(
            F.array_sort(F.collect_set("list_name")).alias("lists"),
            best_match.alias("decisive"),
        )
        results = materialize(
            results.select("url", "moment", "lists", "decisive.rule", "decisive.allows")
        )
    result = F.col(result_col)
    join_condition = (F.col("url") == result["url"]) & (fetch_time == result["moment"])
    joined = captures.join(
        results.select(F.struct("*").alias(result_col)), join_condition, "left"
    )
    output_columns = {
        "lists": F.coalesce(result["lists"], F.array().cast("array<string>")),
        "rule": result["rule"],
        "blocked": F.coalesce(~result["allows"], F.lit(False)),
    }
    return joined.withColumns(output_columns).drop(result_col)


def _bin_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into the one or two time bins it overlaps, at the lowest ``level`` with wide enough bins.

    Intervals for the same list and rule never overlap, so few share a bin regardless of the length of the history.
    """
    start = _to_seconds("valid_from")
    end = _to_seconds("valid_to")
    level = F.coalesce(
        F.ceil(F.log2(end - start + 1) / _LEVEL_BITS).cast("int"), F.lit(_TOP_LEVEL)
    )
    with_level = intervals.withColumns({"level": level, "depth": F.array_size("path")})
    return with_level.withColumn(
        "bin",
        F.explode(F.sequence(_time_bin(start), _time_bin(F.coalesce(end, start)))),
    )


def _join_active_rules(
    captures: DataFrame, domain_index: DataFrame, binned: DataFrame
) -> DataFrame:
    """Run the as-of join as two equi-joins, so that Spark can split skewed domains.

    The first looks up the path depths and bin levels used by each candidate domain, which filters out most captures.
    The second matches only the intervals for that exact rule in the capture's time bin.
    """
    max_labels = (
        domain_index.agg(F.max(F.array_size(F.split("domain", r"\.")))).first()[0] or 1
    )
    parsed = captures.withColumns(
        {"labels": _host_labels("url"), "segments": _path_segments("url")}
    ).filter("size(labels) > 0")
    suffix_lengths = F.explode(
        F.sequence(F.lit(1), F.least(F.array_size("labels"), F.lit(max_labels)))
    )
    domain = F.array_join(F.slice("labels", -F.col("count"), F.col("count")), ".")
    probes = (
        parsed.withColumn("count", suffix_lengths)
        .withColumn("domain", domain)
        .join(domain_index, "domain")
    )
    probes = probes.withColumns(
        {
            "path": F.slice("segments", 1, F.col("depth")),
            "bin": _time_bin(_to_seconds("moment")),
        }
    )
    matches = probes.join(binned, ["domain", "depth", "path", "level", "bin"])
    return matches.filter(
        "valid_from <= moment AND (valid_to IS NULL OR moment < valid_to)"
    )


def _host_labels(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url_col, _URL_PATTERN, 2)), "/"), ""
    )


def _to_seconds(timestamp_col: str) -> Column:
    return (F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "long"
    )


def _time_bin(seconds: Column) -> Column:
    return F.call_function("shiftright", seconds, F.col("level") * _LEVEL_BITS)
