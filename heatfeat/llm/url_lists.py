"""Filter web captures against the URL blocklist and allowlist as of each capture's fetch time.

A list is a changelog of timestamped entries with these columns:

- ``domain`` and ``path``: the rule. It matches the domain and its subdomains, and path prefixes of
  whole segments; a null or empty path matches all paths. Hosts are case-insensitive; paths are not.
- ``action``: ``block``, ``allow``, or ``remove`` to delete the rule from the list.
- ``category``: the reason, as free text.
- ``listed_at`` and a nullable ``expires_at``.

All timestamps are wall-clock times in a single time zone. Only the DataFrame API is used. Captures
and entries are unioned into one range-partitioned timeline, so neither a hot host (say, a third of
all captures) nor a frequently updated rule causes join fan-out or a skewed task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatfeat.llm.corpus import pack_row_struct
from heatfeat.operators.frames import union_all
from heatfeat.operators.running import with_range_partitioned_aggregates
from heatfeat.operators.skew import lookup_join
from heatfeat.sources.storage import materialize

# Captures the host (group 1) and path (group 2), skipping any scheme, user info and port.
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[\d.]+)$"

_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"

# In ascending precedence, to break ties between entries with the same rule and timestamp.
_ACTIONS = ("remove", "allow", "block")

_ENTRY_COLUMNS = ("rule", "category", "valid_from", "valid_to")
_ADDED_COLUMNS = ("host", "verdict", *_ENTRY_COLUMNS, "kept")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build each rule's history as non-overlapping ``[valid_from, valid_to)`` intervals.

    An entry is valid until it expires or the rule's next entry supersedes it; ``valid_to`` is null
    if neither applies. ``rule`` is the normalized domain and path, and ``labels`` and ``segments``
    count their parts. Entries without a domain, a timestamp or a known action are ignored. Ties on
    timestamp are broken by action (``block`` > ``allow`` > ``remove``), then by latest expiry.
    """
    domain = _normalize_host(F.col("domain"))
    segments = _split_path(F.col("path"))
    action = F.lower(F.trim("action"))
    expiry = F.col("expires_at").cast("timestamp_ntz")
    entry = F.struct(
        F.array_position(F.lit(list(_ACTIONS)), action).alias("rank"),
        expiry.isNull().alias("lasts"),
        expiry.alias("expires_at"),
        action.alias("action"),
        "category",
    )
    changes = (
        entries.where(
            (domain != "") & action.isin(*_ACTIONS) & F.col("listed_at").isNotNull()
        )
        .groupBy(
            F.concat_ws("/", domain, segments).alias("rule"),
            F.size(_split_host(domain)).alias("labels"),
            F.size(segments).alias("segments"),
            F.col("listed_at").cast("timestamp_ntz").alias("valid_from"),
        )
        .agg(F.max(entry).alias("entry"))
        .selectExpr(
            "*", f"timestampdiff(MICROSECOND, valid_from, {_MAX_TIMESTAMP}) AS age"
        )
        .selectExpr("*", "struct(age, valid_from) AS change")
    )
    # With rows sorted newest first, an entry is superseded by the oldest of the preceding rows.
    return (
        with_range_partitioned_aggregates(changes, ["rule"], ["age"], maxima=["change"])
        .withColumn("valid_to", F.least("entry.expires_at", "change_peak.valid_from"))
        .where("entry.action != 'remove' AND (valid_to <= valid_from) IS NOT TRUE")
        .select(
            "rule",
            "labels",
            "segments",
            "entry.action",
            "entry.category",
            *_ENTRY_COLUMNS[2:],
        )
    )


def with_list_verdict(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture's ``url`` using the entries that were active at its ``fetched_at``.

    Adds ``host``, ``verdict``, the matched entry's ``rule``, ``category``, ``valid_from`` and
    ``valid_to``, and ``kept``. The longest domain match takes precedence, then the longest path
    match. The verdict is ``block``, ``allow``, ``unlisted``, or ``invalid`` for a URL that is null
    or has no host; ``kept`` is false for blocked and invalid captures. A capture with a null
    ``fetched_at`` is matched against open-ended entries. Duplicate rows are preserved.
    """
    intervals = materialize(build_validity_intervals(entries))
    fetch_time = F.coalesce(
        F.col("fetched_at").cast("timestamp_ntz"), F.expr(_MAX_TIMESTAMP)
    )
    parsed = captures.select(
        pack_row_struct(captures, *_ADDED_COLUMNS),
        F.nullif(
            _normalize_host(F.regexp_extract("url", _URL_PATTERN, 1)), F.lit("")
        ).alias("host"),
        F.regexp_extract("url", _URL_PATTERN, 2).alias("path"),
        fetch_time.alias("time"),
    )
    join_keys = ["host", "path", "time"]
    best_matches = (
        _join_active_entries(
            _match_candidate_rules(parsed.select(*join_keys), intervals), intervals
        )
        .groupBy(*join_keys)
        .agg(
            F.max_by("entry", F.struct("entry.labels", "entry.segments")).alias("entry")
        )
    )
    return (
        lookup_join(parsed, materialize(best_matches), join_keys, "left")
        .select("row", "host", "entry.*")
        .withColumn(
            "verdict", F.expr("IF(host IS NULL, 'invalid', nvl(action, 'unlisted'))")
        )
        .withColumn("kept", F.col("verdict").isin("allow", "unlisted"))
        .select("row.*", *_ADDED_COLUMNS)
    )


def _match_candidate_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each capture with every matching ``rule`` that was listed at any time."""
    # Cap the expansion at the maximum rule depth to limit fan-out from deeply nested URLs.
    max_depths = intervals.agg(F.max("labels"), F.max("segments")).first()
    max_labels = F.lit(max_depths[0] or 1)
    max_segments = F.lit(max_depths[1] or 0)
    domain_suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size("labels"), max_labels)),
        lambda count: F.array_join(F.slice("labels", -count, count), "."),
    )
    path_depth = F.explode(
        F.sequence(F.lit(0), F.least(F.size("segments"), max_segments))
    )
    candidates = (
        captures.where("host IS NOT NULL")
        .withColumns(
            {
                "labels": _split_host(F.col("host")),
                "segments": _split_path(F.col("path")),
            }
        )
        .withColumn("domain", F.explode(domain_suffixes))
        .withColumn("depth", path_depth)
        .withColumn(
            "rule", F.concat_ws("/", "domain", F.slice("segments", 1, F.col("depth")))
        )
        .select(*captures.columns, "rule")
    )
    listed_rules = materialize(intervals.select("rule").distinct())
    return materialize(lookup_join(candidates, listed_rules, ["rule"], "left_semi"))


def _join_active_entries(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to its rule's latest interval, dropping matches that have ended."""
    entry = F.struct("valid_from", *intervals.drop("valid_from").columns).alias("entry")
    timeline = union_all(
        [
            candidates.withColumn("is_capture", F.lit(True)),
            intervals.select("rule", F.col("valid_from").alias("time"), entry),
        ]
    )
    return (
        with_range_partitioned_aggregates(
            timeline, ["rule"], ["time", "is_capture"], maxima=["entry"]
        )
        .withColumn("entry", F.col("entry_peak"))
        .where(
            "is_capture AND entry IS NOT NULL AND (entry.valid_to <= time) IS NOT TRUE"
        )
    )


def _normalize_host(host: Column) -> Column:
    return F.btrim(F.lower(host), F.lit(" .*"))


def _split_host(host: Column) -> Column:
    """Split a hostname into labels, treating an IP address as a single label."""
    return F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(
        F.split(host, r"\.")
    )


def _split_path(path: Column) -> Column:
    """Split a path into segments, percent-decoding it first if all its escapes are valid."""
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.array_remove(
        F.split(F.trim(F.coalesce(decoded, path, F.lit(""))), "/"), ""
    )
