"""File manifests: listings of remote files, their times, run intervals and routing to feed specs.

A manifest is a DataFrame with one row per file (``feed``, ``path``, ``name``,
``size``, ``file_time``, ...). Remote listings are polled repeatedly, so the
raw listing holds one row per file per poll; ``file_facts`` collapses it with
one aggregation keyed by ``(feed, path)``.

Routing gives each file to every spec of its feed whose regex it matches.
Files are joined with the specs of their feed and kept where the pattern
matches. A spec without a regex is the feed's catch-all and takes the files no
other spec of its feed claims.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.paths import render_directory_pattern
from feedyard.functions.times import interval_end_of, interval_start_of, parse_compact_time, strftime_render

# Feed defaults for spec fields left NULL.
DEFAULT_UNZIP = False
DEFAULT_DECRYPT = False
DEFAULT_IMPORT = True
DEFAULT_DATE_FORMAT = "%Y-%m"

# The lower bound used when a job has never run, and the default upper bound.
EARLIEST = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
LATEST = dt.datetime(2999, 12, 31, tzinfo=dt.timezone.utc)


def effective_specs(specs: DataFrame) -> DataFrame:
    """Specs with NULL flags and formats replaced by the feed defaults."""
    return specs.select(
        "spec_id", "feed", "spec", "search_expr", "unzipped_search_expr", "directory_pattern", "config_path",
        F.coalesce("unzip", F.lit(DEFAULT_UNZIP)).alias("unzip"),
        F.coalesce("gpg_decrypt", F.lit(DEFAULT_DECRYPT)).alias("gpg_decrypt"),
        F.coalesce("import_file", F.lit(DEFAULT_IMPORT)).alias("import_file"),
        F.coalesce("output_date_format", F.lit(DEFAULT_DATE_FORMAT)).alias("output_date_format"),
    )


def file_time(mtime: str = "mtime", modify: str = "modify") -> Column:
    """A listed entry's time: its mtime, else the parsed compact ``modify`` fact."""
    return F.coalesce(F.col(mtime), parse_compact_time(modify))


def listed_files(listing: DataFrame) -> DataFrame:
    """Listing rows of regular files, with ``file_time`` per row."""
    return listing.where(F.col("kind") == "file").withColumn("file_time", file_time())


def file_facts(listing: DataFrame) -> DataFrame:
    """One row per listed file ``(feed, path)``.

    ``file_time`` comes from the latest poll that carried a valid time;
    ``size`` from the latest poll (ties: the largest size); ``n_polls`` counts
    distinct poll times, ``n_sizes`` distinct non-NULL sizes.
    """
    rows = listed_files(listing)
    timed = F.when(F.col("file_time").isNotNull(), F.col("listed_at"))
    return rows.groupBy("feed", "path").agg(
        F.max_by("name", "listed_at").alias("name"),
        F.max(F.struct("listed_at", "size")).getField("size").alias("size"),
        F.max_by("file_time", timed).alias("file_time"),
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
        F.count_distinct("listed_at").alias("n_polls"),
        F.count_distinct("size").alias("n_sizes"),
    )


def distinct_files(listing: DataFrame) -> DataFrame:
    """Distinct ``(feed, path, name)`` of regular files, any time."""
    return listing.where(F.col("kind") == "file").select("feed", "path", "name").distinct()


def in_interval(ts: Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    """``lo < ts <= hi``: run intervals are open on the left and closed on the right."""
    return (ts > F.lit(lo)) & (ts <= F.lit(hi))


def with_interval(files: DataFrame, anchor_hour: int = 12, time_col: str = "file_time") -> DataFrame:
    """Add ``interval_start`` and ``interval_end`` of the daily right-closed interval holding the time."""
    return files.withColumn("interval_start", interval_start_of(F.col(time_col), anchor_hour)).withColumn(
        "interval_end", interval_end_of(F.col(time_col), anchor_hour)
    )


def route(files: DataFrame, specs: DataFrame, catch_all: bool = True, only_catch_all: bool = False) -> DataFrame:
    """One row per (file, spec) the file is routed to, with ``spec_id`` added.

    A file goes to every regex spec of its feed whose pattern it contains a
    match of (Java regex, case-sensitive, unanchored). With ``catch_all``,
    files no regex spec claims go to the feed's catch-all spec(s), if any.
    """
    patterns = specs.where("search_expr IS NOT NULL").select(F.col("feed").alias("_feed"), "spec_id", F.col("search_expr").alias("_expr"))
    match = (F.col("feed") == F.col("_feed")) & F.rlike(F.col("name"), F.col("_expr"))
    claimed = files.join(patterns, match).select(*files.columns, "spec_id")
    if not catch_all and not only_catch_all:
        return claimed
    rest = specs.where("search_expr IS NULL").select("feed", "spec_id")
    left = files.join(patterns.drop("spec_id"), match, "left_anti").join(rest, "feed").select(*files.columns, "spec_id")
    return left if only_catch_all else claimed.unionByName(left)


def with_spec(routed: DataFrame, specs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Attach spec attributes to routed files; a name that ``routed`` has already gets the prefix ``spec_``."""
    named = [F.col(c).alias(f"spec_{c}") if c in routed.columns else F.col(c) for c in columns if c != "spec_id"]
    return routed.join(specs.select("spec_id", *named), "spec_id")


def landing_dir(date_ts: Column, type_text: str = "csv") -> Column:
    """A spec's landing folder for a run date: ``<date>`` rendered with the spec's strftime format."""
    return render_directory_pattern(
        F.col("directory_pattern"), strftime_render(F.col("output_date_format"), date_ts), type_text
    )


def mirror_pairs(names: DataFrame, target_listing: DataFrame) -> DataFrame:
    """Every (target, name) pair with ``present`` = the target already lists that exact name.

    All targets stand in one row, which every name meets; one equi-join on
    ``(target, name)`` against the targets' listing marks what exists.
    """
    targets = target_listing.agg(F.collect_set("target").alias("_targets"))
    pairs = names.select("name").crossJoin(targets).select(F.explode("_targets").alias("target"), "name")
    held = target_listing.select("target", "name").distinct().withColumn("present", F.lit(True))
    joined = pairs.join(held, ["target", "name"], "left")
    return joined.select("target", "name", F.coalesce("present", F.lit(False)).alias("present"))


def pending_names(names: DataFrame, target_listing: DataFrame) -> DataFrame:
    """Per target, how many of the distinct ``names`` it does not hold (``pending``): all names less those it holds."""
    held = target_listing.select("target", "name").distinct()
    listed = names.where(F.col("name").isNotNull()).select("name", F.lit(1).alias("_listed"))
    per_target = held.join(listed, "name", "left").groupBy("target").agg(F.count("_listed").alias("_held"))
    total = listed.agg(F.count(F.lit(1)).alias("_total"))
    return per_target.crossJoin(total).select("target", (F.col("_total") - F.col("_held")).alias("pending"))
