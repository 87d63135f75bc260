"""Jobs over remote listings and feed specs: selection, intervals, routing, mirroring, monitoring.

Tables: ``inbound_listing`` (one row per entry per poll), ``feed_specs``
(routing rules), ``target_listing`` (what mirror targets hold), ``run_log``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.paths import base_name, bucket_of, key_of, regex_to_glob, render_directory_pattern, stem_of
from feedyard.functions.times import est_text, parse_compact_time, seconds_between, strftime_render
from feedyard.functions.udf import value_predicate
from feedyard.operators import checks
from feedyard.operators import manifest as mf
from feedyard.session import new_work_dir, use_utc
from feedyard.tables import read_table

UTC = dt.timezone.utc
FEED_START = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)
FEED_END = dt.datetime(2024, 6, 1, 12, tzinfo=UTC)
RUN_LO = dt.datetime(2024, 4, 10, 12, tzinfo=UTC)
RUN_HI = dt.datetime(2024, 4, 11, 12, tzinfo=UTC)


def listing(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "inbound_listing")


def specs(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return mf.effective_specs(read_table(spark, tables, "feed_specs"))


def latest_listing_per_path(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated polls collapsed into one current row per file."""
    facts = mf.file_facts(listing(spark, tables))
    return facts.select("feed", "path", "name", "size", "file_time", "first_listed_at", "last_listed_at", "n_polls")


def incomplete_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Files still being written: the size changed between polls, or a '.part' name."""
    facts = mf.file_facts(listing(spark, tables)).withColumn("partial_name", F.col("name").endswith(".part"))
    return facts.where((F.col("n_sizes") > 1) | F.col("partial_name")).select(
        "feed", "path", "n_sizes", "partial_name"
    )


def timed_files(spark: SparkSession, tables: str) -> DataFrame:
    return mf.file_facts(listing(spark, tables)).where(F.col("file_time").isNotNull())


def interval_batches(spark: SparkSession, tables: str, start: dt.datetime = FEED_START) -> DataFrame:
    """Each file's daily right-closed run interval, from the feed's start date on."""
    files = mf.with_interval(timed_files(spark, tables).where(F.col("file_time") > F.lit(start)))
    return files.select("feed", "path", "interval_start", "interval_end")


def feed_daily_summary(spark: SparkSession, tables: str, start: dt.datetime = FEED_START) -> DataFrame:
    """Files and bytes per feed and run interval, and how many were first listed after it closed."""
    files = mf.with_interval(timed_files(spark, tables).where(F.col("file_time") > F.lit(start)))
    return files.groupBy("feed", "interval_start").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count_if(F.col("first_listed_at") > F.col("interval_end")).alias("n_late"),
    )


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Files first listed after their interval had closed (an interval run never fetches them)."""
    files = mf.with_interval(timed_files(spark, tables))
    late = files.where(F.col("first_listed_at") > F.col("interval_end"))
    return late.select(
        "feed", "path", "file_time", "first_listed_at", "interval_end",
        seconds_between(F.col("interval_end"), F.col("first_listed_at")).alias("lateness_seconds"),
    )


def filter_files_by_name(spark: SparkSession, tables: str, pattern: str = r"REMIT_2024040\d") -> DataFrame:
    """Files whose base name contains a match of a Java regex (case-sensitive, unanchored)."""
    files = mf.distinct_files(listing(spark, tables))
    return files.where(F.col("name").rlike(pattern)).select("feed", "path", "name")


def filter_files_by_mtime(spark: SparkSession, tables: str, lo: dt.datetime = RUN_LO,
                          hi: dt.datetime = RUN_HI) -> DataFrame:
    """Regular files with ``lo < time <= hi``."""
    files = timed_files(spark, tables)
    return files.where(mf.in_interval(F.col("file_time"), lo, hi)).select("feed", "path", "name", "file_time")


def route_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every (spec, file) pair where the file's name matches the spec's regex, any time."""
    feed_specs = specs(spark, tables)
    routed = mf.route(mf.distinct_files(listing(spark, tables)), feed_specs, catch_all=False)
    routed = mf.with_spec(routed, feed_specs, ["spec"])
    return routed.select("spec_id", "spec", "feed", "path").distinct()


def route_unmatched_files(spark: SparkSession, tables: str) -> DataFrame:
    """Files no regex spec of their feed claims, given to the feed's catch-all spec."""
    feed_specs = specs(spark, tables)
    routed = mf.route(mf.distinct_files(listing(spark, tables)), feed_specs, only_catch_all=True)
    return routed.select("spec_id", "path").distinct()


def overlapping_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Files that several specs claim, and how many of those specs decrypt (and so delete) them."""
    feed_specs = specs(spark, tables)
    routed = mf.route(mf.distinct_files(listing(spark, tables)), feed_specs, catch_all=False)
    routed = mf.with_spec(routed.select("feed", "path", "spec_id").distinct(), feed_specs, ["gpg_decrypt"])
    per_file = routed.groupBy("feed", "path").agg(
        F.count(F.lit(1)).alias("n_specs"), F.count_if(F.col("gpg_decrypt")).alias("decrypting_specs")
    )
    return per_file.where(F.col("n_specs") >= 2)


#: What a run needs to know of a file's spec.
RUN_SPEC = ["directory_pattern", "output_date_format", "import_file", "unzip", "gpg_decrypt", "search_expr", "unzipped_search_expr", "config_path", "spec"]


def _planned(files: DataFrame, feed_specs: DataFrame) -> DataFrame:
    """Files with an ``interval_start``, each with every spec it is routed to and where that lands it."""
    files = files.select("feed", "path", "name", "file_time", "interval_start")
    return mf.with_spec(mf.route(files, feed_specs), feed_specs, RUN_SPEC).withColumn("landing_dir", mf.landing_dir(F.col("interval_start")))


def plan_feed_run(spark: SparkSession, tables: str, lo: dt.datetime = RUN_LO,
                  hi: dt.datetime = RUN_HI) -> DataFrame:
    """The manifest of one interval run: each selected file with every spec it is routed to."""
    files = timed_files(spark, tables).where(mf.in_interval(F.col("file_time"), lo, hi))
    return _planned(files.withColumn("interval_start", F.lit(lo)), specs(spark, tables))


def requests_of(plan: DataFrame) -> DataFrame:
    """One import request for each importing spec and interval that has files, fetched or not."""
    pattern = regex_to_glob(F.coalesce("unzipped_search_expr", "search_expr"))
    return plan.where("import_file").select(
        "spec_id", "interval_start", "config_path", strftime_render(F.col("output_date_format"), F.col("interval_start")).alias("file_date"),
        F.concat("landing_dir", F.lit("/"), pattern).alias("file_path")).distinct()


def land_plan(spark: SparkSession, tables: str, plan: DataFrame, root: str, work: str, gnupg_home: str | None = None) -> DataFrame:
    """Land a plan's fetched files below ``root`` and write its import requests; returns what the landing holds.

    ``work`` is a new folder of this run, for its reports (see ``landing.land_files``) and ``import_requests``.
    """
    from feedyard.operators import landing

    requests_of(plan).write.parquet(work + "/import_requests")
    return landing.land_files(plan, read_table(spark, tables, "fetched_files"), root, work, gnupg_home)


def run_feed_interval(spark: SparkSession, tables: str, lo: dt.datetime = RUN_LO, hi: dt.datetime = RUN_HI,
                      root: str | None = None, gnupg_home: str | None = None) -> DataFrame:
    """The whole feed run for one interval: select, route, fetch, unzip then decrypt, land, request imports.

    Files land below ``root``. A rerun lands nothing twice, also if later intervals have run since.
    Returns the run manifest, stored before the landing.
    """
    work = new_work_dir(spark, "ingest_feed")
    plan_feed_run(spark, tables, lo, hi).write.parquet(work + "/manifest")
    manifest = spark.read.parquet(work + "/manifest")
    land_plan(spark, tables, manifest, root or work + "/landing", work, gnupg_home)
    return manifest


def ingest_feed(spark: SparkSession, tables: str) -> DataFrame:
    run = run_feed_interval(spark, tables)
    return run.select("feed", "spec_id", "path", "name", "landing_dir", "import_file")


def empty_input_outcome(spark: SparkSession, tables: str, policy: str = "skip") -> DataFrame:
    """Per spec: files routed to it in the interval and whether its branch runs, skips or fails."""
    run = plan_feed_run(spark, tables)
    counts = run.groupBy("spec_id").agg(F.count(F.lit(1)).alias("n_files"))
    all_specs = read_table(spark, tables, "feed_specs").select("spec_id")
    joined = all_specs.join(counts, "spec_id", "left").select(
        "spec_id", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files")
    )
    return checks.empty_input_outcome(joined, "n_files", policy)


def plan_backfill(spark: SparkSession, tables: str, start: dt.datetime = FEED_START,
                  end: dt.datetime = FEED_END) -> DataFrame:
    """Interval selection and routing for every daily interval of ``(start, end]`` in one job.

    Each file falls in exactly one interval, so a backfill is the single-run
    plan with the interval computed per file; the landing date is the
    interval's start, never the clock of the run.
    """
    files = timed_files(spark, tables).where(mf.in_interval(F.col("file_time"), start, end))
    return _planned(mf.with_interval(files), specs(spark, tables))


def import_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The import requests of all runs over the backfill span: which config imports which landed files for which date."""
    return requests_of(plan_backfill(spark, tables))


def spec_interval_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Files and bytes each spec receives per run interval over the backfill span.

    Shows which branch of a feed carries the load, interval by interval,
    before a catch-up run is scheduled.
    """
    feed_specs = specs(spark, tables)
    files = timed_files(spark, tables).where(mf.in_interval(F.col("file_time"), FEED_START, FEED_END))
    files = mf.with_interval(files).select("feed", "path", "name", "size", "interval_start")
    routed = mf.route(files, feed_specs)
    return routed.groupBy("spec_id", "interval_start").agg(
        F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes")
    )


def fetch_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Routed files of the backfill span whose bytes were never fetched, per feed and interval.

    A path counts as fetched when the payload table holds any row for it, so
    only the payloads' path column is read, never their bytes. The anti join
    is keyed by path; ``n_specs`` is how many specs route the file. A rerun of
    the fetch step reads exactly these paths.
    """
    plan = plan_backfill(spark, tables)
    fetched = read_table(spark, tables, "inbound_payloads").select("path")
    missing = plan.join(fetched, "path", "left_anti")
    return missing.groupBy("feed", "interval_start", "path", "name").agg(
        F.count_distinct("spec_id").alias("n_specs")
    )


def stale_target_files(spark: SparkSession, tables: str) -> DataFrame:
    """Files a mirror target holds whose name no feed lists any more (exact names), for clean-up."""
    held = read_table(spark, tables, "target_listing").select("target", "name", "size", "mtime").distinct()
    listed = listing(spark, tables).where(F.col("kind") == "file").select("name").distinct()
    return held.join(listed, "name", "left_anti").select("target", "name", "size", "mtime")


def run_backfill(spark: SparkSession, tables: str, root: str, work: str, gnupg_home: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Catch up the feed over its whole span in one job: plan every interval, land, request imports.

    Each file falls in exactly one interval, so all intervals are planned and
    landed together; where two intervals land the same folder and name the
    later interval wins, exactly as runs in interval order would leave it.
    Returns the plan, stored before the landing, and what the landing holds.
    """
    plan_backfill(spark, tables).write.parquet(work + "/plan")
    plan = spark.read.parquet(work + "/plan")
    return plan, land_plan(spark, tables, plan, root, work, gnupg_home)


def backfill_feed(spark: SparkSession, tables: str) -> DataFrame:
    work = new_work_dir(spark, "backfill_feed")
    plan, _ = run_backfill(spark, tables, work + "/landing", work)
    return plan.select("interval_start", "feed", "spec_id", "path", "landing_dir")


def land_feed_files(spark: SparkSession, tables: str, root: str | None = None, gnupg_home: str | None = None) -> DataFrame:
    """Land all files of the backfill span, unpacked, and say what each key of the landing holds."""
    work = new_work_dir(spark, "land_feed_files")
    _, state = run_backfill(spark, tables, root or work + "/landing", work, gnupg_home)
    return state.select("landing_key", "interval_start", "spec_id", "path", "member", "n_bytes", "sha256")


def import_feed_files(spark: SparkSession, tables: str, root: str | None = None, dest: str | None = None, set_aside: str | None = None) -> DataFrame:
    """The feed run to its end: land the backfill span and import the records of all files that their specs import.

    Importing a landed key again replaces its rows. Records that can't be loaded go to the table ``set_aside`` as text.
    """
    from feedyard.operators import landing
    from feedyard.operators.keyed import read_keyed, replace_rows
    from feedyard.plans.extracts import ACCOUNT_COLUMNS, FIXED_WIDTHS
    from feedyard.sources import lines as ln

    work = new_work_dir(spark, "import_feed_files")
    root, dest, set_aside = root or work + "/landing", dest or work + "/imported", set_aside or work + "/set_aside"
    _, state = run_backfill(spark, tables, root, work)
    importing = specs(spark, tables).where("import_file").select("spec_id", "output_date_format", F.coalesce("unzipped_search_expr", "search_expr").alias("_expr"))
    wanted = state.join(importing, "spec_id").where(F.rlike(F.element_at(F.split("landing_key", "/"), -1), F.col("_expr"))).select(
        "landing_key", "spec_id", strftime_render(F.col("output_date_format"), F.col("interval_start")).alias("file_date"))
    landing.landed_lines(wanted, root).write.parquet(work + "/lines")
    lines = ln.normalise_lines(spark.read.parquet(work + "/lines"), "file")

    fixed = F.col("file").endswith(".dat")
    ln.delimited_rows(lines.where(~fixed), ACCOUNT_COLUMNS, open_lines=True).write.parquet(work + "/parsed")
    parsed = spark.read.parquet(work + "/parsed").withColumnRenamed("file", "landing_key")
    cut = ln.fixed_width_rows(lines.where(fixed), FIXED_WIDTHS, ACCOUNT_COLUMNS).withColumnRenamed("file", "landing_key")
    columns = ["landing_key", *ACCOUNT_COLUMNS]
    records = parsed.where("reason IS NULL").select(*columns).unionByName(cut.select(*columns)).join(wanted, "landing_key").select(
        "spec_id", "landing_key", "file_date", *ACCOUNT_COLUMNS)
    keys = state.select("landing_key")  # a key whose new winner isn't imported keeps no rows
    replace_rows(records, dest, ["landing_key"], keys)
    replace_rows(parsed.where("reason IS NOT NULL").select("landing_key", "record_line_no", "line_no", "reason", F.col("text").alias("raw_text")), set_aside, ["landing_key"], keys)
    return read_keyed(spark, dest, records.schema)


def landing_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Landing keys reached from two or more source paths (landing flattens to base names)."""
    plan = plan_backfill(spark, tables)
    keyed = plan.select(F.concat_ws("/", "landing_dir", "name").alias("landing_key"), "path")
    counted = keyed.groupBy("landing_key").agg(F.count_distinct("path").alias("n_paths"))
    return counted.where(F.col("n_paths") >= 2)


def path_parts(spark: SparkSession, tables: str) -> DataFrame:
    paths = listing(spark, tables).select("path").distinct()
    name = base_name("path")
    return paths.select(
        "path",
        bucket_of("path").alias("bucket"),
        key_of("path").alias("key"),
        name.alias("base_name"),
        stem_of(name).alias("stem"),
        F.concat(F.lit("landing/"), name).alias("landed_key"),
    )


def render_partition_path(spark: SparkSession, tables: str, run_date: dt.date = dt.date(2024, 4, 10)) -> DataFrame:
    """Each spec's landing folder for a run date, and the import glob derived from its pattern."""
    use_utc(spark)
    spec_df = mf.effective_specs(read_table(spark, tables, "feed_specs"))
    when = F.lit(dt.datetime(run_date.year, run_date.month, run_date.day, tzinfo=UTC))
    folder = render_directory_pattern(F.col("directory_pattern"), strftime_render(F.col("output_date_format"), when))
    glob = F.concat(folder, F.lit("/"), regex_to_glob(F.coalesce("unzipped_search_expr", "search_expr")))
    return spec_df.select("spec_id", folder.alias("landing_dir"), glob.alias("import_glob"))


def parse_file_times(spark: SparkSession, tables: str) -> DataFrame:
    pairs = listing(spark, tables).where(F.col("modify").isNotNull()).select("path", "modify").distinct()
    return pairs.withColumn("file_time", parse_compact_time("modify"))


def fixed_offset_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    times = listing(spark, tables).select("listed_at").distinct()
    return times.withColumn("est_text", est_text("listed_at"))


def short_gpg_name(name) -> bool:
    """Example mirror filter: encrypted files with names of at most 64 characters."""
    return name is not None and name.endswith(".gpg") and len(name) <= 64


def row_predicate(spark: SparkSession, tables: str) -> DataFrame:
    """File names selected by an arbitrary Python predicate (Arrow-batched)."""
    names = listing(spark, tables).where(F.col("kind") == "file").select("feed", "name").distinct()
    return names.where(value_predicate(short_gpg_name, "name"))


def approx_file_size_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of current file size per feed (a mergeable sketch, no sort)."""
    facts = mf.file_facts(listing(spark, tables))
    q = facts.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.percentile_approx("size", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select("feed", "n_files", F.col("_q")[0].alias("p50_size"), F.col("_q")[1].alias("p95_size"))


def _mirror(spark: SparkSession, tables: str, feed: str | None) -> DataFrame:
    files = listing(spark, tables).where(F.col("kind") == "file")
    if feed is not None:
        files = files.where(F.col("feed") == feed)
    names = files.select("name").distinct()
    held = read_table(spark, tables, "target_listing")
    return mf.mirror_pairs(names, held)


def mirror_plan(spark: SparkSession, tables: str, feed: str = "remit_feed") -> DataFrame:
    """What a mirror run does per (target, name): 'skip' what a target holds, 'copy' the rest."""
    pairs = _mirror(spark, tables, feed)
    return pairs.select("target", "name", F.when(F.col("present"), "skip").otherwise("copy").alias("action"))


def mirror_files(spark: SparkSession, tables: str, feed: str = "remit_feed", target_roots: dict | None = None,
                 work: str | None = None) -> DataFrame:
    """Bring every mirror target up to date without overwriting what it holds.

    The plan is stored first; then the feed's fetched bytes of every 'copy'
    pair are written to the target's root (``target_roots`` maps target URIs
    to writable folders; other targets get a folder each under the run's work
    folder) with a status per file. Where the feed lists a name under several
    paths, the first path is copied. Returns the stored plan.
    """
    from feedyard.operators import filejobs as fj

    work = work or new_work_dir(spark, "mirror_files")
    mirror_plan(spark, tables, feed).write.mode("overwrite").parquet(work + "/plan")
    plan = spark.read.parquet(work + "/plan")
    files = listing(spark, tables).where((F.col("kind") == "file") & (F.col("feed") == feed))
    fetched = read_table(spark, tables, "inbound_payloads").select("path", "content")
    listed = files.select("path", "name").join(fetched.select("path"), "path", "left_semi")
    sources = listed.groupBy("name").agg(F.min("path").alias("path"))
    fj.copy_to_targets(plan.where(F.col("action") == "copy"), fetched.join(sources, "path"), target_roots or {},
                       work + "/targets", work + "/copied")
    return plan


def missing_at_targets(spark: SparkSession, tables: str) -> DataFrame:
    return _mirror(spark, tables, None).where(~F.col("present")).select("target", "name")


def pending_file_count(spark: SparkSession, tables: str) -> DataFrame:
    """Per target, the names still missing there and whether a mirror run has work to do."""
    names = listing(spark, tables).where(F.col("kind") == "file").select("name").distinct()
    per_target = mf.pending_names(names, read_table(spark, tables, "target_listing"))
    return per_target.select("target", "pending", (F.col("pending") > 0).alias("ready"))


def run_log(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "run_log")


def since_last_run(spark: SparkSession, tables: str) -> DataFrame:
    return checks.since_last_run(run_log(spark, tables), mf.EARLIEST)


def missed_intervals(spark: SparkSession, tables: str) -> DataFrame:
    return checks.missed_intervals(run_log(spark, tables), FEED_START)


def readiness_check(spark: SparkSession, tables: str, job: str = "ingest_feed:remit_feed",
                    interval_start: dt.datetime = dt.datetime(2024, 3, 5, 12, tzinfo=UTC)) -> DataFrame:
    """Whether an upstream run finished: a query whose first cell is 1 when it did."""
    query = spark.sql(
        "SELECT CASE WHEN EXISTS (SELECT 1 FROM {log} WHERE job_name = :job AND status = 'success' "
        "AND interval_start = :start) THEN 1 ELSE 0 END AS finished",
        args={"job": job, "start": interval_start},
        log=run_log(spark, tables),
    )
    return checks.readiness(query)


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating what
# the jobs above return; tests compare each job with its statement.

# A listed entry's time: mtime, else the compact FTP time read as UTC.
_ENTRY_TIME = r"""coalesce(mtime, CASE WHEN regexp_full_match(modify, '[0-9]{14}(\.[0-9]{1,6})?')
  THEN timezone('UTC', try_strptime(substr(modify, 1, 14), '%Y%m%d%H%M%S'))
       + to_microseconds(CAST(rpad(substr(modify, 16), 6, '0') AS BIGINT)) END)"""

# One row per file (feed, path) with the facts every listing job uses.
_FILES = f"""
rows_ AS (SELECT feed, path, name, size, listed_at, {_ENTRY_TIME} AS t FROM inbound_listing WHERE kind = 'file'),
cur_ AS (SELECT feed, path, name, size,
                row_number() OVER (PARTITION BY feed, path ORDER BY listed_at DESC, size DESC NULLS LAST) AS rn
         FROM rows_),
files AS (
  SELECT r.feed, r.path, c.name, c.size, arg_max(r.t, r.listed_at) FILTER (WHERE r.t IS NOT NULL) AS file_time,
         min(r.listed_at) AS first_listed_at, max(r.listed_at) AS last_listed_at,
         count(DISTINCT r.listed_at) AS n_polls, count(DISTINCT r.size) AS n_sizes
  FROM rows_ r JOIN cur_ c ON c.feed = r.feed AND c.path = r.path AND c.rn = 1
  GROUP BY r.feed, r.path, c.name, c.size)"""

# Start of the daily (12:00, 12:00] UTC interval holding t.
_START = "to_timestamp(((epoch_us({t}) - 43200000001) // 86400000000) * 86400 + 43200)"

LATEST_LISTING_SQL = f"""WITH {_FILES}
SELECT feed, path, name, size, file_time, first_listed_at, last_listed_at, n_polls FROM files"""

INCOMPLETE_UPLOADS_SQL = f"""WITH {_FILES}
SELECT feed, path, n_sizes, suffix(name, '.part') AS partial_name FROM files
WHERE n_sizes > 1 OR suffix(name, '.part')"""

INTERVAL_BATCHES_SQL = f"""WITH {_FILES}
SELECT feed, path, {_START.format(t="file_time")} AS interval_start,
       {_START.format(t="file_time")} + INTERVAL 1 DAY AS interval_end
FROM files WHERE file_time > TIMESTAMPTZ '2024-03-01 12:00:00+00'"""

FEED_DAILY_SUMMARY_SQL = f"""WITH {_FILES},
iv AS (SELECT *, {_START.format(t="file_time")} AS interval_start FROM files
       WHERE file_time > TIMESTAMPTZ '2024-03-01 12:00:00+00')
SELECT feed, interval_start, count(*) AS n_files, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE epoch_us(first_listed_at) > epoch_us(interval_start) + 86400000000) AS n_late
FROM iv GROUP BY feed, interval_start"""

LATE_ARRIVALS_SQL = f"""WITH {_FILES},
iv AS (SELECT *, to_timestamp(epoch(({_START.format(t="file_time")}))) AS s FROM files WHERE file_time IS NOT NULL)
SELECT feed, path, file_time, first_listed_at, s + INTERVAL 1 DAY AS interval_end,
       (epoch_us(first_listed_at) - epoch_us(s) - 86400000000) // 1000000 AS lateness_seconds
FROM iv WHERE epoch_us(first_listed_at) > epoch_us(s) + 86400000000"""

FILTER_BY_NAME_SQL = r"""
SELECT DISTINCT feed, path, name FROM inbound_listing
WHERE kind = 'file' AND regexp_matches(name, 'REMIT_2024040\d')"""

FILTER_BY_MTIME_SQL = f"""WITH {_FILES}
SELECT feed, path, name, file_time FROM files
WHERE file_time > TIMESTAMPTZ '2024-04-10 12:00:00+00' AND file_time <= TIMESTAMPTZ '2024-04-11 12:00:00+00'"""

ROUTE_FILES_SQL = """
WITH f AS (SELECT DISTINCT feed, path, name FROM inbound_listing WHERE kind = 'file')
SELECT DISTINCT s.spec_id, s.spec, f.feed, f.path FROM f JOIN feed_specs s
  ON s.feed = f.feed AND s.search_expr IS NOT NULL AND regexp_matches(f.name, s.search_expr)"""

ROUTE_UNMATCHED_SQL = """
WITH f AS (SELECT DISTINCT feed, path, name FROM inbound_listing WHERE kind = 'file')
SELECT DISTINCT c.spec_id, f.path FROM f JOIN feed_specs c ON c.feed = f.feed AND c.search_expr IS NULL
WHERE NOT EXISTS (SELECT 1 FROM feed_specs s WHERE s.feed = f.feed AND s.search_expr IS NOT NULL
                  AND regexp_matches(f.name, s.search_expr))"""

OVERLAPPING_ROUTES_SQL = """
WITH f AS (SELECT DISTINCT feed, path, name FROM inbound_listing WHERE kind = 'file'),
r AS (SELECT DISTINCT f.feed, f.path, s.spec_id, coalesce(s.gpg_decrypt, false) AS dec FROM f JOIN feed_specs s
      ON s.feed = f.feed AND s.search_expr IS NOT NULL AND regexp_matches(f.name, s.search_expr))
SELECT feed, path, count(*) AS n_specs, count(*) FILTER (WHERE dec) AS decrypting_specs
FROM r GROUP BY feed, path HAVING count(*) >= 2"""

# strftime directives used by spec date formats, rendered for one timestamp column.
_RENDER = """replace(replace(replace(replace(replace(replace(coalesce(s.output_date_format, '%Y-%m'),
  '%Y', strftime({t}, '%Y')), '%m', strftime({t}, '%m')), '%d', strftime({t}, '%d')),
  '%H', strftime({t}, '%H')), '%M', strftime({t}, '%M')), '%S', strftime({t}, '%S'))"""

_ROUTED = """
routed AS (
  SELECT f.*, s.spec_id FROM sel f JOIN feed_specs s
    ON s.feed = f.feed AND s.search_expr IS NOT NULL AND regexp_matches(f.name, s.search_expr)
  UNION ALL
  SELECT f.*, c.spec_id FROM sel f JOIN feed_specs c ON c.feed = f.feed AND c.search_expr IS NULL
  WHERE NOT EXISTS (SELECT 1 FROM feed_specs s WHERE s.feed = f.feed AND s.search_expr IS NOT NULL
                    AND regexp_matches(f.name, s.search_expr)))"""

INGEST_FEED_SQL = f"""WITH {_FILES},
sel AS (SELECT feed, path, name FROM files
        WHERE file_time > TIMESTAMPTZ '2024-04-10 12:00:00+00' AND file_time <= TIMESTAMPTZ '2024-04-11 12:00:00+00'),
{_ROUTED}
SELECT r.feed, r.spec_id, r.path, r.name,
       replace(replace(s.directory_pattern, '<date>', {_RENDER.format(t="TIMESTAMP '2024-04-10 12:00:00'")}),
               '<type>', 'csv') AS landing_dir,
       coalesce(s.import_file, true) AS import_file
FROM routed r JOIN feed_specs s ON s.spec_id = r.spec_id"""

EMPTY_INPUT_OUTCOME_SQL = f"""WITH {_FILES},
sel AS (SELECT feed, path, name FROM files
        WHERE file_time > TIMESTAMPTZ '2024-04-10 12:00:00+00' AND file_time <= TIMESTAMPTZ '2024-04-11 12:00:00+00'),
{_ROUTED},
n AS (SELECT spec_id, count(*) AS n_files FROM routed GROUP BY spec_id)
SELECT s.spec_id, coalesce(n.n_files, 0) AS n_files, CASE WHEN coalesce(n.n_files, 0) > 0 THEN 'run' ELSE 'skip' END
       AS outcome
FROM feed_specs s LEFT JOIN n ON n.spec_id = s.spec_id"""

_BACKFILL = f"""WITH {_FILES},
sel AS (SELECT feed, path, name, timezone('UTC', {_START.format(t="file_time")}) AS interval_start FROM files
        WHERE file_time > TIMESTAMPTZ '2024-03-01 12:00:00+00' AND file_time <= TIMESTAMPTZ '2024-06-01 12:00:00+00'),
{_ROUTED},
planned AS (
  SELECT r.*, replace(replace(s.directory_pattern, '<date>', {_RENDER.format(t="r.interval_start")}),
                      '<type>', 'csv') AS landing_dir
  FROM routed r JOIN feed_specs s ON s.spec_id = r.spec_id)"""

BACKFILL_FEED_SQL = _BACKFILL + """
SELECT timezone('UTC', interval_start) AS interval_start, feed, spec_id, path, landing_dir FROM planned"""

IMPORT_REQUESTS_SQL = _BACKFILL + f"""
SELECT DISTINCT p.spec_id, timezone('UTC', p.interval_start) AS interval_start, s.config_path,
       {_RENDER.format(t="p.interval_start")} AS file_date,
       p.landing_dir || '/' || replace(coalesce(s.unzipped_search_expr, s.search_expr), '.*', '*') AS file_path
FROM planned p JOIN feed_specs s ON s.spec_id = p.spec_id WHERE coalesce(s.import_file, true)"""

LANDING_COLLISIONS_SQL = _BACKFILL + """
SELECT landing_dir || '/' || name AS landing_key, count(DISTINCT path) AS n_paths FROM planned
GROUP BY 1 HAVING count(DISTINCT path) >= 2"""

PATH_PARTS_SQL = r"""
WITH p AS (SELECT DISTINCT path FROM inbound_listing)
SELECT path,
       CASE WHEN starts_with(path, 's3://') THEN regexp_extract(path, '^s3://([^/]*)', 1) END AS bucket,
       CASE WHEN starts_with(path, 's3://') THEN regexp_extract(path, '^s3://[^/]*/?(.*)$', 1)
            WHEN starts_with(path, '/') THEN substr(path, 2) ELSE path END AS key,
       regexp_extract(path, '[^/]*$') AS base_name,
       regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', '') AS stem,
       'landing/' || regexp_extract(path, '[^/]*$') AS landed_key
FROM p"""

RENDER_PARTITION_PATH_SQL = f"""
SELECT s.spec_id,
       replace(replace(s.directory_pattern, '<date>', {_RENDER.format(t="TIMESTAMP '2024-04-10 00:00:00'")}),
               '<type>', 'csv') AS landing_dir,
       replace(replace(s.directory_pattern, '<date>', {_RENDER.format(t="TIMESTAMP '2024-04-10 00:00:00'")}),
               '<type>', 'csv') || '/' || replace(coalesce(s.unzipped_search_expr, s.search_expr), '.*', '*')
       AS import_glob
FROM feed_specs s"""

PARSE_FILE_TIMES_SQL = r"""
SELECT DISTINCT path, modify,
  CASE WHEN regexp_full_match(modify, '[0-9]{14}(\.[0-9]{1,6})?')
  THEN timezone('UTC', try_strptime(substr(modify, 1, 14), '%Y%m%d%H%M%S'))
       + to_microseconds(CAST(rpad(substr(modify, 16), 6, '0') AS BIGINT)) END AS file_time
FROM inbound_listing WHERE modify IS NOT NULL"""

FIXED_OFFSET_SQL = """
SELECT DISTINCT listed_at, strftime(timezone('UTC', listed_at) - INTERVAL 5 HOUR, '%Y-%m-%d %H:%M:%S') AS est_text
FROM inbound_listing"""

ROW_PREDICATE_SQL = """
SELECT DISTINCT feed, name FROM inbound_listing
WHERE kind = 'file' AND suffix(name, '.gpg') AND length(name) <= 64"""

MIRROR_FILES_SQL = """
WITH n AS (SELECT DISTINCT name FROM inbound_listing WHERE kind = 'file' AND feed = 'remit_feed'),
t AS (SELECT DISTINCT target FROM target_listing)
SELECT t.target, n.name, CASE WHEN EXISTS (SELECT 1 FROM target_listing h WHERE h.target = t.target
                                           AND h.name = n.name) THEN 'skip' ELSE 'copy' END AS action
FROM t, n"""

MISSING_AT_TARGETS_SQL = """
WITH n AS (SELECT DISTINCT name FROM inbound_listing WHERE kind = 'file'),
t AS (SELECT DISTINCT target FROM target_listing)
SELECT t.target, n.name FROM t, n
WHERE NOT EXISTS (SELECT 1 FROM target_listing h WHERE h.target = t.target AND h.name = n.name)"""

PENDING_FILE_COUNT_SQL = """
WITH n AS (SELECT DISTINCT name FROM inbound_listing WHERE kind = 'file'),
t AS (SELECT DISTINCT target FROM target_listing),
m AS (SELECT t.target, count(n.name) AS pending FROM t LEFT JOIN n
        ON NOT EXISTS (SELECT 1 FROM target_listing h WHERE h.target = t.target AND h.name = n.name)
      GROUP BY t.target)
SELECT target, pending, pending > 0 AS ready FROM m"""

SINCE_LAST_RUN_SQL = """
SELECT job_name, coalesce(max(interval_end) FILTER (WHERE status = 'success'),
                          TIMESTAMPTZ '1900-01-01 00:00:00+00') AS lower_bound
FROM run_log GROUP BY job_name"""

MISSED_INTERVALS_SQL = """
WITH span AS (SELECT job_name, max(interval_end) AS last_end FROM run_log GROUP BY job_name),
e AS (SELECT job_name, to_timestamp(unnest(generate_series(1709294400, CAST(epoch(last_end) AS BIGINT) - 86400, 86400)))
             AS interval_start
      FROM span WHERE epoch(last_end) > 1709294400)
SELECT e.job_name, e.interval_start,
       (SELECT r.status FROM run_log r WHERE r.job_name = e.job_name AND r.interval_start = e.interval_start
        ORDER BY r.started_at DESC, r.run_id DESC LIMIT 1) AS last_status
FROM e WHERE NOT EXISTS (SELECT 1 FROM run_log r WHERE r.job_name = e.job_name
                         AND r.interval_start = e.interval_start AND r.status = 'success')"""

READINESS_SQL = """
SELECT coalesce((SELECT CASE WHEN EXISTS (SELECT 1 FROM run_log WHERE job_name = 'ingest_feed:remit_feed'
       AND status = 'success' AND interval_start = TIMESTAMPTZ '2024-03-05 12:00:00+00') THEN 1 ELSE 0 END) = 1,
       false) AS ready"""

APPROX_QUANTILES_EXACT_SQL = f"""WITH {_FILES}
SELECT feed, count(*) AS n_files, quantile_disc(size, 0.5) AS p50_size, quantile_disc(size, 0.95) AS p95_size
FROM files GROUP BY feed"""

SPEC_INTERVAL_COUNTS_SQL = _BACKFILL.replace(
    "sel AS (SELECT feed, path, name,", "sel AS (SELECT feed, path, name, size,"
) + """
SELECT spec_id, timezone('UTC', interval_start) AS interval_start, count(*) AS n_files,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes
FROM planned GROUP BY spec_id, interval_start"""

FETCH_BACKLOG_SQL = _BACKFILL + """
SELECT feed, timezone('UTC', interval_start) AS interval_start, path, name, count(DISTINCT spec_id) AS n_specs
FROM planned p WHERE NOT EXISTS (SELECT 1 FROM inbound_payloads f WHERE f.path = p.path)
GROUP BY feed, interval_start, path, name"""

STALE_TARGET_FILES_SQL = """
SELECT DISTINCT target, name, size, mtime FROM target_listing t
WHERE NOT EXISTS (SELECT 1 FROM inbound_listing l WHERE l.kind = 'file' AND l.name = t.name)"""
