"""Table-to-table jobs over the account tables: copies, reloads, appends, exports and checks.

Each job writes under a fresh folder of the shared checkpoint root (see
``feedyard.session.new_work_dir``) unless a destination is given, and returns
what the destination holds afterwards, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.text import WHITE_SPACE, strip_ws
from feedyard.operators import checks, deliveries
from feedyard.operators import lookup as lk
from feedyard.operators import sinks
from feedyard.operators.manifest import EARLIEST
from feedyard.plans import accounts, extracts
from feedyard.session import new_work_dir, use_utc
from feedyard.tables import read_table

COPY_JOB = "copy_table:account_records"


def active_accounts(records: DataFrame) -> DataFrame:
    """Rows whose status, stripped and compared case-insensitively, is 'active'."""
    return records.where(F.lower(strip_ws("status")) == F.lit("active"))


def copy_table(spark: SparkSession, tables: str, dest: str | None = None, runs: int = 2) -> DataFrame:
    """Copy the active account rows; the pre-step clears the destination, so reruns replace."""
    dest = dest or new_work_dir(spark, "copy_table") + "/dest"
    src = active_accounts(accounts.records(spark, tables))
    for _ in range(runs):
        sinks.overwrite(src, dest)
    return spark.read.parquet(dest)


def prepare_then_load(spark: SparkSession, tables: str, dest: str | None = None, cycle: int = 12,
                      runs: int = 2) -> DataFrame:
    """Load all rows partitioned by cycle, then reload one cycle twice; report rows per cycle."""
    dest = dest or new_work_dir(spark, "prepare_then_load") + "/dest"
    src = accounts.records(spark, tables)
    sinks.overwrite(src, dest, ["billing_cycle"])
    reloaded = spark.range(1).select(F.lit(cycle).cast(src.schema["billing_cycle"].dataType).alias("billing_cycle"))
    for _ in range(runs):
        sinks.replace_partitions(src.where(F.col("billing_cycle") == F.lit(cycle)), dest, ["billing_cycle"], reloaded)
    stored = spark.read.schema(src.schema).parquet(dest)
    return stored.groupBy("billing_cycle").agg(F.count(F.lit(1)).alias("n_rows"))


APPEND_DESTINATION = (
    "Address string, AccountNumber string, Cycle string, FirstName string, LastName string, load_note string"
)


def append_table(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Append parsed extract records to a table with other column order and an extra nullable column."""
    dest = dest or new_work_dir(spark, "append_table") + "/dest"
    sinks.create_empty_table(spark, dest, APPEND_DESTINATION)
    sinks.append_by_name(extracts.read_delimited(spark, tables), dest)
    return spark.read.parquet(dest)


def run_statements(spark: SparkSession, tables: str, database: str | None = None) -> DataFrame:
    """Create a per-account count table, insert a row, drop single-row accounts; return the table."""
    work = new_work_dir(spark, "run_statements")
    db = database or "feedyard_" + work.rsplit("/", 1)[-1][:12]
    src = accounts.records(spark, tables)
    sinks.run_statements(
        spark,
        [
            f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{work}/db'",
            f"CREATE TABLE {db}.acct_counts USING parquet AS "
            "SELECT account_number, count(*) AS n FROM {src} GROUP BY account_number",
            f"INSERT INTO {db}.acct_counts VALUES (:zero_account, 0)",
            f"CREATE TABLE {db}.acct_counts_kept USING parquet AS SELECT * FROM {db}.acct_counts WHERE n <> 1",
            f"INSERT OVERWRITE TABLE {db}.acct_counts SELECT * FROM {db}.acct_counts_kept",
            f"DROP TABLE {db}.acct_counts_kept",
        ],
        args={"zero_account": "0000000000"},
        src=src,
    )
    return spark.table(f"{db}.acct_counts")


def reconcile_counts(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Bulk-load all account rows into an empty table and check rows saved against rows sent."""
    dest = dest or new_work_dir(spark, "reconcile_counts") + "/dest"
    src = accounts.records(spark, tables)
    sinks.create_empty_table(spark, dest, src.schema)
    before = spark.read.parquet(dest).count()
    sent = sinks.append_by_name(src, dest)
    saved = spark.read.parquet(dest).count() - before
    result = checks.reconcile(sent, saved)
    return spark.createDataFrame([(result["rows_sent"], result["rows_saved"], result["ok"])],
                                 "rows_sent bigint, rows_saved bigint, ok boolean")


def query_to_location(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Rows per status stored at a location, with the outcome reported."""
    location = location or new_work_dir(spark, "query_to_location") + "/result"
    return sinks.query_to_location(
        spark, "SELECT status, count(*) AS n_rows FROM {records} GROUP BY status", location,
        records=accounts.records(spark, tables),
    )


def export_csv(spark: SparkSession, tables: str, path: str | None = None, single_file: bool = False) -> DataFrame:
    """Export the customer directory as CSV with a header; report rows written."""
    path = path or new_work_dir(spark, "export_csv") + "/directory_csv"
    n = sinks.export_csv(accounts.directory(spark, tables), path, single_file=single_file)
    return spark.createDataFrame([(n,)], "rows_written bigint")


def deliver_extracts(spark: SparkSession, tables: str, key: bytes | None = None, work: str | None = None) -> DataFrame:
    """Send the customer directory to all partners: one zipped and encrypted CSV per region on every target.

    Partners' stores aren't reachable from here, so each target gets a folder of its own under the
    run's work folder. Without a ``key``, a new one is made for the run. The digest is that of the text
    read back from the target, null if the delivery failed; ``<work>/report`` also says why.
    """
    use_utc(spark)
    work = work or new_work_dir(spark, "deliver_extracts")
    folder = F.concat(F.lit(work + "/targets/"), F.sha2("target", 256))
    targets = read_table(spark, tables, "target_listing").select("target", folder.alias("root")).distinct()
    name = F.concat(F.lit("directory_"), "region_code", F.lit(".csv"))
    return deliveries.deliver(accounts.directory(spark, tables), name, ["entry_id"], targets, key or os.urandom(32), work).select(
        "target", "file_name", "n_rows", "csv_sha256")


def incremental_copy(spark: SparkSession, tables: str, dest: str | None = None,
                     run_log_path: str | None = None, job: str = COPY_JOB) -> DataFrame:
    """Copy rows changed since the last successful copy, then record the run.

    The job reads and extends one run log at ``run_log_path``, which starts as
    a copy of the ``run_log`` table. A run's ``interval_end`` is the latest
    change it has copied, not the clock, so rows that change during a copy are
    left to the next one, and a run without changes copies nothing. The log
    gets its new row only after the append succeeded, so a failed run leaves
    the bound where it was.
    """
    use_utc(spark)
    work = new_work_dir(spark, "incremental_copy")
    dest = dest or work + "/dest"
    run_log_path = run_log_path or work + "/run_log"
    if not sinks.table_exists(spark, run_log_path):
        read_table(spark, tables, "run_log").write.parquet(run_log_path)
    log = spark.read.parquet(run_log_path)
    bound = log.where((F.col("job_name") == job) & (F.col("status") == "success")).agg(
        F.coalesce(F.max("interval_end"), F.lit(EARLIEST)).alias("bound"))
    changed = spark.sql("SELECT r.* FROM {records} r WHERE r.updated_at > (SELECT CAST(bound AS TIMESTAMP_NTZ) FROM {bound})",
                        records=accounts.records(spark, tables), bound=bound)
    started = dt.datetime.now(dt.timezone.utc)
    written = sinks.write_counted(changed, lambda d: d.write.mode("append").parquet(dest))
    finished = dt.datetime.now(dt.timezone.utc)
    copied = spark.read.parquet(dest).agg(F.max("updated_at").cast("timestamp").alias("latest"))
    entry = bound.crossJoin(copied).select(
        F.lit(job).alias("job_name"), F.col("bound").alias("interval_start"), F.greatest("bound", "latest").alias("interval_end"),
        F.lit(started).alias("started_at"), F.lit(finished).alias("finished_at"),
        F.lit("success").alias("status"), F.lit(written).alias("rows_written"),
    )
    sinks.append_by_name(entry, run_log_path)
    return spark.read.parquet(dest)


def lookup_load(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Enrich account rows with their first directory entry and load two sinks.

    Matched rows (source, then lookup columns) go to the match table and
    unmatched rows (source columns only) to the no-match table. Each sink is
    replaced as a whole (its pre-step), so a rerun duplicates nothing. Both
    writes evaluate the same deterministic plan (a scan joined with the
    broadcast or shuffled reduced lookup), and their observed counts add up
    to the source total, which is checked. The total comes from the source's
    own row count, so it also holds when the lookup table is empty.
    Returns both sinks read back, with ``matched``.
    """
    work = work or new_work_dir(spark, "lookup_load")
    src = accounts.records(spark, tables)
    enriched = lk.enrich_first_match(src, accounts.directory(spark, tables), [accounts.ACCOUNT_KEY],
                                     accounts.DIRECTORY_ORDER, accounts.DIRECTORY_COLUMNS, how="left")
    n_match = sinks.overwrite(enriched.where(F.col(lk.MATCHED)).drop(lk.MATCHED), work + "/match")
    n_total = src.count()
    n_no_match = sinks.overwrite(enriched.where(~F.col(lk.MATCHED)).select(*src.columns), work + "/no_match")
    if n_match + n_no_match != n_total:
        raise RuntimeError(f"lookup sinks hold {n_match} + {n_no_match} rows, the source {n_total}")
    matched = spark.read.parquet(work + "/match").withColumn(lk.MATCHED, F.lit(True))
    unmatched = spark.read.parquet(work + "/no_match")
    for c in accounts.DIRECTORY_COLUMNS:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(enriched.schema[c].dataType))
    return matched.unionByName(unmatched.withColumn(lk.MATCHED, F.lit(False))).select(*enriched.columns)


def export_workbooks(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Directory rows to workbooks: one per region, one sheet per segment ('NONE' for NULL)."""
    from feedyard.operators.workbook_sink import write_workbooks

    work = work or new_work_dir(spark, "export_workbooks")
    d = accounts.directory(spark, tables)
    rows = d.withColumn("_book", F.concat("region_code", F.lit(".xlsx"))).withColumn(
        "_sheet", F.coalesce("segment", F.lit("NONE"))
    )
    return write_workbooks(rows, work + "/books", work + "/report", "_book", "_sheet", ["entry_id"], d.columns)


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating what
# the jobs above leave in their destinations; tests compare each job with it.

_WS = "'" + WHITE_SPACE + "'"

COPY_TABLE_SQL = f"SELECT * FROM account_records WHERE lower(trim(status, {_WS})) = 'active'"

PREPARE_THEN_LOAD_SQL = "SELECT billing_cycle, count(*) AS n_rows FROM account_records GROUP BY billing_cycle"

RUN_STATEMENTS_SQL = """
WITH c AS (SELECT account_number, count(*) AS n FROM account_records GROUP BY account_number
           UNION ALL SELECT '0000000000', 0)
SELECT account_number, n FROM c WHERE n <> 1"""

RECONCILE_COUNTS_SQL = "SELECT count(*) AS rows_sent, count(*) AS rows_saved, true AS ok FROM account_records"

QUERY_TO_LOCATION_SQL = """
SELECT 'SUCCEEDED' AS state, count(DISTINCT coalesce(status, chr(0))) AS row_count FROM account_records"""

EXPORT_CSV_SQL = "SELECT count(*) AS rows_written FROM account_directory"

INCREMENTAL_COPY_SQL = """
SELECT * FROM account_records
WHERE timezone('UTC', updated_at) > coalesce((SELECT max(interval_end) FROM run_log
      WHERE job_name = 'copy_table:account_records' AND status = 'success'), TIMESTAMPTZ '1900-01-01 00:00:00+00')"""



LOADED_COLUMNS = ["file_name", "AccountNumber", "RenamedBillingCycle", "FirstName", "LastName", "Address", "ID",
                  "CustomerName"]


def load_extract_files(spark: SparkSession, tables: str, dest: str | None = None, quarantine: str | None = None,
                       runs: int = 1) -> DataFrame:
    """Load the plain account CSV extracts into a table through the ordered steps.

    The destination is partitioned by file; each run replaces the partitions
    of the files it loads (the pre-step), appending new files, so a rerun
    replaces its own rows. Records with more fields than their header, or a
    quote left open, go to the quarantine table with all their text. Returns the
    destination's rows; the rows written are logged by the write's observer.
    """
    from feedyard.plans.extracts import ACCOUNT_COLUMNS, PLAIN_ACCOUNT_CSV, extract_lines, extract_steps, quarantined
    from feedyard.operators.steps import apply_steps
    from feedyard.sources import lines as ln

    work = new_work_dir(spark, "load_file")
    dest = dest or work + "/dest"
    quarantine = quarantine or work + "/quarantine"
    parsed = ln.delimited_rows(extract_lines(spark, tables, PLAIN_ACCOUNT_CSV), ACCOUNT_COLUMNS, open_lines=True)
    # Parse once into a staging table; both sinks read it instead of parsing again.
    sinks.overwrite(parsed, work + "/parsed")
    rows = spark.read.parquet(work + "/parsed")
    good = apply_steps(rows.where(F.col("reason").isNull()).select(F.col("file").alias("file_name"), *ACCOUNT_COLUMNS),
                       extract_steps())
    bad = quarantined(rows)
    files = extract_lines(spark, tables, PLAIN_ACCOUNT_CSV).select(F.col("file").alias("file_name")).distinct()
    for _ in range(runs):
        sinks.replace_partitions(good, dest, ["file_name"], files)
        sinks.replace_partitions(bad, quarantine, ["file_name"], files)
    return spark.read.schema(good.schema).parquet(dest).select(*LOADED_COLUMNS)


#: Column types of the loaded extracts in a relational database. Only the name is compared there.
DATABASE_TYPES = {"file_name": "VARCHAR(4000)", "AccountNumber": "CLOB", "RenamedBillingCycle": "CLOB", "FirstName": "CLOB", "LastName": "CLOB",
                  "Address": "BLOB", "ID": "INT", "CustomerName": "CLOB"}


def load_extracts_into_database(spark: SparkSession, tables: str, url: str, table: str, driver: str) -> int:
    """Load the plain account CSV extracts into a database table, in the place of these files' earlier rows; returns the rows written."""
    from feedyard.plans.extracts import PLAIN_ACCOUNT_CSV, extract_lines
    from feedyard.sources.database import load_into

    files = extract_lines(spark, tables, PLAIN_ACCOUNT_CSV).select("file").distinct()
    names = ([row.file] for row in files.toLocalIterator())
    return load_into(load_extract_files(spark, tables), url, table, DATABASE_TYPES, driver, f'DELETE FROM {table} WHERE "file_name" = ?', names)


def load_fixed_width_files(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Load the fixed-width meter extracts through the same steps, replacing each file's partition."""
    from feedyard.plans.extracts import load_fixed_width_rows

    dest = dest or new_work_dir(spark, "load_fixed_width_file") + "/dest"
    rows = load_fixed_width_rows(spark, tables)
    sinks.replace_partitions(rows, dest, ["file_name"])
    return spark.read.schema(rows.schema).parquet(dest).select(*rows.columns)


def load_partner_files(spark: SparkSession, tables: str, dest: str | None = None, set_aside: str | None = None, unknown: str | None = None) -> DataFrame:
    """Load partner files into one table, each file by its own format; a rerun replaces the files' earlier rows.

    Records that can't be loaded go to the table ``set_aside`` with their text, and files that no format fits to ``unknown``.
    """
    from feedyard.operators.keyed import read_keyed, replace_rows
    from feedyard.plans.extracts import ACCOUNT_COLUMNS
    from feedyard.sources import formats, lines as ln

    work = new_work_dir(spark, "load_partner_files")
    dest, set_aside = dest or work + "/dest", set_aside or work + "/set_aside"
    lines = ln.normalise_lines(read_table(spark, tables, "partner_lines"))
    of_file = formats.format_of_files(lines, read_table(spark, tables, "partner_formats"))
    of_file.write.parquet(work + "/files")
    of_file = spark.read.parquet(work + "/files")
    sinks.overwrite(of_file.where("format_id IS NULL").select(F.col("file").alias("file_name")), unknown or work + "/unknown")
    formats.rows_by_format(lines, of_file, ACCOUNT_COLUMNS).withColumnRenamed("file", "file_name").write.parquet(work + "/parsed")
    parsed = spark.read.parquet(work + "/parsed")
    files = of_file.select(F.col("file").alias("file_name"))
    good = parsed.where("reason IS NULL").select("file_name", "format_id", *ACCOUNT_COLUMNS)
    replace_rows(good, dest, ["file_name"], files)
    replace_rows(parsed.where("reason IS NOT NULL").select("file_name", "format_id", "record_line_no", "line_no", "reason", F.col("text").alias("raw_text")),
                 set_aside, ["file_name"], files)
    return read_keyed(spark, dest, good.schema)

DELIVERED_EXTRACTS_SQL = r"""
WITH lines AS (
  SELECT region_code, entry_id, array_to_string(list_transform(
    [entry_id::VARCHAR, coalesce(account_number, ''), coalesce(seq::VARCHAR, ''), coalesce(customer_name, ''), coalesce(segment, ''),
     region_code, coalesce(regexp_replace(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '\.000000$', ''), '')],
    lambda x: CASE WHEN regexp_matches(x, '[,"\r\n]') THEN '"' || replace(x, '"', '""') || '"' ELSE x END), ',') || chr(10) AS line
  FROM account_directory),
files AS (
  SELECT 'directory_' || region_code || '.csv.zip.enc' AS file_name, count(*) AS n_rows,
         sha256('entry_id,account_number,seq,customer_name,segment,region_code,valid_from' || chr(10)
                || string_agg(line, '' ORDER BY entry_id, line)) AS csv_sha256
  FROM lines GROUP BY region_code)
SELECT target, file_name, n_rows, csv_sha256
FROM (SELECT DISTINCT target FROM target_listing), files"""
