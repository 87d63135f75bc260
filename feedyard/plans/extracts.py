"""Jobs over raw extract lines: delimited and fixed-width account extracts.

Table ``extract_lines`` holds one row per physical line of each extract file
(``file_name``, ``line_no``, ``line``). Files are told apart by name:

* ``acct_*.csv`` / ``MTR_*.csv``: header-first CSV;
* ``acctx_*.csv``: a banner line, the header and rows, and a trailer line;
* ``MTR_FW_*.dat``: fixed-width records, no header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.text import lenient_int
from feedyard.operators.sinks import overwrite
from feedyard.operators.steps import apply_steps, count_steps
from feedyard.plans.accounts import account_load_steps
from feedyard.session import new_work_dir, use_utc
from feedyard.sources import lines as ln
from feedyard.tables import read_table

ACCOUNT_COLUMNS = ["AccountNumber", "Cycle", "FirstName", "LastName", "Address"]
FIXED_WIDTHS = [12, 3, 15, 20, 40]

HEADER_FIRST_CSV = r"^(acct|MTR)_\d{8}_.*\.csv$"
PLAIN_ACCOUNT_CSV = r"^acct_.*\.csv$"
BANNERED_CSV = r"^acctx_.*\.csv$"
FIXED_WIDTH_DAT = r"^MTR_FW_.*\.dat$"
ANY_CSV = r"\.csv$"


def extract_lines(spark: SparkSession, tables: str, name_regex: str) -> DataFrame:
    """Normalised ``(file, line_no, line)`` of the files whose name matches ``name_regex``.

    The name filter is a plain predicate on the scan, so Parquet row groups
    of other files are skipped where statistics allow.
    """
    use_utc(spark)
    raw = read_table(spark, tables, "extract_lines").where(F.col("file_name").rlike(name_regex))
    return ln.normalise_lines(raw)


def _records(lines: DataFrame) -> DataFrame:
    return ln.delimited_rows(lines, ACCOUNT_COLUMNS)


def quarantined(rows: DataFrame) -> DataFrame:
    """Rows of the quarantine table, from records parsed with ``open_lines``."""
    return rows.where(F.col("reason").isNotNull()).select(
        F.col("file").alias("file_name"), "record_line_no", "line_no", "reason", F.col("text").alias("raw_text"))


def _good(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNull()).select(F.col("file").alias("file_name"), *ACCOUNT_COLUMNS)


def read_delimited(spark: SparkSession, tables: str) -> DataFrame:
    """Header-first account CSV files as string columns, exactly as written."""
    return _good(_records(extract_lines(spark, tables, HEADER_FIRST_CSV)))


def skip_header_footer(spark: SparkSession, tables: str) -> DataFrame:
    """Bannered CSV files: drop each file's first and last physical line, then parse."""
    lines = ln.skip_edges(extract_lines(spark, tables, BANNERED_CSV), first=1, last=1)
    return _good(_records(lines))


def read_fixed_width(spark: SparkSession, tables: str) -> DataFrame:
    """Fixed-width meter lines cut into fields by character widths, padding kept."""
    rows = ln.fixed_width_rows(extract_lines(spark, tables, FIXED_WIDTH_DAT), FIXED_WIDTHS, ACCOUNT_COLUMNS)
    return rows.withColumnRenamed("file", "file_name")


def extract_steps():
    return account_load_steps("AccountNumber", "Cycle", "FirstName", "LastName", "Address", "RenamedBillingCycle")


def load_fixed_width_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Fixed-width meter extracts after the same ordered load steps."""
    rows = ln.fixed_width_rows(extract_lines(spark, tables, FIXED_WIDTH_DAT), FIXED_WIDTHS, ACCOUNT_COLUMNS)
    return apply_steps(rows.withColumnRenamed("file", "file_name"), extract_steps())


def load_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per plain account CSV file: records read, written and filtered out by the steps.

    Every file of the set appears, even one with no records.
    """
    lines = extract_lines(spark, tables, PLAIN_ACCOUNT_CSV)
    counts = count_steps(_good(_records(lines)), extract_steps(), ["file_name"])
    files = lines.select(F.col("file").alias("file_name")).distinct()
    joined = files.join(counts, "file_name", "left")
    return joined.select(
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_read", "rows_written", "rows_filtered")],
    )


def quarantine_rows(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Write CSV records that cannot be loaded to a quarantine table, and list them.

    These have too many fields, or a quote open at the file's end. The table also
    holds their text as written (``raw_text``). A record left open has a row there
    for each line up to the file's end, with the record's first line in ``record_line_no``.
    """
    dest = dest or new_work_dir(spark, "quarantine") + "/records"
    plain = extract_lines(spark, tables, ANY_CSV).where(~F.col("file").rlike(BANNERED_CSV))
    bannered = ln.skip_edges(extract_lines(spark, tables, BANNERED_CSV), first=1, last=1)
    overwrite(quarantined(ln.delimited_rows(plain.unionByName(bannered), ACCOUNT_COLUMNS, open_lines=True)), dest)
    return spark.read.parquet(dest).where("line_no = record_line_no").drop("record_line_no", "raw_text")


def cast_cycle(spark: SparkSession, tables: str) -> DataFrame:
    """``Cycle`` of the header-first CSV files as int, leniently."""
    df = read_delimited(spark, tables)
    return df.select("file_name", "AccountNumber", lenient_int("Cycle").alias("Cycle"))


# Expected-result SQL (DuckDB dialect) stating what the fixed-width reader returns.
FIXED_WIDTH_SQL = r"""
WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM extract_lines WHERE regexp_matches(file_name, '^MTR_FW_.*\.dat$'))
SELECT file_name, line_no, substring(line, 1, 12) AS AccountNumber, substring(line, 13, 3) AS Cycle,
       substring(line, 16, 15) AS FirstName, substring(line, 31, 20) AS LastName,
       substring(line, 51, 40) AS Address
FROM l WHERE line <> ''"""
