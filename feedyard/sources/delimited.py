"""Read delimited files with Spark's CSV source, keeping text exactly as written.

Settings follow the extract conventions: every field is a string, a blank
field is '' (never NULL), 'NA' is text, padding is kept, doubled quotes
unescape, quoted newlines stay in the field, blank lines are skipped and
short rows are padded with ''. Quoted newlines need ``multi_line``, which
reads each file in one task; leave it off for files known to be single-line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A null marker no real field holds, so that blank fields stay '' rather than NULL.
NO_NULL_MARKER = "\u0000<no-null>\u0000"


def read_delimited_files(spark: SparkSession, root: str, columns: Sequence[str], glob: str | None = None,
                         sep: str = ",", quote: str = '"', header: bool = True, encoding: str = "UTF-8",
                         multi_line: bool = True, partition_key: str | None = None) -> DataFrame:
    """Rows of the delimited files under ``root`` as string ``columns`` plus ``file_name``.

    With ``partition_key`` (for example 'date'), the value of the
    ``<key>=<value>`` folder holding each file is added as ``file_<key>``.
    Columns bind by position; an over-long row keeps its first fields.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = (
        spark.read.schema(schema)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("quote", quote if quote else "\u0000")
        .option("escape", quote if quote else "\\")
        .option("encoding", encoding)
        .option("multiLine", str(multi_line).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", NO_NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(root)
    path = F.col("_metadata.file_path")
    out = [F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns]
    out.append(F.col("_metadata.file_name").alias("file_name"))
    if partition_key:
        out.append(F.regexp_extract(path, rf"/{partition_key}=([^/]*)/[^/]*$", 1).alias(f"file_{partition_key}"))
    return df.select(*out)


def text_file_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Physical lines of the text files under ``root`` as ``(file_name, line_no, line)``.

    The result feeds the line-table parsers (``feedyard.sources.lines``), which
    handle banners, trailers, fixed widths and quoted newlines without
    grouping a file into one task. Files are read split by split like any
    text source, so a huge file is spread over many tasks. A line's number
    is its split's offset plus its position inside the split: rows of one
    split are read in order by one task and get consecutive row ids, so a
    small table of splits (first row id and row count per split, summed in
    split order per file) numbers every line without regrouping the lines.
    Lines end at '\\n' only (a CR stays for ``normalise_lines``); a file ending
    in a newline has no empty last line, and an empty file has no lines.
    The files must not change while the job runs: both uses of the scan (the
    split table and the lines) must see the same splits, as a recomputed task
    after an executor loss does.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(root).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_path", "_split").agg(F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_split", "_first_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(offsets, ["_path", "_split"])
    return numbered.select(
        "file_name", (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).cast("bigint").alias("line_no"), "line"
    )
