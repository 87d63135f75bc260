"""Table sinks: append by name, overwrite, partition replacement, CSV export, statements.

Writes are whole-table or whole-partition overwrites wherever a rerun must
replace what an earlier run wrote, so retried jobs never duplicate rows. Row
counts come from ``DataFrame.observe`` on the write itself (no second scan).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``df``'s columns in the destination's order, binding by exact, case-sensitive name.

    Destination columns missing from ``df`` are NULL when nullable (an error
    otherwise); columns the destination lacks are not written.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        elif field.nullable:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"destination column {field.name!r} is required but missing from the rows")
    return df.select(*cols)


def write_counted(df: DataFrame, write) -> int:
    """Run ``write(df_with_observer)`` and return the number of rows it wrote."""
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])


def create_empty_table(spark: SparkSession, path: str, schema: T.StructType | str) -> None:
    """An empty Parquet table at ``path`` with ``schema``."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def append_by_name(df: DataFrame, path: str) -> int:
    """Append rows to the Parquet table at ``path``, aligning columns by name; returns rows written."""
    schema = df.sparkSession.read.parquet(path).schema
    aligned = align_to_schema(df, schema)
    return write_counted(aligned, lambda d: d.write.mode("append").parquet(path))


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Replace the whole table at ``path``; returns rows written."""
    def run(d: DataFrame) -> None:
        w = d.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)

    return write_counted(df, run)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table (or anything else) is stored at ``path``, on any file system Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], covered: DataFrame | None = None) -> int:
    """Replace the partitions present in ``df`` (dynamic partition overwrite); returns rows written.

    A rerun with the same rows leaves the table unchanged, and partitions the
    rows do not touch are left alone. ``covered`` holds the partition values
    that the run is about: those without rows in ``df`` are emptied, so a
    reload that yields nothing keeps no old rows.
    """
    def run(d: DataFrame) -> None:
        d.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)

    spark, keys, emptied = df.sparkSession, list(partition_by), []
    if covered is not None and table_exists(spark, path):
        held = spark.read.schema(df.schema).parquet(path).select(*keys).distinct()
        emptied = held.join(covered.select(*keys), keys, "left_semi").join(df.select(*keys), keys, "left_anti").select(
            *[F.col(k).cast("string") for k in keys]).collect()
    written = write_counted(df, run)
    folder_of = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    nothing = spark.createDataFrame([], df.drop(*keys).schema)
    for row in emptied:
        nothing.write.mode("overwrite").parquet("/".join([path, *(folder_of(k, row[k]) for k in keys)]))
    return written


# Writer options for comma-separated text that reads back to the same values:
# quote only when needed (',', '"', CR, LF), double inner quotes, keep
# leading and trailing spaces, print NULL and '' alike as an empty field.
CSV_EXPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> int:
    """Write a query result as delimited text with a header; returns the data rows written.

    The output is a folder of part files written in parallel; ``single_file``
    funnels all rows through one task and should be kept for small results.
    """
    out = df.coalesce(1) if single_file else df

    def run(d: DataFrame) -> None:
        d.write.mode("overwrite").options(**CSV_EXPORT_OPTIONS).option("sep", sep).csv(path)

    return write_counted(out, run)


def run_statements(spark: SparkSession, statements: Sequence[str], args: Mapping[str, Any] | None = None,
                   **frames: DataFrame) -> None:
    """Run table-changing SQL statements in order; each sees the previous one's result.

    Values go in ``args`` as named parameters and DataFrames as ``{name}``
    references, so nothing is spliced into the statement text.
    """
    for stmt in statements:
        uses = {k: v for k, v in frames.items() if "{" + k + "}" in stmt}
        spark.sql(stmt, args=dict(args or {}), **uses)


def query_to_location(spark: SparkSession, query: str, location: str, fmt: str = "parquet",
                      args: Mapping[str, Any] | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL, store the result at ``location`` and report ``state`` and ``row_count``.

    A failing query raises (no row is returned); the count is read back from
    the stored result.
    """
    result = spark.sql(query, args=dict(args or {}), **frames)
    result.write.mode("overwrite").format(fmt).save(location)
    stored = spark.read.format(fmt).load(location).count()
    return spark.createDataFrame([("SUCCEEDED", stored)], "state string, row_count bigint")
