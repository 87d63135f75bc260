"""From raw documents to a training corpus: five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm import decontamination, mixing, near_duplicates, quality, token_files
from feedyard.session import new_work_dir
from feedyard.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    model = quality.fit_on(docs, read_table(spark, tables, "labels"))
    return quality.quality(docs, model, F.col("source"), F.col("lang")).where("quality >= 0.5").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and every document without an id."""
    kept = near_duplicates.near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, tables, "benchmark"))
    return found.where("n_hit = 0").select(*docs.columns)


def in_target_shares(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat documents of languages that fall short of their target share."""
    return mixing.mixed(docs, mixing.LANGUAGE_TARGETS)


def as_token_files(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the documents' token ids, and return the index of the files."""
    return token_files.token_files_of(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("target shares", in_target_shares),
    ("token files", as_token_files),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored in the shared work folder."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
