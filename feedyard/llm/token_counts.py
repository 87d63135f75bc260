"""Token counts of every prefix of a text, stored once and asked many times.

``prefix_steps`` stores, for each character of a text, by how much the token count changes when
the text is cut after that character instead of before it. The counts come from dynamic
programming over prefixes, so they are exact for every cut. Budget questions (how many tokens,
where to cut for a limit) are then answered from the stored steps without encoding again.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.pieces import encoder
from feedyard.llm.words import as_bytes
from feedyard.tables import read_table

#: Characters of text that are worked on at a time in a Python worker.
CHARACTERS = 1 << 20


def slices(texts: list[str], limit: int = CHARACTERS) -> list[slice]:
    """Neighbouring texts of together about ``limit`` characters, or single longer ones."""
    part = np.cumsum([len(t) for t in texts]) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def prefix_steps(text: Column, tokenizer: str) -> Column:
    """One signed byte per character: the change of the token count. A null text has none, like an empty one.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library, on every executor.
    """

    def steps(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        encode, out = encoder(tokenizer), []
        for part in slices(texts):
            for counts in encode.prefix_counts(texts[part]):
                change = np.diff(counts, prepend=0)
                if len(change) and np.abs(change).max() > 127:
                    raise OverflowError("a token of more than 127 characters")
                out.append(change.astype(np.int8).tobytes())
        return pa.array(out, type=pa.binary())

    return F.arrow_udf(steps, "binary")(text)


def budget(steps: Column, limit: int) -> Column:
    """From stored steps: ``n_tokens`` of the whole text, and the most characters that fit into ``limit`` tokens."""

    def answer(column: pa.Array) -> pa.Array:
        tokens, fitting = [], []
        for data in as_bytes(column):
            counts = np.cumsum(np.frombuffer(data or b"", dtype=np.int8), dtype=np.int64)
            fits = np.flatnonzero(counts <= limit)
            tokens.append(int(counts[-1]) if len(counts) else 0)
            fitting.append(int(fits[-1]) + 1 if len(fits) else 0)
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(fitting, pa.int64())], ["n_tokens", "fitting_chars"])

    return F.arrow_udf(answer, "n_tokens long, fitting_chars long")(steps)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, whether it exceeds ``limit`` tokens, and where to cut it for the limit.

    A null text counts as empty. Repeated rows stay, each with its own counts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), budget(prefix_steps(text, tokenizer), limit).alias("_b")).select(
        "doc_id", "n_bytes", "_b.n_tokens", (F.col("_b.n_tokens") > limit).alias("over_limit"), "_b.fitting_chars")


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents with the public 50k byte-level vocabulary, against a context of 512 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
