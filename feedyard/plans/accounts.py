"""Jobs over the account tables: cleaning steps, lookups against the customer directory, state.

Tables: ``account_records`` (source rows), ``account_directory`` (lookup entries).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedyard.functions.text import WHITE_SPACE, encode_text, format_and_truncate, is_blank, strip_ws
from feedyard.functions.times import truncate_to_second
from feedyard.functions.udf import row_function
from feedyard.operators import lookup as lk
from feedyard.operators.history import state_periods
from feedyard.operators.keyed import merge_rows, read_keyed
from feedyard.operators.steps import Constant, Derive, Filter, Rename, apply_steps
from feedyard.session import new_work_dir, use_utc
from feedyard.tables import read_table

ACCOUNT_KEY = "account_number"
DIRECTORY_ORDER = ["seq", "entry_id"]
DIRECTORY_COLUMNS = ["entry_id", "customer_name", "segment", "region_code"]
STRING_COLUMNS = ["account_number", "first_name", "last_name", "address", "status"]


def records(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "account_records")


def directory(spark: SparkSession, tables: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables, "account_directory")


def account_load_steps(number: str, cycle: str, first: str, last: str, address: str, renamed_cycle: str):
    """The standard account load: rename the cycle, stamp an ID, clean the key,
    build the customer name, encode the address for a wide-text column and drop
    rows without an account number."""
    return [
        Rename(cycle, renamed_cycle),
        Constant("ID", F.lit(1234).cast("int")),
        Derive(number, strip_ws(number)),
        Derive("CustomerName", format_and_truncate(first, last, 100)),
        Derive(address, encode_text(address, "utf-16le")),
        Filter("HasAccountNumber", F.col(number) != F.lit("")),
    ]


def apply_account_steps(spark: SparkSession, tables: str) -> DataFrame:
    """Ordered rename, constant, derive and filter steps over account rows."""
    steps = account_load_steps(ACCOUNT_KEY, "billing_cycle", "first_name", "last_name", "address",
                               "RenamedBillingCycle")
    return apply_steps(records(spark, tables), steps)


def rename_account_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Rename in place; the rename of a missing column is ignored."""
    steps = [Rename("billing_cycle", "cycle"), Rename("updated_at", "changed_at"), Rename("no_such_column", "x")]
    return apply_steps(records(spark, tables), steps)


def stamp_constant_columns(spark: SparkSession, tables: str, run_date: dt.date = dt.date(2024, 4, 10)) -> DataFrame:
    """Overwrite a column with a constant and add the run date and a source tag."""
    steps = [
        Constant("status", "LOADED"),
        Constant("load_date", F.lit(run_date)),
        Constant("source_system", "ACCT"),
    ]
    return apply_steps(records(spark, tables), steps).select("record_id", "status", "load_date", "source_system")


def derive_account_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Exact cents of the balance (cut toward zero) and the code-point length of the last name."""
    steps = [
        Derive("balance_cents", (F.col("balance") * F.lit(100)).cast("decimal(38,4)").cast("bigint")),
        Derive("last_name_chars", F.char_length("last_name").cast("int")),
    ]
    return apply_steps(records(spark, tables), steps).select("record_id", "balance_cents", "last_name_chars")


def active_positive_predicate():
    return (F.lower(strip_ws("status")) == F.lit("active")) & (F.col("balance") > F.lit(0))


def filter_active_positive(spark: SparkSession, tables: str) -> DataFrame:
    """Keep rows passing the named predicate 'ActivePositive'."""
    return apply_steps(records(spark, tables), [Filter("ActivePositive", active_positive_predicate())])


def account_tier(row: dict) -> str:
    """Example row function: classify an account from several fields of its row."""
    number = (row.get("account_number") or "").strip(WHITE_SPACE)
    if number.startswith("9"):
        return "master"
    if row.get("billing_cycle") is None or row.get("status") is None:
        return "dormant"
    return "standard"


def tier_by_row_function(spark: SparkSession, tables: str) -> DataFrame:
    """Derive a column with an arbitrary Python function of the row (Arrow-batched)."""
    df = records(spark, tables)
    tier = row_function(account_tier, T.StringType(), ["account_number", "billing_cycle", "status"])
    return df.select("record_id", tier.alias("tier"))


def strip_account_numbers(spark: SparkSession, tables: str) -> DataFrame:
    df = records(spark, tables)
    return df.select("record_id", strip_ws(ACCOUNT_KEY).alias(ACCOUNT_KEY), is_blank(ACCOUNT_KEY).alias("is_blank"))


def customer_names(spark: SparkSession, tables: str) -> DataFrame:
    df = records(spark, tables)
    return df.select("record_id", format_and_truncate("first_name", "last_name", 100).alias("customer_name"))


def encode_account_text(spark: SparkSession, tables: str, charset: str = "utf-16le") -> DataFrame:
    """Every string column as bytes in ``charset``; Latin-1 fails on characters it cannot hold."""
    df = records(spark, tables)
    return df.select("record_id", *[encode_text(c, charset).alias(c) for c in STRING_COLUMNS])


def normalize_for_insert(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-second timestamps; NaN (here: the root of a negative balance) becomes NULL."""
    df = records(spark, tables)
    root = F.sqrt(F.col("balance").cast("double"))
    return df.select(
        "record_id",
        truncate_to_second("updated_at").alias("updated_at"),
        F.nanvl(root, F.lit(None).cast("double")).alias("balance_root"),
    )


def first_record(spark: SparkSession, tables: str) -> DataFrame:
    """Latest change first; a distributed top-1, nothing when there are no rows."""
    df = records(spark, tables)
    return df.orderBy(F.col("updated_at").desc(), F.col("record_id").desc()).limit(1)


def latest_state(updates: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Upsert: one row per stripped account number, the latest change winning.

    Merging is a reduction with ``max(struct(updated_at, record_id, ...))``,
    which is associative, commutative and idempotent: re-applying rows or
    applying them in another order gives the same table, and late rows never
    replace newer ones. Partial aggregation keeps a hot account cheap.
    """
    keyed = updates.select(
        strip_ws(ACCOUNT_KEY).alias(ACCOUNT_KEY), "record_id", "updated_at", "balance", "status"
    ).where(F.col(ACCOUNT_KEY) != F.lit(""))
    if state is not None:
        keyed = keyed.unionByName(state.select(ACCOUNT_KEY, "record_id", "updated_at", "balance", "status"))
    best = keyed.groupBy(ACCOUNT_KEY).agg(F.max(F.struct("updated_at", "record_id", "balance", "status")).alias("_w"))
    return best.select(ACCOUNT_KEY, "_w.record_id", "_w.updated_at", "_w.balance", "_w.status")


def latest_account_state(spark: SparkSession, tables: str, state: str | None = None) -> DataFrame:
    """Merge the account rows into the stored table ``state``, which holds each account's latest row.

    The order in which batches come doesn't matter, and merging one again changes nothing.
    """
    new = latest_state(records(spark, tables))
    state = state or new_work_dir(spark, "latest_account_state") + "/state"
    merge_rows(new, state, [ACCOUNT_KEY], latest_state)
    return read_keyed(spark, state, new.schema)


def account_history(spark: SparkSession, tables: str) -> DataFrame:
    """The periods in which each account's billing cycle and status stayed the same."""
    rows = records(spark, tables).select(strip_ws(ACCOUNT_KEY).alias(ACCOUNT_KEY), "updated_at", "record_id", "billing_cycle", F.lower(strip_ws("status")).alias("status"))
    return state_periods(rows.where(F.col(ACCOUNT_KEY) != ""), ACCOUNT_KEY, "updated_at", ["billing_cycle", "status"], "record_id")


def enrich_accounts(spark: SparkSession, tables: str, how: str = "left") -> DataFrame:
    return lk.enrich_first_match(
        records(spark, tables), directory(spark, tables), [ACCOUNT_KEY], DIRECTORY_ORDER,
        ["entry_id", "seq", "customer_name", "segment", "region_code"] if how == "inner" else DIRECTORY_COLUMNS,
        how=how,
    )


def lookup_first_match(spark: SparkSession, tables: str) -> DataFrame:
    """Each account row with its first directory entry; rows without one are dropped."""
    src = records(spark, tables).select("record_id", ACCOUNT_KEY)
    out = lk.enrich_first_match(
        src, directory(spark, tables), [ACCOUNT_KEY], DIRECTORY_ORDER,
        ["entry_id", "seq", "customer_name", "segment", "region_code"], how="inner",
    )
    return out.drop(lk.MATCHED)


def lookup_no_match(spark: SparkSession, tables: str) -> DataFrame:
    return lk.no_match(records(spark, tables), directory(spark, tables), [ACCOUNT_KEY])


def lookup_correlated(spark: SparkSession, tables: str) -> DataFrame:
    """As-of lookup: the entry valid when the row last changed."""
    src = records(spark, tables).select("record_id", ACCOUNT_KEY, "updated_at")
    return lk.as_of_lookup(
        src, directory(spark, tables), ACCOUNT_KEY, "updated_at", "valid_from", DIRECTORY_ORDER,
        ["entry_id", "valid_from"],
    )


def lookup_load_rows(spark: SparkSession, tables: str) -> DataFrame:
    """All account columns, the first entry's columns (NULL when none) and ``matched``."""
    return enrich_accounts(spark, tables, "left")


def lookup_counts(spark: SparkSession, tables: str) -> DataFrame:
    return lk.lookup_counts(enrich_accounts(spark, tables, "left"))


def duplicate_lookup_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Directory keys with several entries, and whether their first match is tied on ``seq``.

    Two partial aggregations: per (key, seq) then per key, so a key with many
    entries is combined map-side.
    """
    d = directory(spark, tables).where(F.col(ACCOUNT_KEY).isNotNull())
    per_seq = d.groupBy(ACCOUNT_KEY, "seq").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("entry_id").alias("_ids")
    )
    per_key = per_seq.groupBy(ACCOUNT_KEY).agg(
        F.sum("_n").alias("n_entries"), F.min(F.struct("seq", "_ids")).alias("_first")
    )
    return per_key.where(F.col("n_entries") > 1).select(
        ACCOUNT_KEY,
        F.col("n_entries").cast("bigint").alias("n_entries"),
        F.col("_first.seq").alias("min_seq"),
        (F.col("_first._ids") > 1).alias("tied"),
    )


def approx_distinct_accounts(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stripped account numbers per billing cycle."""
    df = records(spark, tables).select("billing_cycle", strip_ws(ACCOUNT_KEY).alias("_k"))
    return df.where(F.col("_k") != F.lit("")).groupBy("billing_cycle").agg(
        F.approx_count_distinct("_k", rsd).cast("bigint").alias("approx_accounts")
    )


def query_records(spark: SparkSession, tables: str, region: str = "NE", max_seq: int = 2) -> DataFrame:
    """A parameterised query over the lake tables; values are bound, never spliced into the text."""
    return spark.sql(
        "SELECT * FROM {directory} WHERE region_code = :region AND seq <= :max_seq",
        args={"region": region, "max_seq": max_seq},
        directory=directory(spark, tables),
    )


# Expected-result SQL (DuckDB dialect, tables as views under their names) stating what
# the jobs above return; tests compare each job with its statement.

_WS = "'" + WHITE_SPACE + "'"

FIRST_MATCH_SQL = """
WITH best AS (
  SELECT account_number, entry_id, seq, customer_name, segment, region_code,
         row_number() OVER (PARTITION BY account_number ORDER BY seq, entry_id) AS rn
  FROM account_directory WHERE account_number IS NOT NULL)
SELECT r.record_id, r.account_number, b.entry_id, b.seq, b.customer_name, b.segment, b.region_code
FROM account_records r JOIN best b ON r.account_number = b.account_number AND b.rn = 1
"""

NO_MATCH_SQL = """
SELECT r.* FROM account_records r
WHERE NOT EXISTS (SELECT 1 FROM account_directory d WHERE d.account_number = r.account_number)
"""

LOOKUP_LOAD_SQL = """
WITH best AS (
  SELECT account_number, entry_id, customer_name, segment, region_code,
         row_number() OVER (PARTITION BY account_number ORDER BY seq, entry_id) AS rn
  FROM account_directory WHERE account_number IS NOT NULL)
SELECT r.*, b.entry_id, b.customer_name, b.segment, b.region_code, b.account_number IS NOT NULL AS matched
FROM account_records r LEFT JOIN best b ON r.account_number = b.account_number AND b.rn = 1
"""

LOOKUP_COUNTS_SQL = """
WITH m AS (SELECT EXISTS (SELECT 1 FROM account_directory d WHERE d.account_number = r.account_number) AS hit
           FROM account_records r)
SELECT count(*) AS rows_total, count(*) FILTER (WHERE hit) AS rows_match,
       count(*) FILTER (WHERE NOT hit) AS rows_no_match FROM m
"""

AS_OF_SQL = """
WITH s AS (SELECT record_id, account_number, updated_at, row_number() OVER () AS rid FROM account_records),
c AS (
  SELECT s.rid, s.record_id, s.account_number, s.updated_at, d.entry_id, d.valid_from,
         row_number() OVER (PARTITION BY s.rid ORDER BY d.valid_from DESC, d.seq, d.entry_id) AS rn
  FROM s JOIN account_directory d ON d.account_number = s.account_number AND d.valid_from <= s.updated_at)
SELECT record_id, account_number, updated_at, entry_id, valid_from FROM c WHERE rn = 1
"""

DUPLICATE_KEYS_SQL = """
WITH g AS (
  SELECT account_number, count(*) AS n_entries, min(seq) AS min_seq
  FROM account_directory WHERE account_number IS NOT NULL GROUP BY account_number HAVING count(*) > 1)
SELECT g.account_number, g.n_entries, g.min_seq,
       (SELECT count(DISTINCT d.entry_id) FROM account_directory d
        WHERE d.account_number = g.account_number AND d.seq = g.min_seq) > 1 AS tied
FROM g
"""

ACCOUNT_HISTORY_SQL = f"""
WITH k AS (SELECT trim(account_number, {_WS}) AS account_number, updated_at, billing_cycle, lower(trim(status, {_WS})) AS status, record_id
           FROM account_records),
one AS (SELECT * FROM k WHERE account_number <> ''
        QUALIFY row_number() OVER (PARTITION BY account_number, updated_at ORDER BY record_id DESC) = 1),
o AS (SELECT *, row_number() OVER w = 1 OR lag(billing_cycle) OVER w IS DISTINCT FROM billing_cycle
             OR lag(status) OVER w IS DISTINCT FROM status AS opens
      FROM one WINDOW w AS (PARTITION BY account_number ORDER BY updated_at)),
p AS (SELECT *, sum(opens::INT) OVER (PARTITION BY account_number ORDER BY updated_at) AS period FROM o),
g AS (SELECT account_number, period, min(updated_at) AS valid_from, any_value(billing_cycle) AS billing_cycle,
             any_value(status) AS status, count(*) AS n_rows FROM p GROUP BY account_number, period)
SELECT account_number, valid_from, lead(valid_from) OVER (PARTITION BY account_number ORDER BY period) AS valid_to,
       billing_cycle, status, n_rows FROM g"""

LATEST_STATE_SQL = f"""
WITH k AS (SELECT trim(account_number, {_WS}) AS account_number, record_id, updated_at, balance, status
           FROM account_records),
r AS (SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY updated_at DESC, record_id DESC) AS rn
      FROM k WHERE account_number <> '')
SELECT account_number, record_id, updated_at, balance, status FROM r WHERE rn = 1
"""

FIRST_RECORD_SQL = "SELECT * FROM account_records ORDER BY updated_at DESC, record_id DESC LIMIT 1"

ACTIVE_POSITIVE_SQL = f"""
SELECT * FROM account_records WHERE lower(trim(status, {_WS})) = 'active' AND balance > 0
"""

RENAME_SQL = """
SELECT record_id, account_number, billing_cycle AS cycle, first_name, last_name, address, balance, status,
       updated_at AS changed_at FROM account_records
"""

CONSTANTS_SQL = """
SELECT record_id, 'LOADED' AS status, DATE '2024-04-10' AS load_date, 'ACCT' AS source_system FROM account_records
"""

DERIVE_SQL = """
SELECT record_id, CAST(trunc(balance * 100) AS BIGINT) AS balance_cents, CAST(length(last_name) AS INTEGER)
       AS last_name_chars FROM account_records
"""

STRIP_SQL = f"""
SELECT record_id, trim(account_number, {_WS}) AS account_number, trim(account_number, {_WS}) = '' AS is_blank
FROM account_records
"""

CUSTOMER_NAME_SQL = f"""
SELECT record_id, coalesce(trim(first_name, {_WS}), '') || ' ' || coalesce(left(trim(last_name, {_WS}), 100), '')
       AS customer_name FROM account_records
"""

NORMALIZE_SQL = """
SELECT record_id, date_trunc('second', updated_at) AS updated_at,
       CASE WHEN balance < 0 THEN NULL ELSE sqrt(CAST(balance AS DOUBLE)) END AS balance_root FROM account_records
"""

ROW_TIER_SQL = f"""
SELECT record_id, CASE WHEN starts_with(trim(account_number, {_WS}), '9') THEN 'master'
                       WHEN billing_cycle IS NULL OR status IS NULL THEN 'dormant' ELSE 'standard' END AS tier
FROM account_records
"""


QUERY_RECORDS_SQL = "SELECT * FROM account_directory WHERE region_code = 'NE' AND seq <= 2"
