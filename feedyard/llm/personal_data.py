"""Personal data in texts: known formats, then further identifiers that stand in the same contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their format. They are the
seeds of a bootstrap over the whole corpus: the words before and after a seed form a pattern, and
patterns and the tokens found with them form a graph. A pattern is trusted by the share of its tokens
that are trusted, a token by the share of its patterns; after a few rounds, trusted patterns point out
identifiers in no known format (keys, account numbers, passwords).

The contexts of the seeds come first, and few of them are left that hold several different seeds. Only in those
are other tokens looked for, so that the graph stays small.

Everything is built from Spark's own functions, and positions count characters (code points).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import new_work_dir
from feedyard.tables import read_table

_NAME = "[A-Za-z0-9._%+-]"
#: How each kind looks. Possessive steps and the look-behinds find the same matches as a plain search,
#: in time that grows with the text, also on very long runs of letters or digits.
FORMATS = {
    "email": rf"(?:(?<!{_NAME})|\G){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A part of an IP address: 0 to 255, leading zeros allowed.
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
TOKEN = r"\S++"

SPAN = "array<struct<start:bigint,end:bigint,found:string,before:string,after:string>>"


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, pattern: str, block: int = 256) -> Column:
    """All matches from left to right with their positions and the text on either side, up to the next match.

    Positions add up block by block, so the time grows with the number of matches, not its square.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("found"), between.alias("before"), F.slice(between, 2, F.greatest(F.size(between), F.lit(1))).alias("after"))

    def start(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["before"])
        end = begin + F.length(pair["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"), pair["before"].alias("before"), pair["after"].alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def blocks(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(block)), lambda at: F.slice(pairs, at, block))

    def join(state: Column, pairs: Column) -> Column:
        return _once(F.aggregate(pairs, start(state["at"]), step), lambda done: F.struct(done["at"].alias("at"), F.concat(state["blocks"], F.array(done["spans"])).alias("blocks")))

    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("blocks"))
    with_match = _once(F.filter(pairs, lambda p: p["found"].isNotNull()), lambda p: F.when(F.size(p) > 0, F.flatten(F.aggregate(blocks(p), none, join, lambda s: s["blocks"]))))
    return F.coalesce(with_match, F.array().cast(SPAN))


def is_valid(kind: str, found: Column) -> Column:
    """Whether a match is an identifier of its kind, by its numbers."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _small(text: Column) -> Column:
    """Text as context of what stands beside it: in small letters, with ``#`` for numbers."""
    return F.regexp_replace(F.lower(text), "[0-9]+", "#")


def _core(token: Column) -> Column:
    """A token without the punctuation that ends it."""
    return F.rtrim(token, F.lit(".,;:!?)]"))


def _is_marked(token: str) -> Column:
    return F.col(token).rlike("[0-9@]")


def _words(docs: DataFrame) -> DataFrame:
    """``(row, i, found, before, both)``: every token with its number, and its two contexts as hashes: the token before it, and those on both sides.

    White space stays in place when a text is made small, so the tokens of both forms match.
    """
    near = F.regexp_extract_all(_small(F.col("text")), F.lit(TOKEN), 0)
    lists = docs.select("row", F.regexp_extract_all("text", F.lit(TOKEN), 0).alias("tokens"), near.alias("near"))
    ends = F.array(F.lit(""))
    zipped = F.arrays_zip(F.col("tokens"), F.concat(ends, F.col("near")).alias("before"), F.concat(F.slice("near", 2, F.greatest(F.size("near"), F.lit(1))), ends).alias("after"))
    rows = lists.select("row", F.posexplode(zipped).alias("i", "t")).where("t.tokens IS NOT NULL")
    return rows.select("row", "i", _core(F.col("t.tokens")).alias("found"), F.xxhash64("t.before").alias("before"), F.xxhash64("t.before", "t.after").alias("both"))


def _seeds(found: DataFrame) -> DataFrame:
    """``(row, i)`` of the tokens in which a known format begins."""
    starts = found.where(F.size(F.concat(*FORMATS)) > 0).select("row", "text", F.transform(F.concat(*FORMATS), lambda s: s["start"]).alias("starts"))
    # The number of a token is the number of tokens that begin up to that place.
    upto = F.explode(F.array_distinct("starts"))
    return starts.select("row", "text", upto.alias("start")).select(
        "row", (F.regexp_count(F.substring(F.col("text"), F.lit(1), (F.col("start") + 1).cast("int")), F.lit(TOKEN)) - 1).alias("i")).distinct()


def known_formats(docs: DataFrame) -> DataFrame:
    """``docs`` with one column of spans for each kind. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    empty = F.array().cast(SPAN)
    digit = text.rlike("[0-9]")
    needs = {"email": F.contains(text, F.lit("@")), "ip": digit & text.rlike(r"[0-9]\.[0-9]"), "card": digit & text.rlike(r"[0-9][\x20-]?[0-9]"), "phone": digit & text.rlike(r"\+[0-9]")}

    def valid(kind: str) -> Column:
        return F.filter(spans(text, FORMATS[kind]), lambda s: is_valid(kind, s["found"]))

    return docs.withColumns({kind: F.when(needs[kind], valid(kind)).otherwise(empty) for kind in FORMATS})


def trusted_patterns(graph: DataFrame, totals: DataFrame, rounds: int = 3, confidence: float = 0.8) -> DataFrame:
    """Patterns whose tokens are identifiers with at least ``confidence``.

    ``graph`` has ``pattern``, ``found``, ``n`` (how often the token stands there) and ``seed`` (0 or 1: whether a known format matched).
    ``totals`` has ``found`` and ``total``: how often a token stands anywhere. Where it stands in no pattern of the graph, it has no trust.
    """
    spark, folder = graph.sparkSession, new_work_dir(graph.sparkSession, "patterns")
    trust = graph.select("pattern", F.col("seed").cast("double").alias("trust"))
    for number in range(rounds):
        trust.groupBy("pattern").agg(F.avg("trust").alias("score")).write.parquet(f"{folder}/scores-{number}")
        scores = spark.read.parquet(f"{folder}/scores-{number}")
        if number + 1 < rounds:
            by_token = graph.join(scores, "pattern").groupBy("found").agg(F.sum(F.col("score") * F.col("n")).alias("_sum")).join(totals, "found")
            trust = graph.join(by_token, "found", "left").select("pattern", F.when(F.col("seed") == 1, 1.0).otherwise(F.coalesce(F.col("_sum") / F.col("total"), F.lit(0.0))).alias("trust"))
    return scores.where(F.col("score") >= confidence).select("pattern")


def personal_data(docs: DataFrame, rounds: int = 3, confidence: float = 0.8, seeds: int = 3, share: float = 0.1) -> DataFrame:
    """Personal data in every row ``(doc_id, text)``.

    Returns ``doc_id``, a column of spans (``start``, ``end``) for each known format, and ``context``: spans that
    only their context gave away. A context counts from ``seeds`` different identifiers of known formats on, if these are at
    least a ``share`` of what stands there. Rows that repeat a ``doc_id`` are searched each on its own.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "personal_data")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known = known_formats(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    places = [F.transform(kind, lambda s: F.struct(s["start"], s["end"])).alias(kind) for kind in FORMATS]
    found = stored(known.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", *places), "found")

    seed_at = stored(_seeds(found), "seeds")
    words = _words(found).where("found != ''")
    sides = F.explode(F.array("before", "both")).alias("pattern")
    of_seeds = _words(found.join(seed_at.select("row").distinct(), "row", "left_semi")).join(seed_at, ["row", "i"]).select("found", "before", sides)
    contexts = stored(of_seeds.groupBy("pattern", "before").agg(
        F.count_distinct("found").alias("_n"), F.count("*").alias("seeds"), F.count_if(_is_marked("found")).alias("marked_seeds")).where(F.col("_n") >= seeds), "contexts")

    def in_contexts(contexts: DataFrame) -> DataFrame:
        """Tokens that stand in one of the contexts. Most tokens are left out by a look-up of what stands before them."""
        near = words.join(contexts.select("before").distinct(), "before", "left_semi")
        return near.select("row", "i", "found", sides).join(contexts.drop("before"), "pattern")

    # A context is judged by all its tokens, and once more by those with digits or an @ alone: among these, identifiers are less rare.
    # It is left out where known identifiers are too small a share of them.
    counts = in_contexts(contexts).groupBy("pattern").agg(F.count("*").alias("_all"), F.count_if(_is_marked("found")).alias("_marked"))
    judged = contexts.join(counts, "pattern").select(
        "pattern", "before", (F.col("seeds") >= share * F.col("_all")).alias("by_all"), (F.col("marked_seeds") >= share * F.greatest("_marked", F.lit(1))).alias("by_marked"))
    judged = stored(judged.where("by_all OR by_marked"), "judged")
    ways = F.filter(F.array(F.when(F.col("by_all"), 0), F.when(F.col("by_marked") & _is_marked("found"), 1)), lambda w: w.isNotNull())
    hits = in_contexts(judged).join(seed_at.withColumn("seed", F.lit(1)), ["row", "i"], "left").select(
        "row", "i", "found", F.coalesce("seed", F.lit(0)).alias("seed"), "pattern", F.explode(ways).alias("way"))
    hits = stored(hits.withColumn("pattern", F.xxhash64("way", "pattern")).drop("way"), "hits")
    asked = stored(hits.where("seed = 0").select("found").distinct(), "asked")
    totals = stored(words.groupBy("found").agg((2 * F.count("*")).alias("total")).join(asked, "found", "left_semi"), "totals")
    graph = stored(hits.groupBy("pattern", "found").agg(F.count("*").alias("n"), F.max("seed").alias("seed")), "graph")
    trusted = trusted_patterns(graph, totals, rounds, confidence)
    more = stored(hits.where("seed = 0").join(trusted, "pattern", "left_semi").groupBy("row").agg(F.collect_set("i").alias("at")), "more")

    tokens = F.transform(F.filter(spans(F.col("text"), TOKEN, 24), lambda t, i: F.array_contains("at", i)),
                         lambda t: F.struct(t["start"].alias("start"), (t["start"] + F.length(_core(t["found"]))).alias("end")))
    unknown = F.filter(tokens, lambda t: ~F.exists(F.concat(*FORMATS), lambda k: (k["start"] < t["end"]) & (k["end"] > t["start"])))
    context = found.join(more, "row").select("row", unknown.alias("context"))
    return found.select("row", "doc_id", *FORMATS).join(context, "row", "left").select(
        "doc_id", *FORMATS, F.coalesce("context", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("context"))


def _listed(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, kind by kind, joined by commas."""

    def listed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(listed, kinds)), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of personal data in all documents."""
    found = personal_data(read_table(spark, tables, "documents"))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in FORMATS), F.sha2(_listed(list(FORMATS)), 256).alias("base_sha256"),
                        _listed([*FORMATS, "context"]).alias("spans"), F.size("context").cast("long").alias("n_context"))
