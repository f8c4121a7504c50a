"""Secrets in texts, with credentials linked from several parts.

Some strings are secrets by their form: assignments such as ``token = ...``, cloud
access identifiers, and long hexadecimal numbers. Others are weak candidates: a
40-character key looks like many harmless strings, and an endpoint is secret only
beside what opens it. Weak candidates are reported when complementary parts lie in the same
scope, that is within ``SCOPE`` characters:

* a key near an access identifier;
* an endpoint near both an access identifier and a key or an assigned secret.

The parts are linked by an interval join on blocks of text, so a text with many
parts is spread out. Everything is column expressions and joins.

A span has a kind, a start and an exclusive end in code points. A null text counts
as empty and has none. Repeated rows are scanned as rows of their own; other columns
are ignored, except by :func:`redact`, which leaves them unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import fresh_folder
from cadence.sources.tables import read_table

#: Kinds of spans in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key", "endpoint")
ASSIGN, ACCESS, HEX, KEY, ENDPOINT = range(5)
PATTERNS = {
    ASSIGN: r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: r"AKIA[A-Z0-9]{16,}",
    HEX: r"[0-9a-f]{24,}",
    KEY: r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    ENDPOINT: r"https?://[^\x00-\x20\"'<>]+|(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?(?![\d.])",
}
#: The shortest value that makes an assignment a secret.
ASSIGNED = 6
SCOPE = 200

#: Characters of a text that are looked through at once when it is put together anew.
BLOCK = 1000

_SPANS = "array<struct<start:int,kind:int,end:int>>"
_MATCHES = "array<struct<kind:int,gap:int,size:int,counts:boolean>>"


def matches_of(text: Column, kind: int) -> Column:
    """The matches of one kind in a text, from the left: the characters before each, its own, and whether it counts."""
    pattern = PATTERNS[kind]

    def describe(gap: Column, match: Column) -> Column:
        counts = F.length(F.regexp_extract(match, pattern, 2)) >= ASSIGNED if kind == ASSIGN else F.lit(True)
        return F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("size"), counts.alias("counts"))

    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), describe)
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["size"].isNotNull())).otherwise(F.array().cast(_MATCHES))


def _near(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """The parts that start within ``scope`` characters of one of the others in the same row."""
    blocks = F.sequence(F.floor((F.col("start") - scope) / scope), F.floor((F.col("end") + scope) / scope))
    around = others.select(F.col("row").alias("in_row"), F.col("start").alias("from"), F.col("end").alias("to"),
                           F.explode(blocks).alias("block"))
    met = ((F.col("row") == F.col("in_row")) & (F.floor(F.col("start") / scope) == F.col("block"))
           & F.col("start").between(F.col("from") - scope, F.col("to") + scope))
    return parts.join(around, met, "left_semi")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per input row: the id, ``text_hash``, and the sorted ``base`` and ``linked`` spans."""
    spark = docs.sparkSession

    def written(df: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "scanned")
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = written(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
        F.concat(*(matches_of(text, kind) for kind in range(len(KINDS)))).alias("matches")))

    # Matches and the stretches between them add up to the text, so running sums give their places.
    matches = scanned.where(F.size("matches") > 0).select("row", F.posexplode("matches").alias("number", "m")).select("row", "number", "m.*")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("number")).cast("int")
    parts = written(matches.withColumn("end", end).where("counts").select("row", (F.col("end") - F.col("size")).alias("start"), "kind", "end"))

    access, keys = parts.where(F.col("kind") == ACCESS), parts.where(F.col("kind") == KEY)
    secrets = parts.where(F.col("kind").isin(ASSIGN, KEY))
    endpoints = _near(_near(parts.where(F.col("kind") == ENDPOINT), access, scope), secrets, scope)
    reported = parts.where(F.col("kind").isin(ASSIGN, ACCESS, HEX)).unionByName(_near(keys, access, scope)).unionByName(endpoints)
    spans = reported.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    chosen = lambda keep: F.coalesce(F.filter("spans", keep), F.array().cast(_SPANS))
    return scanned.join(spans, "row", "left").select(
        F.col("id").alias(id_col), "text_hash", chosen(lambda s: ~s["kind"].isin(KEY, ENDPOINT)).alias("base"),
        chosen(lambda s: s["kind"].isin(KEY, ENDPOINT)).alias("linked"))


def _stretch(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text cut into blocks; only the blocks that hold them are read."""
    first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
    begin, block = start - first * BLOCK, lambda number: F.coalesce(F.get(blocks, number), F.lit(""))
    return F.when(first == last, F.substring(block(first), begin + 1, end - start)).otherwise(F.concat(
        F.substring(block(first), begin + 1, F.lit(BLOCK)), F.array_join(F.slice(blocks, first + 2, last - first - 1), ""),
        F.substring(block(last), F.lit(1), end - last * BLOCK)))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows with every secret in the text replaced by ``mark``; spans that overlap share one."""
    key = f"hash_{uuid.uuid4().hex[:12]}"  # no column of the input has this name
    found = (find_secrets(docs, id_col, text_col).select(F.col(id_col).alias("id"), "text_hash", F.concat("base", "linked").alias("spans"))
             .where(F.size("spans") > 0).dropDuplicates(["id", "text_hash"]).select("id", "text_hash", F.inline("spans")))
    earlier = Window.partitionBy("id", "text_hash").orderBy("start", "kind", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier), F.lit(0))
    cuts = (found.withColumn("covered", covered).groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_list(F.when(F.col("start") >= F.col("covered"), F.struct("covered", "start")))).alias(f"{key}_cuts"),
        F.max("end").alias(f"{key}_end")).withColumnsRenamed({"id": f"{key}_id", "text_hash": key}))

    def clean(blocks: Column) -> Column:
        kept = F.transform(f"{key}_cuts", lambda cut: F.concat(_stretch(blocks, cut["covered"], cut["start"]), F.lit(mark)))
        return F.concat(F.array_join(kept, ""), _stretch(blocks, F.col(f"{key}_end"), F.length(text_col)))

    # The blocks are bound to a lambda's variable, so that the text is cut once.
    blocks = F.regexp_extract_all(text_col, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    cleaned = F.transform(F.array(blocks), clean)[0]
    same = (F.xxhash64(F.coalesce(text_col, F.lit(""))) == F.col(key)) & F.col(id_col).eqNullSafe(F.col(f"{key}_id"))
    changed = docs.join(cuts, same, "left").withColumn(text_col, F.when(F.col(key).isNull(), F.col(text_col)).otherwise(cleaned))
    return changed.select(*docs.columns)


def list_secrets(docs: DataFrame) -> DataFrame:
    """Counts of secrets by form, a digest of their places, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id", *(count(k).alias(f"n_{KINDS[k]}") for k in (ASSIGN, ACCESS, HEX)),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "linked"))).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document."""
    return list_secrets(read_table(spark, folder, "documents"))
