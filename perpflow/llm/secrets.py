"""Secret scans over versioned texts with an incremental blob ledger.

Every version of every text is addressed by the SHA-256 of its content. A ledger
remembers which (content, rule version) pairs were scanned and what was found. A run
scans only the pairs that the ledger lacks, appends them, and joins the findings back
to every path and version with that content. All steps are built-in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MASK = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: all matches of ``pattern`` whose group ``group`` has ``least`` characters or more.

    ``version`` has to change with the rule; old findings are then left aside.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    # Matches are whole runs, so the length may stand in the pattern: a shorter run holds no longer one.
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

FINDING = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
LEDGER = T.StructType([T.StructField("blob", T.StringType()), T.StructField("rule", T.StringType()), T.StructField("findings", T.ArrayType(FINDING))])


def content_address(text: Column | str) -> Column:
    """Hex SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


def matches(text: Column, rule: Rule) -> Column:
    """Findings of one rule in order, with code point positions and exclusive ends.

    The pieces between matches and the matches themselves alternate, so positions
    are running sums of their lengths. Texts without a match skip that work.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    held = whole if rule.group == 0 else F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    steps = F.arrays_zip(pieces.alias("gap"), whole.alias("size"), held.alias("held"))
    none = F.array().cast(T.ArrayType(FINDING))
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(state: Column, s: Column) -> Column:
        begin = state["at"] + s["gap"]
        end = begin + F.coalesce(s["size"], F.lit(0))
        one = F.array(F.struct(F.lit(rule.kind).alias("kind"), begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(s["held"] >= rule.least, F.concat(state["found"], one)).otherwise(state["found"]).alias("found"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(steps, start, step, lambda s: s["found"])).otherwise(none)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty before its first run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(LEDGER).parquet(path) if exists else spark.createDataFrame([], LEDGER)


def update_ledger(texts: DataFrame, path: str, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> None:
    """Scans the contents of ``texts`` that the ledger at ``path`` has not seen under the present rules.

    Copies of a content are scanned once. A run that is lost before its append is
    committed leaves the ledger as it was and can be repeated.
    """
    spark = texts.sparkSession
    known = read_ledger(spark, path).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    blobs = texts.select(content_address(text_column).alias("blob"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).dropDuplicates(["blob"])
    unseen = blobs.join(known, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    scanned = F.array(*[F.when(~F.array_contains("seen", r.key), F.struct(F.lit(r.key).alias("rule"), matches(F.col("text"), r).alias("findings"))) for r in rules])
    found = unseen.select("blob", F.explode(F.array_compact(scanned)).alias("s")).select("blob", "s.rule", "s.findings")
    found.write.mode("append").parquet(path)


def scan_versions(texts: DataFrame, path: str, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """``texts`` with ``findings``: all secrets of the row's content by start, then in the order of the rules.

    The ledger at ``path`` is brought up to date first. Null texts are scanned as
    empty ones; a column called ``findings`` is replaced.
    """
    spark = texts.sparkSession
    update_ledger(texts, path, rules, text_column)
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    current = read_ledger(spark, path).where(F.col("rule").isin([r.key for r in rules]) & (F.size("findings") > 0))
    # A content may stand in the ledger twice if two runs met it at the same time.
    by_blob = current.dropDuplicates(["blob", "rule"]).groupBy("blob").agg(F.flatten(F.collect_list("findings")).alias("found"))
    ordered = F.transform(F.array_sort(F.transform("found", lambda f: F.struct(f["start"], rank[f["kind"]].alias("rank"), f["end"], f["kind"]))), lambda f: F.struct(f["kind"], f["start"], f["end"]))
    found = by_blob.select(F.col("blob").alias("_blob"), ordered.alias("_found"))
    kept = [c for c in texts.columns if c != "findings"]
    out = texts.select(*kept, content_address(text_column).alias("_blob")).join(found, "_blob", "left")
    return out.select(*kept, F.coalesce("_found", F.array().cast(T.ArrayType(FINDING))).alias("findings"))


def _masked(text: Column, rule: Rule) -> Column:
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("held"),
    )
    hidden = lambda p: F.when(F.length(p["held"]) >= rule.least, F.lit(MASK)).otherwise(F.coalesce(p["whole"], F.lit("")))
    return F.when(F.regexp_like(text, pattern), F.array_join(F.transform(parts, lambda p: F.concat(p["gap"], hidden(p))), "")).otherwise(text)


def redact(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with every finding of the rules replaced by ``[REDACTED]``, rule after rule."""
    out = F.col(text) if isinstance(text, str) else text
    for rule in rules:
        out = _masked(out, rule)
    return out
