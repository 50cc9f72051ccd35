"""WARC archives of pages: writing with payload deduplication, and reading by boundary-chain verification.

An archive file is a row of records, each ``WARC/1.1``, headers, an empty line, the
content and an empty line. A file can be read by many tasks at once only by looking
for the version line, which a payload may hold too. So every place where it stands is
a candidate with the offset at which its successor would begin. Offset 0 is a record;
following successors from there reaches the true records and passes over the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perpflow.session import shared_root

VERSION = "WARC/1.1\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(data: Column) -> Column:
    """Base32 SHA-1, as archives carry it: 40 hex digits make eight groups of 20 bits."""
    groups = [F.conv(F.substring(F.sha1(data), 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    return F.concat(*[F.substring(F.lit(BASE32), F.shiftright(g, s).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for g in groups for s in (15, 10, 5, 0)])


def _record(kind: str, *headers: tuple[str, Column], content: Column | None = None) -> Column:
    """A record up to its last line end; headers that are null are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in headers]
    size = F.octet_length(content) if content is not None else F.lit(0)
    return F.concat(F.lit(f"{VERSION}WARC-Type: {kind}\r\n"), *lines, F.lit("Content-Length: "), size.cast("string"), F.lit("\r\n\r\n"), content if content is not None else F.lit(""), F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", least_bytes: int = 0) -> None:
    """Writes one record per page to a new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, one with the smallest
    id is a response and the others are revisits that refer to it, also where an id
    stands more than once. Null payloads are empty; a null url is left empty. A page
    with a null id has a record without one, and no other page refers to it.
    """
    spark = pages.sparkSession
    shared_root(spark)
    payload = F.coalesce(payload_column, F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"), payload_digest(payload).alias("digest"))
    digests = rows.select("id", "url", "digest", F.octet_length("payload").alias("bytes"), F.monotonically_increasing_id().alias("row")).checkpoint().where(F.col("bytes") >= least_bytes)
    best = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "row", "url"))).alias("best")
    shared = digests.groupBy("digest").agg(best, F.count("*").alias("n")).where("n > 1 and best is not null")
    # Revisits need no payload. Only pages that repeat another are joined to the payloads; the stored table tells Spark how many they are.
    revisits = digests.join(shared, "digest").where("row != best.row").select("id", "url", "digest", F.col("best.id").alias("first"), F.col("best.url").alias("first_url"))
    folder = f"{path}-revisits"
    revisits.write.parquet(folder)
    again = spark.read.schema(revisits.schema).parquet(folder)
    gone = again.select(F.col("id").alias("_id"), F.col("digest").alias("_digest")).distinct()
    responses = rows.join(gone, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left_anti")
    twice = again.where("id = first").select("id", "digest", F.col("first_url").alias("url")).distinct()
    if twice.take(1):
        one = rows.drop("url").join(twice, ["id", "digest"]).groupBy("id", "url", "digest").agg(F.first("payload").alias("payload"))
        responses = responses.unionByName(one)
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")
    common = [("WARC-Record-ID", urn("id")), ("WARC-Target-URI", target), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))]
    response = _record("response", *common, content=F.col("payload"))
    revisit = _record("revisit", *common, ("WARC-Refers-To", urn("first")), ("WARC-Profile", F.lit(PROFILE)))
    # The writer ends each row with the line end that closes its record.
    responses.select(response.alias("value")).unionByName(again.select(revisit.alias("value"))).write.option("lineSep", "\r\n").text(path)


def reachable(links: DataFrame) -> DataFrame:
    """Of candidates ``file, offset, next``, those on the chain that starts at offset 0 of their file.

    Candidates in an unbroken run, where each ends before the next one, are one
    segment. Pointer jumping then doubles the number of segments passed in each
    round. Files without false candidates are one segment and need no round.
    """
    in_file = Window.partitionBy("file").orderBy("offset")
    linked = links.withColumn("before", F.lag("next").over(in_file)).withColumn("after", F.lead("offset").over(in_file))
    # A successor that isn't the next candidate has to start a segment of its own.
    far = linked.where("next > after").select("file", F.col("next").alias("offset")).distinct().withColumn("far", F.lit(True))
    heads = linked.join(far, ["file", "offset"], "left").withColumn("new", F.expr("before is null or before != offset or far is not null"))
    segments = heads.withColumn("segment", F.max(F.when(F.col("new"), F.col("offset"))).over(in_file)).select("file", "offset", "next", "segment").checkpoint()
    jumps = segments.groupBy("file", "segment").agg(F.max_by("next", "offset").alias("to"))
    jumps = jumps.join(jumps.select("file", F.col("segment").alias("to")), ["file", "to"], "left_semi").checkpoint()
    reached = segments.where("segment = 0").select("file", "segment").distinct()
    while jumps.take(1):
        ahead = reached.join(jumps, ["file", "segment"]).select("file", F.col("to").alias("segment"))
        reached = reached.unionByName(ahead).distinct().checkpoint()
        further = jumps.select("file", F.col("segment").alias("to"), F.col("to").alias("goal"))
        jumps = jumps.join(further, ["file", "to"]).select("file", "segment", F.col("goal").alias("to")).checkpoint()
    return segments.join(reached, ["file", "segment"], "left_semi").select("file", "offset", "next")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What follows each version line, by file and order in it."""
    raw = spark.read.option("lineSep", VERSION).text(path)
    return raw.select(F.col("_metadata.file_path").alias("file"), F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")).alias("place"), F.col("value"))


def _header(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1), F.lit(""))


def _parsed(records: DataFrame) -> DataFrame:
    """Headers and payload facts of ``value``, a record without its version line."""
    head = records.withColumn("head", F.substring_index("value", "\r\n\r\n", 1))
    sized = head.withColumn("body", F.octet_length("head") + 4).withColumn("length", F.expr("try_cast(regexp_extract(head, '(?i)(?:^|\\r\\n)Content-Length: *([0-9]+)', 1) as bigint)"))
    payload = F.substring(F.col("value").cast("binary"), F.col("body") + 1, F.col("length").cast("int"))
    named = F.coalesce(F.regexp_extract(_header("WARC-Payload-Digest"), "^sha1:(.*)", 1), F.lit(""))
    return sized.select(
        *[c for c in records.columns if c != "value"],
        (F.octet_length("value") + F.lit(len(VERSION))).cast("bigint").alias("size"),
        (F.col("body") + F.col("length") + len(VERSION) + 4).alias("span"),
        F.regexp_extract(_header("WARC-Record-ID"), r"<urn:page:(-?\d+)>", 1).try_cast("bigint").alias("page_id"),
        F.regexp_extract(_header("WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1).try_cast("bigint").alias("refers_to"),
        _header("WARC-Target-URI").alias("url"),
        _header("WARC-Type").alias("record_type"),
        F.col("length").alias("payload_bytes"),
        F.when(F.octet_length("value") == F.col("body") + F.col("length") + 4, F.when(_header("WARC-Type") == "revisit", named).otherwise(payload_digest(payload))).alias("payload_digest"),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files in the folder ``path``: page_id, url, record_type, refers_to, payload_bytes, payload_digest.

    Digests are taken from the stored payloads. A revisit has that of the response
    with the id and digest that it refers to, or null if there is none. Only headers and digests are shuffled, but for
    payloads that hold a version line: their pieces are put together first.
    """
    shared_root(spark)
    in_file = Window.partitionBy("file").orderBy("place")
    read = _parsed(_pieces(spark, path))
    ends = F.sum("size").over(in_file)
    placed = read.withColumn("offset", ends - F.col("size") - len(VERSION)).where("offset >= 0").withColumn("next", F.col("offset") + F.col("span")).checkpoint()
    chain = reachable(placed.select("file", "offset", "next")).select("file", "offset", F.lit(True).alias("on_chain"))
    owned = placed.join(chain, ["file", "offset"], "left").withColumn("record", F.max(F.when(F.col("on_chain"), F.col("offset"))).over(Window.partitionBy("file").orderBy("offset"))).checkpoint()
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    records = owned.where("on_chain").select(*columns, "file", "record")
    split = records.where("payload_digest is null").select("file", "record")
    if split.take(1):
        folder = f"{path}-split"
        owned.join(split, ["file", "record"], "left_semi").select("file", "record", "place").write.parquet(folder)
        parts = _pieces(spark, path).join(spark.read.parquet(folder), ["file", "place"])
        ordered = F.array_sort(F.collect_list(F.struct("place", "value")))
        joined = parts.groupBy("file", "record").agg(F.array_join(F.transform(ordered, lambda p: p["value"]), VERSION).alias("value"))
        records = records.where("payload_digest is not null").unionByName(_parsed(joined).select(*columns, "file", "record"))
    records = records.select(*columns).checkpoint()
    # Pages that stand more than once may share an id, or an id and a payload.
    responses = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("named"), F.col("payload_bytes").alias("b"), F.col("payload_digest").alias("d")).distinct()
    revisits = records.where("record_type = 'revisit'").withColumnRenamed("payload_digest", "named").join(responses, ["refers_to", "named"], "left")
    return records.where("record_type != 'revisit'").unionByName(revisits.select("page_id", "url", "record_type", "refers_to", F.col("b").alias("payload_bytes"), F.col("d").alias("payload_digest")))
