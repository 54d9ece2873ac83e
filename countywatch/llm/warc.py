"""Write web pages to WARC archives and read them back.

Archives are plain text files of Spark's own writer: a record ends with two
line ends, of which the last byte is the writer's line separator. So any file
system that Spark reaches will do, and a repeated task leaves no half file.

Reading splits the files at the magic ``WARC/1.1`` wherever it occurs, in
parallel and also in the middle of a file. A payload may hold that magic too.
Which candidates are records is settled by the boundary chain: the length in
a record's header says where the next one starts, and only what the chain
reaches from the start of the file is a record. Pointer jumping follows all
chains at once, in as many steps as the logarithm of the longest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countywatch.operators.joins import broadcast_if_small, materialize

MAGIC = "WARC/1.1\r\n"
REVISIT_BYTES = 1000  # shorter payloads are always stored in full


def _payloads(pages: DataFrame) -> DataFrame:
    html = F.coalesce("html", F.lit("")).cast("binary")
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        html.alias("payload"), F.sha1(html).alias("digest"), F.octet_length(html).alias("n"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``page_id``, ``url``, ``html``; a null html is an empty payload.

    Of the rows with equal payloads of at least 1000 bytes, that with the
    largest page_id is stored as a response and the others as revisits of it,
    without the payload. Repeated rows with that page_id are all responses.
    Rows without a page_id share their payload with nobody.
    """
    rows = _payloads(pages)
    groups = (rows.where((F.col("n") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.max("page_id").alias("kept"), F.min("page_id").alias("_least"))
              .where(F.col("kept") != F.col("_least")).select("digest", "kept"))
    groups = broadcast_if_small(materialize(groups), 500_000)
    rows = rows.join(groups, "digest", "left")
    revisit = (F.col("n") >= REVISIT_BYTES) & (F.col("page_id") < F.col("kept"))
    revisit = F.coalesce(revisit, F.lit(False))
    clean_url = F.regexp_replace("url", r"[\r\n]", " ")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("n").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(revisit, http.cast("binary")).otherwise(F.concat(http.cast("binary"), F.col("payload")))
    head = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), clean_url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("kept").cast("string"), F.lit(">")))
        .otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(head.cast("binary"), body, F.lit("\r\n\r").cast("binary"))
    rows.select(record.cast("string").alias("value")).write.option("lineSep", "\n").text(path)


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every place where the magic occurs: file, start, next, and the header's fields.

    ``next`` is where the record would end by its own header, null if the
    bytes after the magic are no header.
    """
    pieces = (spark.read.option("lineSep", MAGIC).text(path)
              .select("value", F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("nth"))
              .withColumn("bytes", F.octet_length("value") + len(MAGIC))
              .withColumn("header_bytes", F.octet_length(F.substring_index("value", "\r\n\r\n", 1)))
              .withColumn("header", F.concat(F.lit("\r\n"), F.substring_index("value", "\r\n\r\n", 1)))
              .withColumn("http", F.get(F.split("value", "\r\n\r\n", 3), 1))
              .withColumn("http", F.when(F.startswith("http", F.lit("HTTP/1")), F.col("http")))
              .withColumn("payload_bytes", F.regexp_extract("http", r"\r\nContent-Length: (\d{1,18})(?:\r|$)", 1).try_cast("long")))
    payload = F.expr("substring(cast(value as binary), header_bytes + octet_length(http) + 9, cast(least(payload_bytes, 2147483647) as int))")
    found = materialize(pieces.select(
        "file", "block", "nth", "bytes", "header_bytes", _field("WARC-Type").alias("record_type"),
        F.regexp_extract("header", r"\r\nWARC-Record-ID: <urn:page:(-?\d*)>", 1).alias("id"),
        F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1).alias("refers"),
        F.regexp_extract("header", r"\r\nWARC-Payload-Digest: sha1:(\w+)", 1).alias("payload_digest"),
        _field("Content-Length").try_cast("long").alias("length"), "payload_bytes",
        F.when(F.octet_length(payload) == F.col("payload_bytes"), F.sha1(payload)).alias("read_digest")))
    # The pieces of a block follow each other, and so do the blocks of a file.
    inside = Window.partitionBy("file", "block").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.groupBy("file", "block").agg(F.sum("bytes").alias("_all"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_base"))
    # The first piece of a file lies before its first magic and is empty.
    start = F.col("_base") + F.coalesce(F.sum("bytes").over(inside), F.lit(0)) - len(MAGIC)
    return (found.join(blocks, ["file", "block"]).withColumn("start", start).where(F.col("start") >= 0)
            .withColumn("next", F.col("start") + len(MAGIC) + F.col("header_bytes") + 4 + F.col("length") + 4)
            .drop("block", "nth", "bytes", "header_bytes", "length", "_base"))


def reachable(links: DataFrame) -> DataFrame:
    """(file, start) of the candidates that the chain from offset 0 of their file reaches.

    After k steps ``far`` points 2^k records ahead, and the records known to
    be reached are the first 2^k; each step doubles both.
    """
    jumps = materialize(links.select("file", "start", F.col("next").alias("far"), (F.col("start") == 0).alias("hit")))
    while True:
        ahead = jumps.select("file", F.col("start").alias("far"), F.col("far").alias("_far"))
        reached = jumps.where("hit and far is not null").select("file", F.col("far").alias("start")).distinct()
        stepped = materialize(
            jumps.join(ahead, ["file", "far"], "left").join(reached.withColumn("_hit", F.lit(True)), ["file", "start"], "left")
            .select("file", "start", F.col("_far").alias("far"), (F.col("hit") | F.col("_hit").isNotNull()).alias("hit")))
        jumps = stepped
        if jumps.where("hit and far is not null").isEmpty():
            return jumps.where("hit").select("file", "start")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to, intact.

    Size and digest are those of the full payload, for revisits too. ``intact``
    tells whether the stored payload still has its digest. It is null for
    revisits, which store none, and for payloads that hold the magic themselves.
    """
    found = materialize(candidates(spark, path))
    records = found.join(reachable(found), ["file", "start"], "left_semi")
    return records.select(
        F.nullif("id", F.lit("")).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.nullif("refers", F.lit("")).cast("long").alias("refers_to"),
        F.when(F.col("record_type") == "response", F.col("read_digest") == F.col("payload_digest")).alias("intact"))
