"""Write pages as WARC archives and read them back, in chunks of bounded size.

A payload is a sequence of (record, chunk number, bytes) rows.  A payload that
fits one chunk is one WARC record; a larger one is written as a first segment
and continuation records, as WARC's record segmentation has it.  Reading, the
segments of a record stream through one running SHA-1 in order, so neither
side ever joins a large payload into one value.

Records end in an empty line and begin with ``WARC/1.1``; that boundary splits
the archives into rows.  A payload that holds the same bytes is cut inside
them, into two segments, and every block is checked against its stated length.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.llm.stored import stored
from aerolag.session import scratch_path

VERSION = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
CHUNK_BYTES = 32 * 1024
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + GAP
RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def sha1_base32(data: Column) -> Column:
    """Upper-case base-32 SHA-1 of a binary column: five hexadecimal digits make four characters."""
    digits = F.sha1(data)
    quads = [F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunks(text: Column, size: int) -> Column:
    """The UTF-8 bytes of a text in chunks of at most ``size`` bytes, none holding a record boundary."""
    def cut(part: Column) -> Column:
        data = part.cast("binary")
        last = F.floor(F.greatest(F.octet_length(part) - 1, F.lit(0)) / size).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.substr(data, k * size + 1, F.lit(size)))

    parts = F.when(text.contains(GAP + VERSION), F.split(text, r"(?<=\r\n\r\nWARC)(?=/1\.1\r\n)")).otherwise(F.array(text))
    return F.when((F.octet_length(text) <= size) & ~text.contains(GAP + VERSION), F.array(text.cast("binary"))
                  ).otherwise(F.flatten(F.transform(parts, cut)))


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z",
                   chunk_bytes: int = CHUNK_BYTES, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to gzipped archives under ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest page_id is written in full as a response; the others are
    revisits that refer to it.  A null html is an empty payload.
    """
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    size = F.octet_length("html")
    rows = rows.select("*", sha1_base32(F.col("html").cast("binary")).alias("digest"))
    copies = stored(rows.where(size >= min_revisit_bytes).groupBy("digest")
                    .agg(F.max("page_id").alias("full"), F.count("*").alias("n"))
                    .where("n > 1").select(F.col("digest").alias("same"), "full"), "equal-payloads")
    revisit = F.coalesce(F.col("page_id") != F.col("full"), F.lit(False))
    records = (rows.join(copies, F.col("digest") == F.col("same"), "left")
               .select("page_id", "url", "digest", "full", revisit.alias("revisit"), size.alias("bytes"),
                       F.monotonically_increasing_id().alias("row"),
                       F.when(revisit, F.array(F.lit(b""))).otherwise(chunks(F.col("html"), chunk_bytes)).alias("data")))
    pieces = records.select("*", F.size("data").alias("n"), F.posexplode("data").alias("k", "chunk")).drop("data")

    def field(name: str, value: Column, present: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        return F.coalesce(line if present is None else F.when(present, line), F.lit(""))

    def page(value: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), value.cast("string"), F.lit(">"))

    first, segmented = F.col("k") == 0, F.col("n") > 1
    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    own_id = F.when(first, page(F.col("page_id"))).otherwise(F.concat(
        F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(":"), (F.col("k") + 1).cast("string"), F.lit(">")))
    http = F.when(first, HTTP).otherwise("")
    header = F.concat(
        F.lit(VERSION), field("WARC-Type", kind), field("WARC-Record-ID", own_id), field("WARC-Date", F.lit(captured)),
        field("WARC-Target-URI", F.col("url")), field("WARC-Refers-To", page(F.col("full")), F.col("revisit")),
        field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), F.col("revisit") & first),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        field("WARC-Segment-Number", F.col("k") + 1, segmented),
        field("WARC-Segment-Origin-ID", page(F.col("page_id")), segmented & ~first),
        field("WARC-Segment-Total-Length", F.col("bytes") + len(HTTP), F.col("k") == F.col("n") - 1),
        field("X-Page-ID", F.col("page_id")), field("X-Row", F.col("row")), field("X-Payload-Length", F.col("bytes"), first),
        field("Content-Type", F.lit("application/http; msgtype=response"), first),
        F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length("chunk")).cast("string"), F.lit(GAP))
    (pieces.select(F.concat(header, http, F.col("chunk").cast("string")).alias("value"))
     .write.option("lineSep", GAP).option("compression", "gzip").text(path))


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives' records as rows of headers (``head``), segment number and payload bytes (``chunk``)."""
    value = F.regexp_replace(F.substring_index("value", GAP, 1), "^" + VERSION, "")
    rows = spark.read.option("lineSep", GAP + VERSION).text(path).select(
        F.str_to_map(value, F.lit("\r\n"), F.lit(": ")).alias("head"), F.octet_length(
            F.substring_index("value", GAP, 1)).alias("at"), F.col("value").cast("binary").alias("value"))
    stated = F.col("head")["Content-Length"].cast("int")
    http = F.when(F.col("head")["WARC-Type"] == "continuation", 0).otherwise(len(HTTP))
    block = F.substr("value", F.col("at") + len(GAP) + 1 + http, stated - http)
    checked = F.when(F.octet_length("value") >= F.col("at") + len(GAP) + stated, block).otherwise(
        F.raise_error(F.concat(F.lit("record shorter than its stated length: "), F.col("head")["WARC-Record-ID"])))
    return rows.select("head", F.coalesce(F.col("head")["WARC-Segment-Number"].cast("int"), F.lit(0)).alias("segment"),
                       checked.alias("chunk"))


def digest_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per segmented record, from its chunks in order; only one chunk and the running digest are held."""
    row, page_id, size, running = None, None, 0, None
    for batch in batches:
        done = []
        for key, page, chunk in zip(batch["row"], batch["page_id"], batch["chunk"]):
            if key != row:
                if running:
                    done.append((page_id, size, base64.b32encode(running.digest()).decode(), "response", None))
                row, page_id, size, running = key, page, 0, hashlib.sha1()
            running.update(chunk)
            size += len(chunk)
        yield pd.DataFrame(done, columns=[f.split()[0] for f in RECORD.split(", ")]).astype({"refers_to": "Int64"})
    if running:
        yield pd.DataFrame([(page_id, size, base64.b32encode(running.digest()).decode(), "response", None)],
                           columns=[f.split()[0] for f in RECORD.split(", ")]).astype({"refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: payload size and digest as read, record type, and what a revisit refers to."""
    rows = read_chunks(spark, path)
    head = F.col("head")
    page_id = head["X-Page-ID"].cast("bigint")
    revisit = head["WARC-Type"] == "revisit"
    whole = rows.where("segment = 0").select(
        page_id.alias("page_id"),
        F.when(revisit, head["X-Payload-Length"].cast("bigint")).otherwise(F.octet_length("chunk")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(head["WARC-Payload-Digest"], ":", -1)).otherwise(
            sha1_base32(F.col("chunk"))).alias("payload_digest"),
        head["WARC-Type"].alias("record_type"),
        F.regexp_extract(head["WARC-Refers-To"], r"page:(-?[0-9]+)>", 1).cast("bigint").alias("refers_to"))
    segments = (rows.where("segment > 0").select(head["X-Row"].cast("bigint").alias("row"), "segment",
                                                 page_id.alias("page_id"), "chunk")
                .repartition("row").sortWithinPartitions("row", "segment").mapInPandas(digest_segments, RECORD))
    return whole.unionByName(segments)


def archive_round_trip(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Archive ``pages`` in the session's shared folder and list the records as read back.

    Repeated rows are archived each on their own; an empty table gives an empty result.
    """
    path = scratch_path(pages.sparkSession, "warc")
    write_archives(pages, path, chunk_bytes=chunk_bytes)
    return read_archives(pages.sparkSession, path)
