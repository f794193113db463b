"""WARC archives in which repeated payloads are stored once."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import placed, table, written
from larder.session import work_dir

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# About how much a file holds before it is compressed, and its most records.
FILE_BYTES = 256 << 20
RECORDS_PER_FILE = 5000
# Payloads that are read back are passed on in batches of about this size.
BATCH_BYTES = 16 << 20


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in the base32 form that WARC digests have."""
    digest = F.sha1(payload)
    # 40 bits are ten hexadecimal or eight base32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, digest: Column) -> Column:
    """A URN that names one page's record, the same in every run."""
    h = F.md5(F.concat_ws(" ", page_id.cast("string"), digest))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _uri(url: Column) -> Column:
    return F.regexp_replace(url, r"[\p{Cntrl}\s]", "%20")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit("")) for name, value in fields])


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write pages (page_id, url, html) as gzipped WARC files, one record each.

    Of the pages with equal payloads, the one with the smallest page_id is a
    response record; the others are revisit records, which refer to it and
    have no payload.  All headers are written anew; ``date`` is the date of
    the capture.  A null html is an empty payload, and a null url leaves the
    target out.  Of repeated rows of the smallest page_id one is the response.

    Headers alone are grouped by digest, and only groups of several pages are
    stored; Spark can then split the pages of a very common payload."""
    full = placed(pages.select("page_id", "url", "html")).select("row", "page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"digest": base32_sha1(F.col("html")), "size": F.octet_length("html")}
    )
    headers = written(full.drop("html"), "payload-headers")
    groups = headers.groupBy("digest", "size").agg(
        F.min(F.struct(F.col("page_id").isNull(), "page_id", "row", "url")).alias("first"), F.count("*").alias("pages")
    )
    groups = written(groups.where("pages > 1").drop("pages"), "repeated-payloads")
    average = headers.agg(F.avg("size")).first()[0] or 0
    records_per_file = int(max(1, min(RECORDS_PER_FILE, FILE_BYTES // (average + 1))))
    found = full.join(groups, ["digest", "size"], "left")
    revisit = F.coalesce(F.col("row") != F.col("first.row"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size"))),
        F.lit("\r\n"),
    )
    block = F.concat("http", F.when(revisit, "").otherwise(F.col("html")))
    head = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", _uri(F.col("url"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("first.page_id"), F.col("digest")))),
        ("WARC-Refers-To-Target-URI", F.when(revisit, _uri(F.col("first.url")))),
        ("X-Page-ID", F.col("page_id")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block")),
    )
    records = found.withColumn("http", http).withColumn("block", block)
    # Every record ends with two line ends, which is also the separator here.
    records.select(F.concat(F.lit(f"{VERSION}\r\n"), head, F.lit("\r\n"), "block").alias("value")).write.option(
        "lineSep", "\r\n\r\n"
    ).option("maxRecordsPerFile", records_per_file).text(path, compression="gzip")


def records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, payload) of every record of an archive, by its stated lengths;
    one record is held at a time."""
    while version := archive.readline():
        if version != f"{VERSION}\r\n".encode():
            raise ValueError(f"no record starts with {version[:40]!r}")
        headers = {}
        while (line := archive.readline()) not in (b"\r\n", b""):
            name, value = line.decode().removesuffix("\r\n").split(": ", 1)
            headers[name] = value
        block = archive.read(int(headers["Content-Length"]))
        if archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"{headers['WARC-Record-ID']} doesn't end where it should")
        yield headers, block[block.index(b"\r\n\r\n") + 4 :]


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read archives back: one row per record, with the payload of responses
    measured and hashed anew.  A payload that doesn't match its header raises.

    Archives are unpacked as streams.  Without ``payloads``, html is null."""
    text = ["record_id", "page_id", "url", "record_type", "payload_digest", "refers_to"]
    schema = pa.schema([(n, pa.string()) for n in text] + [("payload_bytes", pa.int64()), ("html", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for content in batch.column("content"):
                for head, payload in records(gzip.open(pa.BufferReader(content.as_buffer()))):
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = head["WARC-Type"] == "revisit"
                    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
                    html = payload.decode() if payloads and not revisit else None
                    size = None if revisit else len(payload)
                    rows.append(
                        (head["WARC-Record-ID"], head.get("X-Page-ID"), head.get("WARC-Target-URI"), head["WARC-Type"], digest)
                        + (head.get("WARC-Refers-To"), size, html)
                    )
                    held += 1000 + len(html or "")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{n} string" for n in text) + ", payload_bytes long, html string")


def resolve_revisits(archived: DataFrame) -> DataFrame:
    """Give every revisit record what its original response holds: its page_id
    as refers_to, and the size of the payload.  Only revisits are joined."""
    responses = archived.where("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min("page_id").alias("original"), F.min("payload_bytes").alias("bytes")
    )
    revisits = archived.where("record_type = 'revisit'").drop("payload_bytes").join(originals, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).unionByName(
        revisits.drop("refers_to").withColumnsRenamed({"original": "refers_to", "bytes": "payload_bytes"}).select(columns)
    )


def archive_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and resolve the revisits."""
    pages = table(spark, data_dir, "pages")
    path = work_dir(spark, "archives")
    write_archives(pages, path)
    found = resolve_revisits(written(read_archives(spark, path, payloads=False).drop("html", "url"), "archive-headers"))
    kind = pages.schema["page_id"].dataType
    return found.withColumns({n: F.col(n).cast(kind) for n in ("page_id", "refers_to")})
