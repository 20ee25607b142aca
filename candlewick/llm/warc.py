"""Web archives: writing pages as WARC, normalising whole-file gzip, reading by offset.

Spark writes the records as one gzip stream per file. The normaliser inflates such
a stream once, rewrites each record as a gzip member of its own and indexes the
members' offsets, after which any record can be read by itself.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.stored import stored
from candlewick.llm.workers import prepare_workers
from candlewick.session import scratch_path

_INDEX = "archive string, offset long, length long, record_id string, record_type string"
_PAYLOAD = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
            "payload_bytes long, payload binary")


def base32_sha1(value: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write it: four digits for every five
    hexadecimal ones."""
    # Bound to a variable, the digest is computed once and not for each part.
    whole = F.transform(F.array(F.sha1(value)), lambda digest: F.array_join(
        F.transform(F.sequence(F.lit(0), F.lit(7)), lambda k: F.lpad(
            F.conv(F.substring(digest, k * 5 + 1, F.lit(5)), 16, 32), 4, "0")), ""))
    return F.translate(whole[0], "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", per_file: int = 20_000) -> None:
    """Write a record per page, each file as one gzip stream.

    Of pages with equal payloads the one with the smallest id is a response; the
    others revisit it and repeat only its HTTP header. Null html is an empty payload. Pages
    without an id are responses named by their digest, and repeated rows are repeated records.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(url_col, F.lit("")), r"\s", "%20").alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html")).withColumn("digest", base32_sha1(F.col("html")))
    # Stored, so that Spark knows its size and need not shuffle the pages if few are copies.
    first = stored(rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
                   "copied-pages")
    rows = rows.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("id") != F.col("first"), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit("\r\n\r\n"))
    rows = rows.withColumn("block", F.concat(http, F.when(F.col("again"), "").otherwise(F.col("html"))))
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:"),
        F.coalesce(F.concat(F.lit("page:"), F.col("id")), F.concat(F.lit("unnamed:"), F.col("digest"))), F.lit(">\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(F.col("again"), F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        F.lit("\r\n\r\n"))
    (rows.select(F.concat(header, "block").alias("value")).write.option("compression", "gzip")
     .option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", per_file).text(path))


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def split_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and whole bytes of each record in a stream of bytes."""
    held, need, size, fields = bytearray(), -1, 0, {}
    for chunk in chunks:
        held += chunk
        while True:
            if need < 0:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                fields = _fields(bytes(held[:end]))
                size = end + 4 + int(fields["content-length"])
                need = size + 4
            if len(held) < need:
                break
            yield fields, bytes(held[:size]) + b"\r\n\r\n"
            del held[:need]
            need = -1
    if held.strip():
        raise ValueError("the archive ends inside a record")


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def _rewrite(out: str):
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = ((path, line) for batch in batches for path, line in zip(batch["path"], batch["line"]))
        ahead = next(lines, None)
        while ahead:
            source = ahead[0]

            def own() -> Iterator[bytes]:
                nonlocal ahead
                while ahead and ahead[0] == source:
                    yield bytes(ahead[1]) + b"\n"
                    ahead = next(lines, None)

            target = f"{out}/{hashlib.sha1(source.encode()).hexdigest()}.warc.gz"
            part, rows, offset = f"{target}.{uuid.uuid4().hex}", [], 0
            system, name = _open(part)
            with system.open_output_stream(name, compression=None) as file:
                for fields, record in split_records(own()):
                    member = gzip.compress(record, 6, mtime=0)
                    file.write(member)
                    rows.append((target, offset, len(member), fields["warc-record-id"], fields["warc-type"]))
                    offset += len(member)
            # A retried task writes the same bytes; the name appears when they are complete.
            system.move(name, _open(target)[1])
            yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id", "record_type"])

    return rewrite


def normalise_archives(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Rewrite every file under ``path`` with one gzip member per record into
    ``out/archives`` and return the offset index, which is kept in ``out/index``.

    A stream is inflated once by Spark's reader and passes in pieces, so a file may
    be larger than memory; only a single record is held whole. Files that aren't
    compressed are an error, because Spark would split them between tasks.
    """
    prepare_workers(spark)
    if plain := [f for f in spark.read.text(path).inputFiles() if not f.endswith(".gz")]:
        raise ValueError(f"not compressed with gzip: {plain[0]}")
    system, name = _open(f"{out}/archives")
    system.create_dir(name, recursive=True)
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("line"))
    lines.mapInPandas(_rewrite(f"{out}/archives"), _INDEX).write.parquet(f"{out}/index")
    return spark.read.schema(_INDEX).parquet(f"{out}/index")


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for archive, own in batch.sort_values(["archive", "offset"]).groupby("archive", sort=False):
            system, name = _open(archive)
            with system.open_input_file(name) as file:
                for offset, length in zip(own["offset"], own["length"]):
                    file.seek(offset)
                    head, _, block = gzip.decompress(file.read(length)).partition(b"\r\n\r\n")
                    fields = _fields(head)
                    http, _, payload = block[:-4].partition(b"\r\n\r\n")
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    full = fields["warc-type"] == "response"
                    if full and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{fields['warc-record-id']} is damaged")
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"],
                                 fields.get("warc-refers-to"), digest, int(_fields(http)["content-length"]),
                                 payload if full else None))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _PAYLOAD.split(", ")])


def read_records(index: DataFrame) -> DataFrame:
    """Read indexed records by offset and check their payloads' digests. The payload
    of a revisit is null; its digest and size are those of the record it refers to."""
    prepare_workers(index.sparkSession)
    near = F.floor(F.col("offset") / (8 << 20))
    return index.repartition("archive", near).select("archive", "offset", "length").mapInPandas(_read, _PAYLOAD)


def archived_pages(pages: DataFrame, out: str | None = None, id_col: str = "page_id") -> DataFrame:
    """Archive pages under ``out`` (a new folder in the shared one by default) and read
    the records back, with the page's id added as ``id_col`` (null if it has none)."""
    spark = pages.sparkSession
    out = out or scratch_path(spark, "archives")
    write_archives(pages, f"{out}/streams", id_col)
    records = read_records(normalise_archives(spark, f"{out}/streams", out))
    kind = dict(pages.dtypes)[id_col]
    return records.withColumns({c: F.regexp_extract(s, "^<urn:page:(.*)>$", 1).try_cast(kind)
                                for c, s in ((id_col, "record_id"), ("refers_to", "refers_to"))})
