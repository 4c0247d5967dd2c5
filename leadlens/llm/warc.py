"""Write web pages as WARC archives and read archives back as chunked records.

An archive is a folder of gzip files.  A payload larger than one chunk is cut
into a first record and continuation records, so neither the writer's rows
nor the reader ever hold more than one chunk beside the source row.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, chunk_no int, "
                "data binary, payload_bytes long, payload_digest string, last boolean")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a text or binary column in upper-case base 32."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column | str) -> Column:
    """One header line, or nothing where the value is null."""
    value = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  body_col: str = "html", min_revisit_bytes: int = 0, chunk_chars: int = 1 << 20,
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page below ``path``.

    Of the pages with equal bodies of at least ``min_revisit_bytes`` bytes, the
    one with the smallest identifier becomes a response and the others become
    revisits that refer to it and hold no body.  A null body is empty.  Rows
    that repeat both identifier and body are written alike; a row without
    identifier can only be a revisit.  ``date`` is the capture time written to
    the headers.  Other columns are not read.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("name"), F.col(id_col).alias("id"),
                        F.regexp_replace(F.col(url_col).cast("string"), r"[\x00-\x20]+", "%20").alias("url"),
                        F.coalesce(F.col(body_col), F.lit("")).alias("body"))
    rows = rows.withColumn("digest", base32_sha1(F.col("body"))).withColumn("n_bytes", F.octet_length("body"))
    copies = rows.where(F.col("n_bytes") >= min_revisit_bytes).select("id", "digest")
    first = (copies.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
             .where(F.col("n") > 1).drop("n"))
    revisits = (copies.join(first, "digest").where(~F.col("id").eqNullSafe(F.col("first")))
                .select(F.col("id").alias("copy_id"), F.col("digest").alias("copy_digest"), "first").distinct())
    records = rows.join(revisits, F.col("id").eqNullSafe(F.col("copy_id"))
                        & (F.col("digest") == F.col("copy_digest")), "left")
    is_revisit = F.col("first").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}"), _header("Content-Type", "text/html; charset=utf-8"),
                    _header("Content-Length", F.col("n_bytes").cast("string")), F.lit(CRLF))
    # One pass cuts a body; the possessive quantifier keeps the match from growing the stack.
    pieces = (F.when(is_revisit, F.array(F.lit(""))).when(F.length("body") <= chunk_chars, F.array("body"))
              .otherwise(F.regexp_extract_all("body", F.lit(f"(?s).{{1,{chunk_chars}}}+"), F.lit(0))))
    chunks = records.withColumn("segmented", ~is_revisit & (F.length("body") > chunk_chars)).select(
        "name", "url", "digest", "n_bytes", "first", "segmented", F.posexplode(pieces).alias("k", "part"))
    block = F.when(F.col("k") == 0, F.concat(http, F.col("part"))).otherwise(F.col("part"))
    origin = F.concat(F.lit("<urn:page:"), F.coalesce("name", F.lit("")), F.lit(">"))
    continued = F.col("k") > 0
    chunks = chunks.withColumn("block", block)
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(continued, "continuation").when(is_revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.when(continued, F.concat(F.lit("<urn:page:"), F.coalesce("name", F.lit("")),
                                                             F.lit(":"), F.col("k").cast("string"), F.lit(">")))
                .otherwise(origin)),
        _header("WARC-Date", date),
        _header("WARC-Target-URI", F.coalesce("url", F.lit("urn:unknown"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        _header("WARC-Profile", F.when(is_revisit, REVISIT_PROFILE)),
        _header("WARC-Segment-Number", F.when(F.col("segmented"), (F.col("k") + 1).cast("string"))),
        _header("WARC-Segment-Origin-ID", F.when(continued, origin)),
        _header("Content-Type", F.when(~continued, "application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit(CRLF), F.col("block"), F.lit(CRLF))  # the writer adds the second line end
    chunks.select(record.alias("value")).write.option("lineSep", CRLF).option("compression", "gzip").text(path)


def _records(lines: Iterator[bytes]) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Headers and block pieces of each record in a stream of lines without their line feeds."""
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        for line in lines:
            name, _, value = line.rstrip(b"\r").partition(b":")
            if not name:
                break
            headers[name.decode().lower()] = value.strip().decode("utf-8", "replace")

        def block(left: int = int(headers.get("content-length", 0))) -> Iterator[bytes]:
            while left > 0:
                piece = (next(lines) + b"\n")[:left]
                left -= len(piece)
                yield piece

        pieces = block()
        yield headers, pieces
        for _ in pieces:  # whatever the caller left unread
            pass


def _strip_http(pieces: Iterator[bytes]) -> int:
    """Read the HTTP header lines off a block; the payload length they state."""
    length = 0
    for line in pieces:
        name, _, value = line.partition(b":")
        if name.lower() == b"content-length":
            length = int(value)
        if line in (b"\r\n", b"\n"):
            break
    return length


def _payload_chunks(lines: Iterator[bytes], chunk_bytes: int) -> Iterator[tuple]:
    """Rows of ``CHUNK_SCHEMA``; ``last`` is set on the final row of a record."""
    bare = lambda uri: uri.strip("<>").removeprefix("urn:page:") if uri else None
    waiting = None  # the latest row: the next record shows whether its payload goes on
    for headers, pieces in _records(lines):
        kind = headers.get("warc-type")
        if kind == "continuation" and waiting:
            about, number = waiting[:4], waiting[4] + 1
        else:
            if waiting:
                yield *waiting, True
                waiting = None
            if kind not in ("response", "revisit"):
                continue
            about = (bare(headers.get("warc-record-id")), kind, headers.get("warc-target-uri"),
                     bare(headers.get("warc-refers-to")))
            number, size, sha1 = 0, 0, hashlib.sha1()
            stated = _strip_http(pieces)
            if kind == "revisit":
                waiting = (*about, 0, b"", stated, headers["warc-payload-digest"].removeprefix("sha1:"))
                continue
        buffer = bytearray()
        for piece in pieces:
            buffer += piece
            if len(buffer) >= chunk_bytes:
                if waiting:
                    yield *waiting, False
                sha1.update(buffer)
                size += len(buffer)
                waiting = (*about, number, bytes(buffer), size, base64.b32encode(sha1.digest()).decode())
                number, buffer = number + 1, bytearray()
        if buffer or waiting is None:
            if waiting:
                yield *waiting, False
            sha1.update(buffer)
            size += len(buffer)
            waiting = (*about, number, bytes(buffer), size, base64.b32encode(sha1.digest()).decode())
    if waiting:
        yield *waiting, True


def read_archive(spark: SparkSession, path: str, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """The responses and revisits of an archive folder, one row per payload chunk.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and
    including the row's chunk, so the row marked ``last`` has those of the
    whole payload.  A revisit is one row with the length and digest that its
    headers state.  An empty payload is one row without bytes.  ``with_data``
    set to false leaves ``data`` null.  Files must be compressed, which keeps
    each of them in one task and in order.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.string()), ("chunk_no", pa.int32()), ("data", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        lines = (line.as_py() for batch in batches for line in batch.column(0))
        for row in _payload_chunks(lines, chunk_bytes):
            rows.append(row if with_data else (*row[:5], None, *row[6:]))
            held += len(row[5]) if with_data else 0
            if len(rows) >= 5000 or held >= 16 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(parse, CHUNK_SCHEMA)
