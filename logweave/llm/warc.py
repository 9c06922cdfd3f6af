"""Web archives as tables of chunks.

Archives are written and read by Spark's own text files, so they can lie in any
store that Spark reaches, and no task ever holds a whole archive.  A payload
larger than a chunk becomes a record followed by continuation records, as the
WARC format provides, and is read back as one row per chunk with a digest that
is carried from chunk to chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import broadcast_up_to, stored

CHUNK_BYTES = 1 << 20
MIN_REVISIT_BYTES = 1000
MAX_BROADCAST_ROWS = 200_000
_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARCHIVED_AT = "2000-01-01T00:00:00Z"

CHUNKS = ("record_id string, chunk int, last boolean, record_type string, target_uri string, refers_to string, "
          "payload_bytes long, payload_digest string, content binary")


def choose_revisits(pages: DataFrame, id_col: str, payload: Column, min_bytes: int) -> DataFrame:
    """Pages whose payload another page holds: ``revisit`` and ``refers_to``, the largest id with that payload.

    ``digest`` and ``size`` name the payload, as a page id can come with several.
    """
    seen = stored(pages.select(F.col(id_col).alias("revisit"), F.octet_length(payload).alias("size"),
                               F.sha1(payload).alias("digest")).where(F.col("size") >= min_bytes), "warc-digests")
    shared = (seen.groupBy("digest", "size").agg(F.max("revisit").alias("refers_to"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).drop("n"))
    return (seen.join(shared, ["digest", "size"]).where(F.col("revisit") != F.col("refers_to"))
            .select("revisit", "refers_to", "digest", "size").distinct())


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               chunk_bytes: int = CHUNK_BYTES, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per page as gzipped WARC files below ``path``, which must not exist.

    A payload of at least ``min_revisit_bytes`` that several pages share is
    stored once, with the largest page id; the others become revisit records
    that refer to it.  Record ids are ``<urn:page:ID>``.  Null payloads count
    as empty, and line breaks in a URL become spaces.  A null page id is
    written as ``null``.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    revisits = broadcast_up_to(stored(choose_revisits(pages, id_col, payload, min_revisit_bytes), "warc-revisits"),
                               MAX_BROADCAST_ROWS)
    urn = lambda key: F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("null")), F.lit(">"))
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(
        F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]+", " ").alias("url"), payload.alias("payload"),
        F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("bytes"))
    rows = rows.join(revisits, (F.col("id") == F.col("revisit")) & (F.col("sha1") == F.col("digest"))
                     & (F.col("bytes") == F.col("size")), "left").drop("digest", "size")
    size, stays = F.col("bytes"), F.col("refers_to").isNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size.cast("string"), F.lit(_END)).cast("binary")
    # The first chunk comes with the HTTP header, the others alone.
    parts = F.when(stays, F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(size / chunk_bytes).cast("int") - 1, F.lit(0))),
        lambda k: F.substring(F.col("payload"), k * chunk_bytes + 1, F.lit(chunk_bytes)))).otherwise(F.array(F.lit(b"")))
    chunked = rows.select("id", "url", "refers_to", http.alias("http"), "sha1",
                          size.alias("size"), F.size(parts).alias("n"), F.posexplode(parts).alias("k", "part"))
    first, several = F.col("k") == 0, F.col("n") > 1
    block = F.when(first, F.concat("http", "part")).otherwise(F.col("part"))
    name = F.when(first, urn(F.col("id"))).otherwise(
        F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("null")), F.lit(":"),
                 (F.col("k") + 1).cast("string"), F.lit(">")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(~first, "continuation").when(F.col("refers_to").isNull(), "response")
               .otherwise("revisit")),
        _field("WARC-Record-ID", name), _field("WARC-Date", F.lit(_ARCHIVED_AT)), _field("WARC-Target-URI", F.col("url")),
        F.when(first, F.concat(_field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
                               _field("Content-Type", F.lit("application/http;msgtype=response")))).otherwise(""),
        F.when(F.col("refers_to").isNotNull(), F.concat(
            _field("WARC-Profile", F.lit(_REVISIT_PROFILE)), _field("WARC-Refers-To", urn(F.col("refers_to"))))).otherwise(""),
        F.when(several, _field("WARC-Segment-Number", F.col("k") + 1)).otherwise(""),
        F.when(~first, _field("WARC-Segment-Origin-ID", urn(F.col("id")))).otherwise(""),
        F.when(several & (F.col("k") + 1 == F.col("n")), _field(
            "WARC-Segment-Total-Length", F.col("size") + F.octet_length("http"))).otherwise(""),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(_END))
    (chunked.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", _END).option("compression", "gzip").text(path))


class _Reader:
    """Turns the lines of archives, in order, into chunks of at most ``chunk_bytes``."""

    def __init__(self, chunk_bytes: int) -> None:
        self.chunk_bytes, self.rows = chunk_bytes, []
        self.fields: dict[str, str] | None = None
        self.left = 0
        self.record: dict | None = None

    def _start_block(self) -> None:
        kind = self.fields.get("warc-type", "")
        self.left = int(self.fields.get("content-length", 0))
        continued = kind == "continuation" and self.record and (
            self.fields.get("warc-segment-origin-id") == self.record["record_id"])
        if not continued:
            http = self.fields.get("content-type", "").replace(" ", "").startswith("application/http")
            self.record = {"record_id": self.fields.get("warc-record-id"), "record_type": kind,
                           "target_uri": self.fields.get("warc-target-uri"),
                           "refers_to": self.fields.get("warc-refers-to"), "chunk": 0, "size": 0,
                           "digest": hashlib.sha1(), "http": b"" if http else None, "declared": None,
                           "stated": self.fields.get("warc-payload-digest"), "held": []}
        segment = int(self.fields.get("warc-segment-number", 0))
        self.record["open"] = segment > 0 and "warc-segment-total-length" not in self.fields
        self.record["held_bytes"] = sum(map(len, self.record["held"]))
        if not self.left:
            self._end_block()

    def _emit(self, last: bool) -> None:
        r = self.record
        size, digest = r["size"], r["digest"].hexdigest()
        if r["record_type"] == "revisit":  # what it refers to, as the record states it
            size, digest = r["declared"], (r["stated"] or "").partition(":")[2].lower() or None
        self.rows.append((r["record_id"], r["chunk"], last, r["record_type"], r["target_uri"], r["refers_to"],
                          size, digest, b"".join(r["held"])))
        r["chunk"] += 1
        r["held"], r["held_bytes"] = [], 0

    def _payload(self, data: bytes) -> None:
        r = self.record
        if r["http"] is not None:  # still in the HTTP header
            r["http"] += data
            head, end, rest = r["http"].partition(b"\r\n\r\n")
            if not end:
                return
            for line in head.split(b"\r\n")[1:]:
                name, _, value = line.partition(b":")
                if name.strip().lower() == b"content-length" and value.strip().isdigit():
                    r["declared"] = int(value)
            r["http"], data = None, rest
        r["digest"].update(data)
        r["size"] += len(data)
        while data:
            room = self.chunk_bytes - r["held_bytes"]
            r["held"].append(data[:room])
            r["held_bytes"] += len(data[:room])
            data = data[room:]
            if data:
                self._emit(last=False)

    def _end_block(self) -> None:
        self.fields = None
        if not self.record["open"]:
            self._emit(last=True)
            self.record = None

    def line(self, data: bytes) -> None:
        """Take one line, with its line feed."""
        if self.left:
            block, data = data[:self.left], data[self.left:]
            self.left -= len(block)
            self._payload(block)
            if self.left:
                return
            self._end_block()
        text = data.strip()
        if self.fields is None:
            if text.startswith(b"WARC/"):
                self.fields = {}
        elif text:
            name, _, value = text.decode("utf-8", "replace").partition(":")
            self.fields[name.strip().lower()] = value.strip()
        else:
            self._start_block()


def read_warc(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read gzipped WARC files into one row per chunk of payload.

    Columns: ``record_id``, ``chunk`` (from 0), ``last``, ``record_type``,
    ``target_uri``, ``refers_to``, ``payload_bytes`` and ``payload_digest``
    (lower-case hex SHA-1) of the payload up to and with this chunk, and
    ``content``.  Continuation records count to the record they continue.  A
    revisit has one empty chunk, with the size and digest that it states for
    the payload it refers to.  Archives must be complete: the end of a file that
    breaks off inside a record can hide records that the same task reads next.
    """
    # Gzipped files are not split, so a task sees each file's lines in order.
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("line"))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, names = _Reader(chunk_bytes), [f.split()[0] for f in CHUNKS.split(", ")]
        types = [pa.string(), pa.int32(), pa.bool_(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(),
                 pa.binary()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for given in batches:
            for line in given.column(0):
                reader.line(line.as_py() + b"\n")
                if len(reader.rows) >= 64 and sum(len(r[-1]) for r in reader.rows[-64:]) > chunk_bytes:
                    yield batch(reader.rows)
                    reader.rows = []
            if reader.rows:
                yield batch(reader.rows)
                reader.rows = []

    return lines.mapInArrow(chunks, CHUNKS)
