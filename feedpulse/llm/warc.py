"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

Each record is a gzip member of its own. Spark deals out byte ranges of the archives. A task
looks for the gzip magic number in its range, takes a place for a member only if it unpacks
to a WARC header, and owns the records that start in its range. The end of a record that
runs into the next range comes from there in a small exchange of fragments.
"""

from __future__ import annotations

import datetime as dt
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.common import written

MAGIC = b"\x1f\x8b\x08"
_EMPTY = zlib.compressobj(1, zlib.DEFLATED, 31).flush()
# Spark's text source carries the bytes: it splits ranges at this mark, which is put back.
_MARK = "\b\0"
# Hadoop asks only the codec whose ending sorts last before the file's name, read backwards. This
# one, which no file has, comes right after .gz: such files are read as they are, and in splits.
_HIDES_GZ = ".\x01.gz"
_ID = "urn:page:"


def record(kind: str, page: str | None, url: str | None, date: str, digest: str, size: int,
           payload: bytes | None, refers_to: str | None) -> bytes:
    """One WARC record as a gzip member. A revisit has no payload and names its response."""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % size) + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{quote(page or '')}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{_ID}{quote(refers_to)}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") \
        + packer.flush()


def write(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url",
          payload: str = "html", least: int = 100, date: str | None = None) -> None:
    """Write one record per row to gzip-compressed archives in the folder ``path``.

    Of equal payloads of at least ``least`` bytes, the row with the smallest id is a response
    and the others revisit it; rows that repeat that id are responses too. A null payload is an
    empty one. A row without id is written without one and is never revisited.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"), body.alias("body"),
                        F.sha2(body.cast("binary"), 256).alias("digest"))
    first = written(rows.where(F.octet_length("body") >= least).groupBy("digest")
                    .agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1 and first is not null").select("digest", "first"), "revisits")
    rows = rows.join(first, "digest", "left").select(
        F.col("page").cast("string").alias("page"), "url", "body", "digest",
        F.when(~F.col("page").eqNullSafe(F.col("first")), F.col("first").cast("string"))
        .alias("refers_to"))

    def pack(batches):
        for batch in batches:
            out = []
            for page, link, text, digest, target in zip(*[c.to_pylist() for c in batch.columns]):
                data = text.encode("utf-8", "replace")
                made = record("response" if target is None else "revisit", page, link, date,
                              digest, len(data), data if target is None else None, target)
                # The text writer ends each row with a zero byte. It is the last one of the
                # member's size, or else of an empty member.
                out.append((made if made[-1] == 0 else made + _EMPTY)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    (rows.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").text(path))


class Scanner:
    """Finds the records in bytes that arrive piece by piece."""

    def __init__(self):
        self.raw = bytearray()      # since the end of the last record
        self.head = None            # what came before the first record
        self.unpacker = None
        self.out: list[bytes] = []

    def _member(self) -> bool:
        """Drop what precedes the next member with a WARC header, if it can be told yet."""
        at = self.raw.find(MAGIC)
        while at >= 0:
            trial = zlib.decompressobj(31)
            try:
                start = trial.decompress(bytes(self.raw[at:at + 65536]), 5)
            except zlib.error:
                start = b"no"
            if start == b"WARC/":
                if self.head is None:
                    self.head = bytes(self.raw[:at])
                del self.raw[:at]
                self.unpacker, self.out = zlib.decompressobj(31), []
                return True
            if not b"WARC/".startswith(start) or trial.eof:
                at = self.raw.find(MAGIC, at + 1)
                continue
            return False
        return False

    def feed(self, piece: bytes) -> list[bytes]:
        """The records that end in this piece, unpacked."""
        done = []
        self.raw += piece
        while True:
            if self.unpacker is None:
                if not self._member():
                    return done
                piece = bytes(self.raw)
            try:
                self.out.append(self.unpacker.decompress(piece))
            except zlib.error:          # damaged or cut off: go on at the next member
                del self.raw[:len(MAGIC)]
                self.unpacker = None
                continue
            if not self.unpacker.eof:
                return done
            done.append(b"".join(self.out))
            piece = self.unpacker.unused_data
            self.raw, self.unpacker = bytearray(piece), None


def _length(value: str | None) -> int | None:
    """A length in a header; null if there is none or it isn't a number."""
    return int(value) if value and value.strip().isdecimal() else None


def parsed(data: bytes) -> tuple:
    """Type, id, URL, digest, target, size and payload of an unpacked record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    block = rest[:_length(fields.get("content-length"))]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    size = len(payload)
    for line in http.split(b"\r\n"):
        if line.lower().startswith(b"content-length:"):
            told = _length(line.split(b":")[1].decode("latin-1"))
            size = size if told is None else told
    kind = fields.get("warc-type")
    return (kind, fields.get("warc-record-id"), fields.get("warc-target-uri"),
            fields.get("warc-payload-digest"), fields.get("warc-refers-to"), size,
            None if kind == "revisit" else payload)


_COLUMNS = [("record_type", pa.string()), ("record_id", pa.string()), ("url", pa.string()),
            ("digest", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
            ("payload", pa.binary())]
_SCHEMA = ("record_type string, record_id string, url string, digest string, refers_to string, "
           "payload_bytes long, payload binary")


def _batch(records: list[bytes]):
    rows = list(zip(*map(parsed, records))) or [()] * len(_COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(rows, _COLUMNS)],
                                      names=[name for name, _ in _COLUMNS])


def _ranges(batches, whole: bool):
    """Records of each byte range, or with ``whole`` false what is left at its ends."""
    key, scanner = None, None

    def ends():
        if key is None or whole:
            return []
        if scanner.head is None:
            return [(*key, 0, bytes(scanner.raw))]
        return [(*key, 0, scanner.head), (*key, 1, bytes(scanner.raw))]

    for batch in batches:
        found = []
        for value, *here in zip(*[c.to_pylist() for c in batch.columns]):
            if here != key:
                found += ends()
                key, scanner = here, Scanner()
            records = scanner.feed(value + _MARK.encode())
            if whole:
                found += records
        yield found
    yield ends()


def read(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip-compressed archives under ``path``.

    Columns: ``record_type``, ``record_id``, ``url``, ``digest``, ``refers_to``,
    ``payload_bytes`` and ``payload`` (null for revisits). Bytes that belong to no record are
    skipped, and so is a damaged or cut record: the next one is read again. A record whose length
    isn't a number has all that follows its header.
    """
    lines = (spark.read.option("lineSep", _MARK)
             .option("io.compression.codecs", "org.apache.hadoop.io.compress.PassthroughCodec")
             .option("io.compress.passthrough.extension", _HIDES_GZ)
             # The same setting as the Hadoop client that comes with Spark names it.
             .option("org.apache.hadoop.shaded.io.compress.passthrough.extension", _HIDES_GZ)
             .text(path)
             .select(F.col("value").cast("binary"), "_metadata.file_path",
                     "_metadata.file_block_start"))

    def records(batches):
        for found in _ranges(batches, True):
            yield _batch(found)

    def fragments(batches):
        for found in _ranges(batches, False):
            rows = list(zip(*found)) or [()] * 4
            kinds = [pa.string(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)],
                                             names=["path", "start", "side", "raw"])

    # The end of one range and the beginnings of the next, up to one with a record, meet.
    order = Window.partitionBy("path").orderBy("start", "side")
    gaps = (lines.mapInArrow(fragments, "path string, start long, side int, raw binary")
            .withColumn("gap", F.sum("side").over(order)).groupBy("path", "gap")
            .agg(F.sort_array(F.collect_list(F.struct("start", "side", "raw"))).alias("parts"))
            .where(F.size("parts") > 1).select("parts"))

    def joined(batches):
        for batch in batches:
            yield _batch([r for parts in batch.column(0).to_pylist()
                          for r in Scanner().feed(b"".join(p["raw"] for p in parts))])

    return lines.mapInArrow(records, _SCHEMA).unionByName(gaps.mapInArrow(joined, _SCHEMA))


def page_of(record_id):
    """The page id in a record id that ``write`` made, as text; null if there is none."""
    text = F.regexp_extract(record_id, f"^<{_ID}(.+)>$", 1)
    return F.when(text != "", F.url_decode(text))

