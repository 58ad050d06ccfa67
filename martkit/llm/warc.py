"""Web archives: write records, read them back, and replace repeated payloads by revisit records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.tables import stored

# Bytes of payload and records that an archive file gets on average. One task reads a file.
FILE_BYTES, FILE_RECORDS = 64_000_000, 20_000
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# An empty gzip member. Archives are series of gzip members, one for each record, and Spark's text
# writer puts a separator after every row: with this one the file stays a valid series.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000030300000000000000") + bytes(2)
RECORD = ("key long, id string, type string, uri string, date string, digest string, size long, "
          "refers_to string, refers_to_uri string, refers_to_date string")
FIELDS = ("WARC-Record-ID", "WARC-Type", "WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest", None,
          "WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_member(record: dict, payload: bytes | None) -> bytes:
    """One compressed record. The HTTP head is kept in revisit records, which have no payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['size']}\r\n\r\n"
    block = head.encode() + (payload or b"")
    values = [record[name.split()[0]] for name in RECORD.split(", ")[1:]]
    lines = [f"{field}: {_one_line(value)}" for field, value in zip(FIELDS, values) if field and value is not None]
    if record["type"] == "revisit":
        lines.append(f"WARC-Profile: {IDENTICAL_PAYLOAD}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, wbits=31)
    text = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()
    return packer.compress(text + block + b"\r\n\r\n") + packer.flush()


def _one_line(value: str) -> str:
    """A header value without white space or control characters, which would end the line."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def write_archive(records: DataFrame, path: str, packed: bool = False, mean_bytes: float | None = None) -> None:
    """Write records with the columns of ``RECORD`` and ``payload`` (binary) as gzip archives.

    Responses need a payload, from which size and digest are taken; a null payload is an empty one.
    Revisit records bring both. A record with bytes in a column ``raw`` is written as these. ``mean_bytes``
    is the payloads' mean size, by which files are cut. With ``packed``, payloads come compressed by zlib. Spark's own writer commits the files, so a lost task is written
    again without leaving parts behind.
    """
    names = [field.split()[0] for field in RECORD.split(", ")]
    raw = F.col("raw") if "raw" in records.columns else F.lit(None).cast("binary")

    @F.arrow_udf("binary")
    def members(rows: pa.Array, payloads: pa.Array, copies: pa.Array) -> pa.Array:
        out = []
        for row, payload, copy in zip(rows, payloads, copies):
            if copy.is_valid:
                out.append(gzip.compress(copy.as_py(), 1, mtime=0))
                continue
            record, content = row.as_py(), payload.as_py()
            if record["type"] == "response":
                content = zlib.decompress(content) if packed and content else content or b""
                record |= {"size": len(content), "digest": f"sha1:{payload_digest(content)}"}
            out.append(record_member(record, content))
        return pa.array(out, pa.binary())

    cut = max(1, min(FILE_RECORDS, int(FILE_BYTES / (mean_bytes or 1))))
    packed = records.select(members(F.struct(*names), "payload", raw).cast("string").alias("value"))
    packed.write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).option(
        "maxRecordsPerFile", cut).text(path)


def records_in(archive: bytes):
    """Yield the header fields, the HTTP head, the payload and all parts of every record."""
    with gzip.open(io.BytesIO(archive)) as source:
        while line := source.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields, lines = {}, [line]
            while (line := source.readline()).strip():
                lines.append(line)
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name] = value.strip()
            block = source.read(int(fields["Content-Length"]))
            head, _, payload = block.partition(b"\r\n\r\n")
            yield fields, head, payload, (*lines, b"\r\n", block, b"\r\n\r\n")


def read_archive(spark: SparkSession, path: str, payloads: bool = False, packed: bool = False) -> DataFrame:
    """Records of all archives in a folder, with the columns of ``RECORD`` and, if asked, ``payload`` and
    ``raw``, the whole record where it is no response with a digest.

    ``key`` is the number in record ids that :func:`archive_pages` made, else null. With ``packed``,
    payloads are compressed by zlib, for tables that are shuffled before they are written again.
    """
    schema = RECORD + (", payload binary, raw binary" if payloads else "")
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(f.split()[0], types[f.split()[1]]) for f in schema.split(", ")])

    def parse(batches):
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for fields, head, payload, record in records_in(archive.as_py()):
                    size = int(head.lower().partition(b"content-length:")[2].split(b"\r\n")[0] or len(payload))
                    plain = fields.get("WARC-Type") == "response" and "WARC-Payload-Digest" in fields
                    values = [size if field is None else fields.get(field) for field in FIELDS]
                    rows.append(dict(zip(names, [record_key(fields["WARC-Record-ID"]), *values, payload, None if plain or not payloads else b"".join(record)])))
                    if packed:
                        rows[-1]["payload"] = zlib.compress(payload, 1)
                    held += len(payload) if payloads else 0
                    if len(rows) == 5000 or held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def record_key(record_id: str | None) -> int | None:
    """The number in ``<urn:page:number:part>``."""
    parts = (record_id or "").strip("<>").split(":")
    return int(parts[2]) if parts[:2] == ["urn", "page"] and parts[2:] and parts[2] else None


def archive_pages(pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", payload: str = "html",
                  date: str = "2025-01-01T00:00:00Z") -> None:
    """Write one response record for every row of ``pages``; other columns are ignored."""
    part = F.monotonically_increasing_id().cast("string")
    record_id = F.concat(F.lit("<urn:page:"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(":"), part, F.lit(">"))
    empty = {name: F.lit(None).cast(kind) for name, kind in (f.split() for f in RECORD.split(", "))}
    given = {"key": F.col(key), "id": record_id, "type": F.lit("response"), "date": F.lit(date),
             "uri": F.coalesce(uri, record_id)}
    columns = [column.alias(name) for name, column in (empty | given).items()]
    mean = pages.agg(F.avg(F.octet_length(payload))).first()[0]
    write_archive(pages.select(*columns, F.col(payload).cast("binary").alias("payload")), path, mean_bytes=mean)


def resolve_revisits(spark: SparkSession, source: str, target: str, least_bytes: int = 0) -> DataFrame:
    """Copy archives, keeping each payload once, and return the records of the copy.

    Of the responses with equal payloads of at least ``least_bytes``, the one with the largest key
    (then the largest record id) stays a response. The others become revisit records that refer to it, and
    so do revisit records that the archives already hold. All other records are copied unchanged:
    metadata, responses without a digest, and revisits whose response is in none of the archives.
    Only headers are shuffled by payload digest, after a partial aggregation, so a payload that
    many records share does not gather anywhere; payloads move only for the records that keep them.
    """
    headers = read_archive(spark, source).where("type IN ('response', 'revisit') AND digest IS NOT NULL")
    # Stored, so that archives are unpacked once for all uses of their headers.
    headers = stored(headers.drop("refers_to", "refers_to_uri", "refers_to_date"), "archive-headers")
    # Smaller payloads are groups of their own. In any group with a revisit, the group is the digest.
    shared = F.when(F.col("size") >= least_bytes, F.col("digest")).otherwise(F.col("id"))
    headers = headers.withColumn("group", shared).drop("digest")
    responses = headers.where("type = 'response'")
    kept = responses.groupBy("group").agg(F.max(F.struct("key", "id", "uri", "date")).alias("kept"))
    revisits = (headers.join(kept, "group").where(F.col("id") != F.col("kept.id"))
                .withColumns({"type": F.lit("revisit"), "digest": F.col("group"), "refers_to": F.col("kept.id"), "refers_to_uri": F.col("kept.uri"),
                              "refers_to_date": F.col("kept.date"), "payload": F.lit(None).cast("binary"),
                              "raw": F.lit(None).cast("binary")})
                .drop("group", "kept"))
    others = read_archive(spark, source, payloads=True, packed=True).join(revisits.select("id"), "id", "left_anti")
    mean = responses.agg(F.avg("size")).first()[0]
    write_archive(others.unionByName(revisits), target, packed=True, mean_bytes=mean)
    return read_archive(spark, target)
