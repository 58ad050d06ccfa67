"""Archives that already hold revisits and other records keep everything (made-up records)."""

import gzip

from pyspark.sql import functions as F

from martkit.llm import warc
from martkit.session import ship_package


def record(kind, name, block, digest=None, refers=None):
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name}>", "WARC-Date: 2025-01-01T00:00:00Z",
             "WARC-Target-URI: http://a/", *([f"WARC-Payload-Digest: sha1:{digest}"] if digest else []),
             *([f"WARC-Refers-To: <urn:page:{refers}>"] if refers else []), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_nothing_is_lost_from_archives_with_revisits_and_metadata(spark, tmp_path):
    ship_package(spark)
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\n"
    same = warc.payload_digest(b"hello")
    records = [record("response", "1:a", http + b"hello", same), record("revisit", "2:b", http, same, "1:a"),
               record("response", "1:0", http + b"hello", same), record("metadata", "3:c", b"note: one"), record("metadata", "4:d", b"note: two"),
               record("revisit", "5:e", http, warc.payload_digest(b"other"), "9:z"), record("response", "6:f", http + b"plain")]
    source = tmp_path / "source"
    source.mkdir()
    (source / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    found = {r.id[10:-1]: r for r in warc.resolve_revisits(spark, str(source), str(tmp_path / "target")).collect()}
    assert {k: (r.type, r.refers_to and r.refers_to[10:-1]) for k, r in found.items()} == {
        "1:a": ("response", None), "2:b": ("revisit", "1:a"), "1:0": ("revisit", "1:a"), "3:c": ("metadata", None),
        "4:d": ("metadata", None), "5:e": ("revisit", "9:z"), "6:f": ("response", None)}
    copied = warc.read_archive(spark, str(tmp_path / "target"), payloads=True)
    assert {bytes(r.raw) for r in copied.where("raw IS NOT NULL").collect()} >= set(records[3:])
    assert [bytes(r.payload) for r in copied.where(F.col("id") == "<urn:page:1:a>").collect()] == [b"hello"]
