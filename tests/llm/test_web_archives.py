"""ARC files made up for the tests, converted to WARC and read back."""

import gzip

from cadence.llm import web_archives
from cadence.sources.storage import scratch_path

V1 = b"1 0 crawler\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = (
    b"2 0 crawler\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset "
    b"Filename Archive-length\n"
)


def arc(version: bytes, extra: bytes, blocks: list[bytes]) -> bytes:
    out = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(version), version)
    for n, block in enumerate(blocks):
        out += b"http://example.com/a b/%d 192.0.2.1 200102030405 text/html%s %d\n%s\n" % (n, extra, len(block), block)
    return out


def http(payload: bytes, number: int) -> bytes:
    return b"HTTP/1.1 200 OK\r\nX-Record-Number: %d\r\n\r\n%s" % (number, payload)


def test_both_versions_become_warc(spark, tmp_path):
    odd = b"\xff\x00\r\n\r\nWARC/1.0\r\n\r\n"
    (tmp_path / "one.arc").write_bytes(arc(V1, b"", [http(odd, 5), http(b"", 6), b"no http"]))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(arc(V2, b" 200 - - 0 x.arc", [http(odd, 2), http(b"", 9)])))
    (tmp_path / "bad.arc").write_bytes(arc(V1, b"", [http(b"good", 1)]) + b"http://example.com/ 1 2 3 99\nshort")
    records = web_archives.read_arc(spark, str(tmp_path))
    assert [r.problem for r in records.where("problem is not null").collect()] == ["shorter than declared"]
    path = scratch_path(spark, "warc")
    web_archives.write_warc(records, path)
    stored = web_archives.read_warc(spark, path)
    got = {r.number: r for r in web_archives.resolve_revisits(stored).collect()}
    assert {n: (r.kind, r.payload_bytes, r.refers_to) for n, r in got.items()} == {
        1: ("response", 4, None),
        2: ("response", len(odd), None),
        5: ("revisit", len(odd), 2),
        6: ("response", 0, None),
        9: ("revisit", 0, 6),
        None: ("resource", 7, None),
    }
    assert got[5].payload_digest == got[5].stored_digest == web_archives.sha1(odd)
    assert got[1].date == "2001-02-03T04:05:00Z" and got[1].url == "http://example.com/a b/0"


def test_any_64_bit_number_is_kept_and_the_smallest_is_stored(spark, tmp_path):
    numbers = [2**63 - 1, -(2**63), 1234567890123456789, -5]
    (tmp_path / "one.arc").write_bytes(arc(V1, b"", [http(b"same", n) for n in [*numbers, 2**63]]))
    path = scratch_path(spark, "warc")
    web_archives.write_warc(web_archives.read_arc(spark, str(tmp_path)), path)
    got = web_archives.resolve_revisits(web_archives.read_warc(spark, path)).collect()
    assert {r.number: r.refers_to for r in got} == dict.fromkeys([*numbers, None], -(2**63)) | {-(2**63): None}


def test_a_warc_file_that_breaks_off_gives_its_good_records(spark, tmp_path):
    head = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: %d\r\n\r\n"
    good = head % (1, 4) + b"good" + b"\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(good + head % (2, 9) + b"short")
    (tmp_path / "b.warc").write_bytes(good + b"WARC/1.0\r\nWARC-Ty")
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(good) + gzip.compress(good * 9)[:40])
    rows = web_archives.read_warc(spark, str(tmp_path)).collect()
    assert sum(r.id == "urn:1" and r.problem is None for r in rows) >= 3
    assert {"shorter than declared", "no record head"} <= {r.problem for r in rows}
