"""Conversion of legacy ARC archives to WARC.

ARC files say in their first record which version they are and what the header
line of a record holds; every record then has such a line and a block of the
declared length. The converter reads both versions, plain or gzipped, and
synthesises what WARC asks for and ARC lacks: record ids, ISO dates, record
types and digests. Captures whose payload was stored before become revisits.

Archives are written by Spark's text writer with the WARC record end as line
separator, so files appear only when their task has succeeded, on any store.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
# Fields of an ARC record line by version, as far as they are used here.
FIELDS = {
    "1": ["url", "ip", "stamp", "mime", "length"],
    "2": ["url", "ip", "stamp", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
ARC_SCHEMA = (
    "source string, offset long, url string, ip string, stamp string, mime string, number long, "
    "payload_bytes long, payload_digest string, head_bytes int, block binary, problem string"
)


def _plain(content: bytes) -> bytes:
    """The content without gzip, as far as it is whole; archives hold one gzip member per record or per file."""
    if content[:2] != b"\x1f\x8b":
        return content
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        try:
            parts.append(member.decompress(content) + member.flush())
        except zlib.error:
            break
        content = member.unused_data
    return b"".join(parts)


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_parts(block: bytes) -> tuple[int, dict[str, str]]:
    """Where the payload starts and the lower-cased HTTP headers; 0 and none if the block is not HTTP."""
    if not block.startswith(b"HTTP/"):
        return 0, {}
    end = block.find(b"\r\n\r\n")
    head = block if end < 0 else block[:end]
    lines = head.decode("latin-1").split("\r\n")[1:]
    return (len(block) if end < 0 else end + 4), {
        k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)
    }


def _number(headers: dict[str, str], name: str) -> int | None:
    """A header's value as a signed 64-bit number."""
    value = headers.get(name.lower(), "")
    found = int(value) if re.fullmatch("-?[0-9]{1,19}", value) else None
    return found if found is not None and -(1 << 63) <= found < 1 << 63 else None


def parse_arc(content: bytes, number_header: str) -> Iterator[dict]:
    """The records of one ARC file after its version block; the last row names the problem if it breaks off."""
    data, at, fields = _plain(content), 0, None
    while at < len(data):
        if data[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        stop = data.find(b"\n", at)
        line = data[at : stop if stop >= 0 else len(data)].decode("utf-8", "replace").rstrip("\r")
        names = fields or FIELDS["1"]
        values = line.rsplit(" ", len(names) - 1)  # a URL may hold spaces
        if stop < 0 or len(values) != len(names) or not values[-1].isdigit():
            yield {"offset": at, "problem": "no record line"}
            return
        record = dict(zip(names, values))
        block = data[stop + 1 : stop + 1 + int(record["length"])]
        if len(block) < int(record["length"]):
            yield {"offset": at, "problem": "shorter than declared"}
            return
        if fields is None:
            version = block[:1].decode("latin-1")
            if not record["url"].startswith("filedesc:") or version not in FIELDS:
                yield {"offset": at, "problem": "no version block"}
                return
            fields = FIELDS[version]
        else:
            head, headers = http_parts(block)
            payload = block[head:]
            yield {
                "offset": at,
                **{k: record[k] for k in ("url", "ip", "stamp", "mime")},
                "number": _number(headers, number_header),
                "payload_bytes": len(payload),
                "payload_digest": sha1(payload),
                "head_bytes": head,
                "block": block,
            }
        at = stop + 1 + int(record["length"])


def _parsed(files: DataFrame, schema: str, parse) -> DataFrame:
    """Rows of ``parse(content)`` for each archive file, with the file as ``source``."""
    arrow = pa.schema([(n, _ARROW[t]) for n, t in (f.split() for f in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                source, rows, size = batch.column("path")[n].as_py(), [], 0
                for record in parse(batch.column("content")[n].as_py()):
                    rows.append({"source": source, **record})
                    size += len(record.get("block") or b"")
                    if size > 4_000_000 or len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    return files.select("path", "content").mapInArrow(run, schema)


_ARROW = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def read_arc(spark: SparkSession, path: str, number_header: str = "X-Record-Number") -> DataFrame:
    """The records of all ARC files in ``path``, each of less than 2 GB.

    ``number`` is taken from the HTTP header ``number_header`` where a record
    has it. A file that breaks off gives its good records and a last row with a
    ``problem``; other rows have none there.
    """
    files = spark.read.format("binaryFile").load(path)
    return _parsed(files, ARC_SCHEMA, lambda content: parse_arc(content, number_header))


def _record_id(*parts: Column) -> Column:
    h = F.md5(F.concat_ws(" ", *parts).cast("binary"))
    return F.concat(
        F.lit("urn:uuid:"), *[x for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)) for x in ([F.lit("-")] if a > 1 else []) + [F.substring(h, a, n)]]
    )


def _date(stamp: Column) -> Column:
    """The 14 digits of an ARC date in ISO form; shorter ones are filled up with the earliest time."""
    digits = F.concat(F.regexp_extract(stamp, "^[0-9]{0,14}", 0), F.lit(""))
    full = F.concat(digits, F.substring(F.lit("19700101000000"), F.length(digits) + 1, F.lit(14)))
    return F.regexp_replace(full, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z")


def write_warc(records: DataFrame, path: str) -> None:
    """Write ARC records as WARC, one gzipped file per task.

    Of the records with equal payloads the first (by number, then file and
    place) is stored as it is; the others become ``revisit`` records that keep
    their HTTP headers and name it. Blocks without HTTP headers become
    ``resource`` records. Rows with a ``problem`` are not written.
    """
    order = F.struct(F.col("number").isNull(), "number", "source", "offset")
    good = records.where("problem is null").withColumn("id", _record_id(F.col("source"), F.col("offset"), F.col("url")))
    firsts = (
        good.groupBy("payload_digest")
        .agg(F.count(F.lit(1)).alias("times"), F.min_by("id", order).alias("first_id"))
        .where("times > 1")
        .select("payload_digest", "first_id")
    )
    joined = good.join(firsts, "payload_digest", "left")
    again = F.coalesce(F.col("first_id") != F.col("id"), F.lit(False))
    kind = F.when(again, "revisit").when(F.col("head_bytes") > 0, "response").otherwise("resource")
    block = F.when(again, F.substring(F.col("block"), F.lit(1), F.col("head_bytes"))).otherwise(F.col("block"))
    http = F.col("head_bytes") > 0

    def line(name: str, value: Column, wanted: Column | None = None) -> Column:
        text = F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
        return F.coalesce(text if wanted is None else F.when(wanted, text), F.lit(""))

    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.concat(F.lit("<"), F.col("id"), F.lit(">"))),
        line("WARC-Date", _date(F.col("stamp"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Refers-To", F.concat(F.lit("<"), F.col("first_id"), F.lit(">")), again),
        line("WARC-Profile", F.lit(PROFILE), again),
        line("Content-Type", F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("mime"))),
        F.lit("Content-Length: "),
        F.octet_length(block),
        F.lit(END),
    )
    # The cast keeps the bytes of a block as they are, whatever their encoding.
    record = F.concat(head, block.cast("string"))
    joined.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def parse_warc(content: bytes, number_header: str) -> Iterator[dict]:
    """The records of one WARC file; the last row names the problem if it breaks off."""
    data, at = _plain(content), 0
    while at < len(data):
        stop = data.find(b"\r\n\r\n", at)
        if stop < 0 or not data.startswith(b"WARC/", at):
            yield {"problem": "no record head"}
            return
        lines = data[at:stop].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        if not fields.get("content-length", "").isdigit() or not {"warc-record-id", "warc-type"} <= fields.keys():
            yield {"problem": "no length, id or type"}
            return
        length = int(fields["content-length"])
        block = data[stop + 4 : stop + 4 + length]
        if len(block) < length:
            yield {"problem": "shorter than declared"}
            return
        head, headers = http_parts(block)
        yield {
            "id": fields["warc-record-id"].strip("<>"),
            "kind": fields["warc-type"],
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to_id": fields.get("warc-refers-to", "").strip("<>") or None,
            "number": _number(headers, number_header),
            "stored_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload_bytes": None if fields["warc-type"] == "revisit" else length - head,
            "payload_digest": None if fields["warc-type"] == "revisit" else sha1(block[head:]),
            "block": block,
        }
        at = stop + 4 + length + len(END)


WARC_SCHEMA = (
    "source string, id string, kind string, url string, date string, refers_to_id string, number long, "
    "stored_digest string, payload_bytes long, payload_digest string, block binary, problem string"
)


def read_warc(spark: SparkSession, path: str, number_header: str = "X-Record-Number") -> DataFrame:
    """The records of all WARC files in ``path``, each of less than 2 GB; digests are those of the payloads as read.

    A file that breaks off gives its good records and a last row with a ``problem``; other rows have none there.
    """
    files = spark.read.format("binaryFile").load(path)
    return _parsed(files, WARC_SCHEMA, lambda content: parse_warc(content, number_header))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Good records without their blocks; revisits get size, digest and ``refers_to`` from the record they name."""
    own = records.where("problem is null").drop("block", "problem")
    first = own.where("kind != 'revisit'").select(
        F.col("id").alias("refers_to_id"),
        F.col("number").alias("refers_to"),
        F.col("payload_bytes").alias("full_bytes"),
        F.col("payload_digest").alias("full_digest"),
    )
    joined = own.join(first, own["refers_to_id"] == first["refers_to_id"], "left")
    return joined.select(
        *[own[c] for c in own.columns if c not in ("payload_bytes", "payload_digest", "refers_to_id")],
        F.coalesce(own["payload_bytes"], "full_bytes").alias("payload_bytes"),
        F.coalesce(own["payload_digest"], "full_digest").alias("payload_digest"),
        "refers_to",
    )
