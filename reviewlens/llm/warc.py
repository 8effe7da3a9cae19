"""Derivatives of WARC response records: a metadata and a plain-text conversion record each.

Both new records name the response they come from in ``WARC-Refers-To`` and
keep its target address and date.  The metadata record holds the response's
HTTP status, headers and digests, and the identifier of the conversion record.
Identifiers are derived from the response's own, so a repeated run or a
repeated task builds the same records.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.html_text import html_to_text, number

CHARSET = re.compile(rb"""charset\s*=\s*["']?\s*([\w.:-]+)""", re.I)
# Python knows these names too, but no page is written so.
NOT_FOR_PAGES = ("idna", "punycode", "raw_unicode_escape", "undefined", "unicode_escape")
# Characters that compressed data holds and text does not.
CONTROL = re.compile(rb"[\x00-\x08\x0e-\x1a\x1c-\x1f]")
DERIVED = (
    "record_type string, record_id string, refers_to string, target_uri string, date string, "
    "source_digest string, block_digest string, warc binary"
)


def parse_fields(block: bytes) -> list[tuple[str, str]]:
    """Named fields of a header block, in order; folded lines are joined."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", block).splitlines()
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return [(name.strip(), value.strip()) for name, colon, value in pairs if colon]


def field(fields: list[tuple[str, str]], name: str) -> str:
    """The first value of a field, whatever the case of its name; empty without one."""
    return next((v for k, v in fields if k.lower() == name.lower()), "")


def split_head(data: bytes) -> tuple[bytes, bytes, bytes]:
    """First line, header lines and body of a record or an HTTP message."""
    head, _, body = data.partition(b"\r\n\r\n")
    first, _, lines = head.partition(b"\r\n")
    return first, lines, body


def inflate_member(data: bytes, kind: int, step: int) -> tuple[bytes, bytes, bool]:
    """The content of one compressed member up to an error, what follows it, and whether it is whole."""
    member, out = zlib.decompressobj(kind), []
    for at in range(0, len(data), step):
        try:
            out.append(member.decompress(data[at : at + step]))
        except zlib.error:
            # What came before the error within a step is lost, so broken data is read again byte by byte.
            return inflate_member(data, kind, 1) if step > 1 else (b"".join(out), b"", False)
        if member.eof:
            return b"".join(out), member.unused_data + data[at + step :], True
    return b"".join(out), b"", False


def inflate(body: bytes, encoding: str) -> bytes:
    """The content of all members of a compressed body; one that was stored decoded comes back as it is."""
    out, rest = [], body
    while rest:
        content, rest, _ = inflate_member(rest, zlib.MAX_WBITS | 32, len(rest))
        out.append(content)
    if any(out) or body.startswith(b"\x1f\x8b"):
        return b"".join(out)
    if encoding == "deflate":  # some servers leave out the header of such data
        content, rest, whole = inflate_member(body, -zlib.MAX_WBITS, max(len(body), 1))
        if (whole and not rest) or CONTROL.search(body):
            return content
    return body


def decode_body(body: bytes, http: list[tuple[str, str]]) -> bytes:
    """The payload without chunk marks and compression; broken data is kept as far as it goes."""
    if field(http, "transfer-encoding").lower() == "chunked":
        chunks, rest = [], body
        while match := re.match(rb"\s*([0-9a-fA-F]+)[^\r\n]*\r\n", rest):
            size = int(match[1], 16)
            chunks.append(rest[match.end() : match.end() + size])
            rest = rest[match.end() + size :] if size else b""
        body = b"".join(chunks) if chunks else body
    encoding = field(http, "content-encoding").lower()
    if encoding in ("gzip", "x-gzip", "deflate"):
        body = inflate(body, encoding)
    return body


def is_readable(body: bytes, http: list[tuple[str, str]]) -> bool:
    """Whether the payload can be decoded; one stored decoded under the name of another compression can."""
    encoding = field(http, "content-encoding").lower()
    return encoding in ("", "identity", "gzip", "x-gzip", "deflate") or not CONTROL.search(body)


def plain_text(body: bytes, kind: str) -> str:
    """The text of an HTML or plain-text payload; one in an unknown or unusable character set is read as UTF-8."""
    named = CHARSET.search(kind.encode()) or CHARSET.search(body[:1024])
    charset = named[1].decode("utf-8", "replace").lower().replace("-", "_") if named else "utf_8"
    try:
        text = body.decode("utf_8" if charset in NOT_FOR_PAGES else charset, "replace")
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    return text if kind.lower().startswith("text/plain") else html_to_text(text)


def build_record(kind: str, response_id: str, uri: str, date: str, source_digest: str, media: str, block: bytes) -> dict:
    """One derived record as a row, its WARC bytes included."""
    record_id = derived_id(response_id, kind)
    digest = "sha1:" + b32encode(sha1(block).digest()).decode()
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": response_id,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Block-Digest": digest,
        "Content-Type": media,
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value)
    return {
        "record_type": kind, "record_id": record_id, "refers_to": response_id, "target_uri": uri, "date": date,
        "source_digest": source_digest or None, "block_digest": digest,
        "warc": f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n",
    }


def derived_id(response_id: str, kind: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, response_id + kind)}>"


def derive(record: bytes) -> list[dict]:
    """The records derived from one WARC record: none unless it is a response with an identifier."""
    version, lines, block = split_head(record)
    fields = parse_fields(lines)
    source = field(fields, "warc-record-id")
    if not version.startswith(b"WARC/") or field(fields, "warc-type").lower() != "response" or not source:
        return []
    length = field(fields, "content-length")
    if length.isdecimal():
        block = block[: number(length, len(block))]
    status, http_lines, body = split_head(block)
    http = parse_fields(http_lines)
    kind = field(http, "content-type")
    digest = field(fields, "warc-payload-digest")
    about = (source, field(fields, "warc-target-uri"), field(fields, "warc-date"), digest)
    out = []
    described = [("http-status", status.decode("utf-8", "replace"))]
    described += [(f"http-header-{name.lower()}", value) for name, value in http]
    described += [(f"source-{k.lower()}", v) for k, v in fields if k.lower().endswith("-digest")]
    if re.match(r"(text/(html|plain)|application/xhtml\+xml)\b|$", kind, re.I) and is_readable(body, http):
        text = plain_text(decode_body(body, http), kind).encode("utf-8", "replace")
        out.append(build_record("conversion", *about, "text/plain; charset=utf-8", text))
        described.append(("conversion-record", out[0]["record_id"]))
    block = "".join(f"{name}: {value}\r\n" for name, value in described).encode("utf-8", "replace")
    return [build_record("metadata", *about, "application/warc-fields", block), *out]


def derive_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records for every response in ``records(warc)``.

    ``warc`` holds one whole record per row; other columns are ignored.  A
    response that is neither HTML nor text, or compressed in a way that cannot
    be read, gets a metadata record only.  Very long ones are read whole.  Nulls,
    empty values, other record types and responses without an identifier give
    nothing.  Repeated responses give repeated derivatives.
    """

    @F.arrow_udf(f"array<struct<{DERIVED.replace(' string', ': string').replace(' binary', ': binary')}>>")
    def column(warcs: pa.Array) -> pa.Array:
        kind = pa.struct([(n, pa.binary() if n == "warc" else pa.string()) for n in (d.split()[0] for d in DERIVED.split(", "))])
        return pa.array([derive(w or b"") for w in warcs.to_pylist()], pa.list_(kind))

    return records.select(F.explode(column("warc")).alias("r")).select("r.*")
