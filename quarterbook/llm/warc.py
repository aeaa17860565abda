"""Derivatives of archived web pages: metadata and plain-text records linked to their responses.

Each HTTP response of a crawl gives two WARC records. The metadata record
holds the response's headers, title and links as JSON; the conversion record
holds the page's text. Both name the response they refer to and carry its
address, date and digest. Chunked and compressed bodies are decoded first.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>", re.S | re.I)
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|blockquote|pre)\b[^>]*>", re.I)
TAGS = re.compile(r"<[a-zA-Z/!?][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
LINKS = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
FIELDS = ["source_id", "record_type", "record_id", "refers_to", "target_uri", "warc_date", "content_type",
          "source_digest", "block_digest", "content_length", "block"]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_response(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in their order, and body of an HTTP response."""
    head, _, body = message.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")
    pairs = [(name.strip(), value.strip()) for name, colon, value in (x.partition(":") for x in lines[1:]) if colon]
    return lines[0], pairs, body


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; of a damaged one, what precedes the damage."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            break
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def inflated(data: bytes) -> bytes:
    """Gzip members, a zlib stream or bare deflate data unpacked; of a damaged body, what precedes the damage."""
    whole = []
    bare = data[:2] != b"\x1f\x8b" and (data[:1] or b"\0")[0] & 15 != 8
    while data:
        stream, at = zlib.decompressobj(-15 if bare else 47), 0
        try:
            while at < len(data) and not stream.eof:
                whole.append(stream.decompress(data[at:at + 65536]))
                at += 65536
        except zlib.error:
            break
        data = stream.unused_data + data[at:] if stream.eof else b""
    return b"".join(whole)


def payload(headers: list[tuple[str, str]], body: bytes) -> tuple[bytes, bytes]:
    """The body without its transfer encoding, and the page in it without its content encoding.

    A page in an encoding other than gzip and deflate counts as empty.
    """
    named = lambda header: [part.strip().lower() for name, value in headers if name.lower() == header
                            for part in value.split(",")]
    transfer = named("transfer-encoding")
    if "chunked" in transfer:
        body = unchunked(body)
    if {"gzip", "x-gzip", "deflate"} & set(transfer):
        body = inflated(body)
    page = body
    for coding in reversed(named("content-encoding")):
        if coding in ("gzip", "x-gzip", "deflate"):
            page = inflated(page)
        elif coding not in ("", "identity"):
            page = b""
    return body, page


def plain_text(page: str) -> str:
    """Visible text, one line per block element."""
    text = html.unescape(TAGS.sub("", BREAKS.sub("\n", HIDDEN.sub(" ", page))))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def derive(record_id: str, message: bytes) -> list[tuple[str, str, str, str, bytes]]:
    """(record type, record id, content type, digest of the response's payload, block) of both derivatives."""
    status, headers, body = parse_response(message)
    body, content = payload(headers, body)
    kind = next((value for name, value in headers if name.lower() == "content-type"), "")
    named = CHARSET.search(kind)
    try:
        page = content.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    title = TITLE.search(page)
    links = [html.unescape(next(filter(None, found), "")) for found in LINKS.findall(HIDDEN.sub(" ", page))]
    facts = {"status": status, "headers": headers, "title": plain_text(title[1]) if title else None, "links": links}
    blocks = [("metadata", "application/json", json.dumps(facts, ensure_ascii=False)),
              ("conversion", "text/plain; charset=utf-8", plain_text(page))]
    own = lambda name: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {name}')}>"
    return [(name, own(name), mime, digest(body), block.encode("utf-8", "replace")) for name, mime, block in blocks]


def derivatives(responses: DataFrame) -> DataFrame:
    """Two rows per response: a metadata and a conversion record with the columns of ``FIELDS``.

    ``responses`` has source_id (bigint, carried along), record_id,
    target_uri, warc_date (string) and message (binary: the HTTP response as
    received). A null or empty message gives records without headers, links
    or text; null addresses and dates stay null. Record ids follow from the
    response's id, so a repeated run, or a repeated row, gives the same ones.
    Other columns are not read. An empty table gives an empty result.
    """
    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for source, record, uri, date, message in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    for name, own, mime, source_digest, block in derive(record or "", message or b""):
                        rows.append((source, name, own, record, uri, date, mime, source_digest, digest(block), len(block), block))
                yield pa.RecordBatch.from_pylist([dict(zip(FIELDS, row)) for row in rows], schema=schema)

    types = [pa.int64(), *[pa.string()] * 8, pa.int64(), pa.binary()]
    schema = pa.schema(list(zip(FIELDS, types)))
    rows = responses.select(F.col("source_id").cast("long"), "record_id", "target_uri", F.col("warc_date").cast("string"), "message")
    return rows.mapInArrow(built, ", ".join(f"{name} {kind}" for name, kind in zip(
        FIELDS, ["long", *["string"] * 8, "long", "binary"])))


def record_bytes(records: DataFrame) -> DataFrame:
    """(record_id, record): each derivative as the bytes of a WARC 1.1 record.

    The extension field WARC-Source-Payload-Digest holds the digest of the
    payload that the record was derived from.
    """
    fields = [("WARC-Type", "record_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
              ("WARC-Target-URI", "target_uri"), ("WARC-Date", "warc_date"), ("WARC-Block-Digest", "block_digest"),
              ("WARC-Source-Payload-Digest", "source_digest"),
              ("Content-Type", "content_type"), ("Content-Length", "content_length")]
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string"), F.lit("\r\n")) for name, column in fields]
    head = F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(line, F.lit("")) for line in lines), F.lit("\r\n"))
    return records.select("record_id", F.concat(F.encode(head, "UTF-8"), "block", F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
