"""Build WARC derivatives: metadata and plain-text conversion records of web responses."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DROPPED = re.compile(r"<!--.*?-->|<(script|style|noscript|template|head)\b.*?</\1\s*>", re.S | re.I)
BLOCK_TAG = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|main|pre|blockquote)\b[^>]*>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
BLANKS = re.compile(r"[^\S\n]+")
CHUNK = re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n")
# Content types that hold text; a response without a type is taken for text.
TEXT_TYPE = re.compile(r"\s*(?:$|text/|application/(?:[\w.-]+\+)?(?:xml|json|xhtml))", re.I)
RECORDS = ("key string, record_type string, record_id string, refers_to string, target_uri string, date string, "
           "source_headers map<string,string>, source_digest string, content_type string, block_digest string, content string")


def digest(block: bytes) -> str:
    """The digest as WARC headers state it: base-32 SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """HTTP headers, with lower-case names, and the body of a response.

    A block that does not start like an HTTP response is all body.
    """
    if not block.startswith(b"HTTP/"):
        return {}, block
    head, _, body = block.partition(b"\r\n\r\n")
    headers: dict[str, str] = {}
    for line in head.decode("latin-1").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return headers, body


def unpacked(headers: dict[str, str], body: bytes) -> bytes:
    """The body without its chunk sizes and compression; what cannot be unpacked stays as it is."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        parts, at = [], 0
        while (size := CHUNK.match(body, at)) and int(size[1], 16):
            parts.append(body[size.end():size.end() + int(size[1], 16)])
            at = size.end() + int(size[1], 16) + 2
        body = b"".join(parts) if size or parts else body
    for coding in reversed(headers.get("content-encoding", "").lower().replace(" ", "").split(",")):
        if coding in ("gzip", "x-gzip", "deflate"):
            for window in (47, -15):  # gzip or zlib by its header, else bare deflate
                try:
                    body = zlib.decompressobj(window).decompress(body)
                    break
                except zlib.error:
                    continue
    return body


def decoded(headers: dict[str, str], body: bytes) -> str:
    """The body as text, by the charset that its header or its first bytes name, else UTF-8."""
    named = CHARSET.search(headers.get("content-type", "")) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """The text that a reader sees, one line for each block of the page."""
    shown = TAG.sub("", BLOCK_TAG.sub("\n", DROPPED.sub(" ", page)))
    lines = (BLANKS.sub(" ", line).strip() for line in html.unescape(shown).split("\n"))
    return "\n".join(line for line in lines if line)


def page_fields(page: str) -> str:
    """Title and links as WARC fields, a line each."""
    one_line = lambda text: " ".join(html.unescape(text).split())
    title = TITLE.search(page)
    links = dict.fromkeys(one_line("".join(m)) for m in LINK.findall(page))
    return "".join(f"{name}: {value}\r\n" for name, value in
                   [("title", one_line(TAG.sub("", title[1])) if title else ""), *(("outlink", k) for k in links)] if value)


def derivatives(responses: DataFrame, key_col: str = "key") -> DataFrame:
    """Two records for each response: its metadata, and a conversion of its page to plain text.

    `responses` has a key, `record_id`, `target_uri`, `date` and `block`, the bytes
    of the HTTP response.  Both records refer to the response's id and carry its
    URI, date, HTTP headers and block digest beside a digest of their own.  Ids
    follow from the response's id, so reruns give the same records.  Chunked and
    compressed (gzip, deflate) bodies are unpacked.  A null or empty block and a
    body that is no text, such as an image, give records without content; a null record id stays null in
    `refers_to`.  Repeated responses give repeated records.
    """
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for key, source, uri, date, block in rows.itertuples(index=False):
                block = block or b""
                headers, body = split_response(block)
                readable = TEXT_TYPE.match(headers.get("content-type", ""))
                page = decoded(headers, unpacked(headers, body)) if readable else ""
                for kind, form, content in (("metadata", "application/warc-fields", page_fields(page)),
                                            ("conversion", "text/plain; charset=utf-8", plain_text(page))):
                    own = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {source} {key}")
                    out.append((key, kind, f"<urn:uuid:{own}>", source, uri, date, headers, digest(block), form,
                                digest(content.encode("utf-8", "replace")), content))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RECORDS.split(", ")])

    read = responses.select(F.col(key_col).cast("string").alias("key"), "record_id", "target_uri",
                            F.col("date").cast("string").alias("date"), F.col("block").cast("binary").alias("block"))
    made = read.mapInPandas(convert, RECORDS).withColumn("key", F.col("key").cast("long"))
    return made.withColumnRenamed("key", key_col)


def record_text() -> Column:
    """A derived record as it stands in a WARC file, without the blank lines that end it.

    HTTP headers and digest of the response follow as extension fields that begin with `X-Source-`.
    """
    sources = F.transform(F.map_entries(F.coalesce("source_headers", F.create_map())), lambda h: F.concat(
        F.lit("X-Source-"), h["key"], F.lit(": "), h["value"], F.lit("\r\n")))
    header = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    return F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.col("record_type")), header("WARC-Record-ID", F.col("record_id")),
        header("WARC-Refers-To", F.col("refers_to")), header("WARC-Target-URI", F.col("target_uri")),
        header("WARC-Date", F.col("date")), header("WARC-Block-Digest", F.col("block_digest")),
        header("X-Source-Block-Digest", F.col("source_digest")), F.array_join(sources, ""),
        header("Content-Type", F.col("content_type")),
        header("Content-Length", F.octet_length("content").cast("string")), F.lit("\r\n"), F.col("content"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files, one for each partition."""
    (records.select(record_text()).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
