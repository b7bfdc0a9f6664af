"""Derives WARC metadata and conversion records from response records.

Each HTML response gives two records that refer to it: ``metadata`` with what is known about
the capture, and ``conversion`` with its plain text. Both follow WARC 1.1.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNSEEN = re.compile(r"<(?:(!--)|(script|style|noscript|template|title)\b)", re.I)
_ENDS = {"!--": re.compile("-->")} | {
    name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "title")}
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|"
                    r"section|table|td|th|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-z!?][^>]*>", re.I)
_TITLE = re.compile(r"<title\b[^>]*>", re.I)
_HTML = re.compile(r"<html\b[^>]*>", re.I)
_LANGUAGE = re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
_ANCHOR = re.compile(r"<a\b", re.I)
_HREF = re.compile(r"\bhref\s*=\s*", re.I)
_VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>]+)")
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")

RECORD = ("record_id string, type string, refers_to string, target_uri string, date string, content_type string, "
          "block string, block_digest string, headers string")


def _seen(page: str) -> str:
    """The page without comments and elements that show no text; one that never ends takes the rest with it."""
    parts, at = [], 0
    while opened := _UNSEEN.search(page, at):
        parts.append(page[at:opened.start()])
        closed = _ENDS[(opened[1] or opened[2]).lower()].search(page, opened.end())
        if not closed:
            return "".join(parts)
        at = closed.end()
    return "".join(parts) + page[at:]


def _closed_part(page: str) -> int:
    """Where the last tag can end. Beyond it no search for a tag's end succeeds, so none should start there."""
    return page.rfind(">") + 1


def plain_text(page: str) -> str:
    """The visible text of a page, one line per block element, without blank lines."""
    text = _seen(page).replace("\n", " ")
    end = _closed_part(text)
    text = _TAG.sub("", _BREAK.sub("\n", text[:end])) + text[end:]
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def page_title(page: str) -> str:
    opened = _TITLE.search(page, 0, _closed_part(page))
    closed = _ENDS["title"].search(page, opened.end()) if opened else None
    return html.unescape(page[opened.end():closed.start()]) if closed else ""


def page_language(page: str) -> str:
    """The language that the html element states."""
    for tag in _HTML.finditer(page, 0, _closed_part(page)):
        if found := _LANGUAGE.findall(tag[0]):
            return found[-1]
    return ""


def page_links(page: str) -> list[str]:
    """Link targets in order of their first appearance. Every tag is searched once, up to its end."""
    links, at = {}, 0
    while anchor := _ANCHOR.search(page, at):
        at = page.find(">", anchor.end())
        at = len(page) if at < 0 else at
        for href in reversed(list(_HREF.finditer(page, anchor.end(), at))):
            if value := _VALUE.match(page, href.end()):
                links[_one_line(html.unescape(value[1] or value[2] or value[3] or ""))] = None
                at = max(at, value.end())
                break
    return list(links)


def sha1_digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _one_line(value: str) -> str:
    return " ".join(value.split())


def _record(kind: str, source: dict, content_type: str, block: str, more: dict) -> dict:
    data = block.encode("utf-8", "replace")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {source["record_id"]}')}>"
    digest = sha1_digest(data)
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source["record_id"],
               "WARC-Target-URI": source["target_uri"], "WARC-Date": source["date"], **more, "WARC-Block-Digest": digest,
               "Content-Type": content_type, "Content-Length": str(len(data))}
    lines = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in headers.items() if value)
    return {"record_id": record_id, "type": kind, "refers_to": source["record_id"], "target_uri": source["target_uri"],
            "date": source["date"], "content_type": content_type, "block": block, "block_digest": digest,
            "headers": f"WARC/1.1\r\n{lines}"}


def derive(source: dict) -> list[dict]:
    """The metadata and conversion records of one response record."""
    head, _, page = (source["block"] or "").partition("\r\n\r\n")
    status, *fields = head.split("\r\n")
    payload = source["payload_digest"] or sha1_digest(page.encode("utf-8", "replace"))
    about = [("source-status", status), *(("source-header", field) for field in fields), ("source-payload-digest", payload),
             ("title", page_title(page)), ("language", page_language(page)),
             *(("outlink", link) for link in page_links(page))]
    metadata = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in about if value)
    more = {"WARC-Source-Payload-Digest": payload}
    return [_record("metadata", source, "application/warc-fields", metadata, more),
            _record("conversion", source, "text/plain; charset=UTF-8", plain_text(page), more)]


def _derive_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORD.split(", ")]
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            records = [record for source in batch.slice(first, 500).to_pylist() for record in derive(source)]
            yield pa.RecordBatch.from_pylist(records, schema=pa.schema([(name, pa.string()) for name in names]))


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records, ``metadata`` and ``conversion``, for every response record.

    ``responses`` has the text columns ``record_id``, ``target_uri``, ``date``, ``block`` (HTTP
    head, blank line, page) and ``payload_digest``; others are ignored. The records name their
    source in ``refers_to``. The metadata block lists the source's status line and headers,
    payload digest, title, language and links; ``headers`` is the complete WARC head.

    Record ids depend on the source's id alone, so a repeated run gives the same records and a
    repeated row the same two again. A response without a payload digest gets it computed. A
    null or empty block gives an empty text; null fields are left out of the heads. A page takes
    time in proportion to its length, however broken its markup is.
    """
    return responses.select("record_id", "target_uri", "date", "block", "payload_digest").mapInArrow(_derive_all, RECORD)


def record_text(headers: Column, block: Column) -> Column:
    """A record as it stands in a WARC file."""
    return F.concat(headers, F.lit("\r\n"), block, F.lit("\r\n\r\n"))
