"""Secrets in texts, also under layers of URL, Unicode, base64 and compressed encoding.

A worklist holds the text and every encoded run found in it.  Each layer is
scanned for secrets and for further encoded runs until nothing new appears; a
layer that was seen before is not opened again.  A secret found below the
surface is reported at the run of the text that it came from.
"""

from __future__ import annotations

import base64
import binascii
import re
import urllib.parse
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import map_rows

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
HEX_PROBE = re.compile(r"[0-9a-f]{8}")

# Runs that may be encoded: those without an encoded character are passed over, in one step however long they are.
PRINTABLE = re.compile(r"[!-~]+")
PERCENT = re.compile(r"%[0-9A-Fa-f]{2}")
ESCAPED = re.compile(r"(?:[!-\[\]-~]++|\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}))++")
ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")

NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})(?=[ \t]*(?:[\r\n]|\Z))")

Span = tuple[int, int, int]  # start, kind, end


def scan(text: str) -> Iterator[Span]:
    """Secrets in plain sight: leftmost matches of each kind that do not overlap."""
    for match in ASSIGN.finditer(text):
        if match.end(2) - match.start(2) >= 6:
            yield match.start(), 0, match.end()
    if "AKIA" in text:
        for match in ACCESS.finditer(text):
            if match.end() - match.start() >= 20:
                yield match.start(), 1, match.end()
    for match in HEX.finditer(text):
        yield match.start(), 2, match.end()


def _inflate(data: bytes, limit: int) -> bytes | None:
    """The content of gzip or zlib data, or None; at most ``limit`` bytes in one piece.

    What follows the compressed data is opened too if it is compressed, and kept as it is otherwise.
    """
    out = []
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        opener, rest, part = zlib.decompressobj(zlib.MAX_WBITS | 32), data, []
        try:
            while rest:
                part.append(opener.decompress(rest, limit))
                rest = opener.unconsumed_tail
            part.append(opener.flush())
        except zlib.error:
            break
        out += part
        data = opener.unused_data
    return b"".join([*out, data]) if out else None


def _opened(run: str) -> str | None:
    """What a base64 run holds, inflated if it is compressed; None if that is no text."""
    run = run.rstrip("=").translate({45: 43, 95: 47})
    try:
        data = base64.b64decode(run + "=" * (-len(run) % 4))
        inner = _inflate(data, 1 << 20)
        if inner is None and data[:2] in (b"\xff\xfe", b"\xfe\xff"):
            return data.decode("utf-16")
        text = data.decode("utf-8") if inner is None else inner.decode("utf-8", "replace")
        return text.replace("\0", "")  # what is left of plain letters in UTF-16
    except (binascii.Error, UnicodeDecodeError):
        return None


def _base64_runs(text: str) -> Iterator[tuple[int, int, str]]:
    """Base64 runs that hold text, as start, end and content.

    Lines of equal width and a shorter last one are one run, as encoders wrap
    their output.  If they make no text together, each line is a run.
    """
    at = 0
    while match := BASE64.search(text, at):
        lines, width, tail = [match.span()], len(match[0]), None
        while text[lines[-1][1] - 1] != "=" and (more := NEXT_LINE.match(text, lines[-1][1])):
            if len(more[1]) != width:
                tail = more.span(1) if len(more[1]) < width else None
                break
            lines.append(more.span(1))
        at = lines[-1][1]
        for block in ([*lines, tail] if tail else [], lines if len(lines) > 1 else []):
            if block and (decoded := _opened("".join(text[a:b] for a, b in block))):
                at = block[-1][1]
                yield block[0][0], at, decoded
                break
        else:
            for start, end in lines:
                if decoded := _opened(text[start:end]):
                    yield start, end, decoded


def unwrap(text: str) -> Iterator[tuple[int, int, str]]:
    """Encoded runs of ``text``, as start, end and what they decode to."""
    if "%" in text:
        for match in PRINTABLE.finditer(text):
            if PERCENT.search(match[0]):
                yield match.start(), match.end(), urllib.parse.unquote(match[0], errors="replace")
    if "\\" in text:
        for match in ESCAPED.finditer(text):
            if "\\" in match[0]:
                yield match.start(), match.end(), ESCAPE.sub(lambda m: chr(int(m[1] or m[2], 16)), match[0])
    yield from _base64_runs(text)


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Sorted spans found in plain sight, and those with the spans of all layers added."""
    base = sorted(scan(text or ""))
    found, seen = set(base), {text}
    work = [(start, end, inner) for start, end, inner in unwrap(text or "")]
    while work:
        start, end, layer = work.pop()
        if layer in seen:
            # The same content may stand at several places: report it at each, but open it once per place.
            if (start, end, layer) in seen:
                continue
        seen.update((layer, (start, end, layer)))
        found.update((start, kind, end) for _, kind, _ in scan(layer))
        work.extend((start, end, inner) for _, _, inner in unwrap(layer) if (start, end, inner) not in seen)
    return base, sorted(found)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Find the secrets of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``base`` (secrets in plain
    sight) and ``spans`` (these and the decoded ones), both arrays of ``kind``,
    ``start`` and ``end`` in characters, end exclusive, ordered by start and
    kind.  Null and empty texts have none.
    """
    span = "array<struct<kind:string,start:long,end:long>>"

    def rows(each: Iterator[dict]) -> Iterator[tuple]:
        for row in each:
            yield row["doc_id"], *([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans]
                                   for spans in find_secrets(row["text"]))

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                    rows, f"doc_id long, base {span}, spans {span}")
