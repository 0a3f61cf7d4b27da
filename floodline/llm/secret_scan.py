"""Finding credentials in text, also where they are encoded.

A text is searched as it stands.  Then every encoded part of it is unwrapped:
percent-encoding, Unicode and hexadecimal escapes, base64, also over several
lines, and the compressed data that base64 may hold, however often it was
compressed.  Escapes are undone in the whole text at once, so a name and its
value stay together.  What comes out goes on a worklist and is searched
and unwrapped in turn, until nothing new comes out; a layer seen before is not
taken again.  What is found inside is reported at the place in the outermost
text that it came from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodline.llm.tables import prepare

#: Kinds in the order in which spans with the same start are listed, with the shortest match that counts.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Large compressed layers are read in windows of about this many bytes, cut between lines.
WINDOW = 16 << 20

_ESCAPED = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\x[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}(?=\s|$)")
_COMPRESSED = (b"\x1f\x8b", b"BZh", b"\xfd7zXZ\x00", b"\x78")
_BROKEN = (OSError, EOFError, ValueError, zlib.error, lzma.LZMAError)
_LINE_BREAK = re.compile(r"[ \t]*\r?\n[ \t]*")
_TEXT = re.compile(r"[^\x00-\x08\x0E-\x1F\x7F�]*")

Span = tuple[int, int, str]


def matches(text: str) -> list[Span]:
    """(start, end, kind) of the credentials that stand openly in a text, by start and kind."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _reader(start: bytes):
    """A decompressor for data that starts like this; None if it is not compressed."""
    make = {b"\x1f\x8b": lambda: zlib.decompressobj(31), b"BZ": bz2.BZ2Decompressor,
            b"\xfd7": lzma.LZMADecompressor}.get(start[:2], zlib.decompressobj if start[:1] == b"\x78" else None)
    try:
        return make() if make and make().decompress(start, 1) else None
    except _BROKEN:
        return None


def _decompressed(chunks: Iterator[bytes], reader) -> Iterator[bytes]:
    """What compressed data holds, a window at a time, as far as it can be read."""
    try:
        for chunk in chunks:
            more = True
            while more and not reader.eof:
                out = reader.decompress(chunk, WINDOW)
                if out:
                    yield out
                chunk = getattr(reader, "unconsumed_tail", b"")
                more = chunk or not getattr(reader, "needs_input", True)
        if hasattr(reader, "flush"):
            yield reader.flush()
    except _BROKEN:
        return


def _unpacked(data: bytes) -> Iterator[bytes] | None:
    """The innermost bytes of data that was compressed any number of times; None if it was not."""
    chunks, seen = iter([data]), set()
    while True:
        first = next(chunks, b"")
        chunks = chain([first], chunks)
        if (reader := _reader(first)) is None:
            return chunks if seen else None
        mark = hashlib.sha256(first).digest()
        if mark in seen:  # some compressed data holds itself
            return iter(())
        seen.add(mark)
        chunks = _decompressed(chunks, reader)


def _encoding(start: bytes) -> str:
    if start[:2] in (b"\xff\xfe", b"\xfe\xff"):
        return "utf-16"
    return "utf-16-le" if start[1:2] == b"\0" else "utf-16-be" if start[:1] == b"\0" else "utf-8"


def _opened(data: bytes) -> Iterator[str]:
    """The text that bytes hold, directly or compressed; several texts if it is very long."""
    chunks = _unpacked(data)
    if chunks is None:
        chunks, window = iter([data]), len(data)
    else:
        window = WINDOW
    first = next(chunks, b"")
    reader, text = codecs.getincrementaldecoder(_encoding(first))(), ""
    try:
        for chunk in chain([first], chunks):
            text += reader.decode(chunk)
            cut = text.rfind("\n") + 1  # no credential goes beyond a line
            if len(text) > window and cut:
                if _TEXT.fullmatch(text, 0, cut):
                    yield text[:cut]
                text = text[cut:]
        text += reader.decode(b"", True)
    except ValueError:
        return
    if text and _TEXT.fullmatch(text):
        yield text


def _unescaped(text: str) -> tuple[str, Callable[[int], int]]:
    """A text without its escapes, and a function from a place in it to the place in ``text``."""
    out: list[str] = []
    # From each place in ``inner_at`` on, places run in step with those from ``outer_at`` on.
    inner_at, outer_at = [0], [0]
    at = length = 0
    for m in _ESCAPED.finditer(text):
        out.append(text[at:m.start()])
        length += m.start() - at
        at = m.end()
        if m[0][:2] == "\\u":
            units = [int(m[0][k + 2:k + 6], 16) for k in range(0, len(m[0]), 6)]
            inner, width = b"".join(u.to_bytes(2, "big") for u in units).decode("utf-16-be", "replace"), 6
            lengths = [2 if ord(c) > 0xFFFF else 1 for c in inner]
        else:
            width = 3 if m[0][0] == "%" else 4
            inner = bytes(int(m[0][k - 2:k], 16) for k in range(width, len(m[0]) + 1, width)).decode("utf-8", "replace")
            lengths = [len(c.encode()) if c != "\ufffd" else 1 for c in inner]
        out.append(inner)
        place = m.start()
        for size in lengths:
            inner_at.append(length)
            outer_at.append(min(place, m.end() - 1))
            place += size * width
            length += 1
        inner_at.append(length)
        outer_at.append(at)
    out.append(text[at:])

    def outer(place: int) -> int:
        k = bisect_right(inner_at, place) - 1
        return outer_at[k] + place - inner_at[k]
    return "".join(out), outer


def _base64_blocks(text: str) -> Iterator[list[tuple[int, int]]]:
    """Base64 as lists of lines (start, end): lines that follow each other and have nothing else on them."""
    done = 0
    for m in _BASE64.finditer(text):
        if m.start() < done:
            continue
        block, done = [m.span()], m.end()
        while text[done - 1] != "=" and (gap := _LINE_BREAK.match(text, done)) and (
                more := _BASE64_LINE.match(text, gap.end())):
            block.append(more.span())
            done = more.end()
        yield block


def _decoded(text: str, lines: list[tuple[int, int]]) -> tuple[bytes, Iterator[str]]:
    code = "".join(text[a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(code[:len(code) - (len(code) % 4 == 1)] + "=" * (-len(code) % 4 % 3))
    except binascii.Error:
        return b"", iter(())
    return data, _opened(data)


def _readable(text: str, lines: list[tuple[int, int]], at: int, end: int) -> int:
    """Up to which of the lines from ``at`` to ``end`` base64 may go on: the first that turns it into no text."""
    reader, rest = codecs.getincrementaldecoder("utf-8")(), ""
    for k in range(at, end):
        rest += text[slice(*lines[k])].rstrip("=").replace("-", "+").replace("_", "/")
        whole = len(rest) // 4 * 4
        data, rest = base64.b64decode(rest[:whole]), rest[whole:]
        if k == at and data.startswith(_COMPRESSED):
            return end
        try:
            if not _TEXT.fullmatch(reader.decode(data)):
                return k
        except ValueError:
            return k
    return end


def _base64_parts(text: str) -> Iterator[tuple[list[tuple[int, int]], bytes, str]]:
    """The lines, bytes and text of each base64 part.

    Wrapped base64 has lines of one width, but for the first, which may begin
    after other text, and the last.  The line after them can be a plain word,
    so the part is tried with and without it, and then its first line alone.
    """
    for block in _base64_blocks(text):
        widths = [b - a for a, b in block]
        even = list(range(1, len(block) + 1))  # where the lines as wide as this one end
        for k in range(len(block) - 2, -1, -1):
            if widths[k] == widths[k + 1]:
                even[k] = even[k + 1]
        at = 0
        while at < len(block):
            end = even[at + 1] if at + 1 < len(block) and widths[at] <= widths[at + 1] else at + 1
            if end < len(block) and widths[end] < widths[end - 1]:
                end += 1
            end = _readable(text, block, at, end)
            for stop in dict.fromkeys((end, end - 1, at + 1)):
                data, texts = _decoded(text, block[at:stop]) if stop > at else (b"", iter(()))
                if (inner := next(texts, None)) is not None:
                    for part in chain([inner], texts):
                        yield block[at:stop], data, part
                    at = stop
                    break
            else:
                at += 1


def unwrap(text: str) -> Iterator[tuple[str, Callable[[int, int], tuple[int, int]]]]:
    """Decoded parts of a text, each with a function from a span in the part to the span in ``text``."""
    if ("%" in text or "\\" in text) and _ESCAPED.search(text):
        inner, outer = _unescaped(text)
        yield inner, lambda a, b, outer=outer: (outer(a), outer(b))
    for lines, data, inner in _base64_parts(text):
        if data != inner.encode():
            yield inner, lambda a, b, span=(lines[0][0], lines[-1][1]): span
            continue
        before, firsts = [0], [0]
        for char in inner:
            before.append(before[-1] + len(char.encode()))
        for a, b in lines:
            firsts.append(firsts[-1] + b - a)

        def within(a: int, b: int, before=before, firsts=firsts, lines=lines) -> tuple[int, int]:
            start, last = before[a] * 4 // 3, min(firsts[-1], -(-before[b] * 4 // 3)) - 1
            k, n = bisect_right(firsts, start) - 1, bisect_right(firsts, last) - 1
            return lines[k][0] + start - firsts[k], lines[n][0] + last - firsts[n] + 1
        yield inner, within


def scan(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, depth) of all credentials; depth 0 stands openly, others so many layers down."""
    found = [(*span, 0) for span in matches(text)]
    known = {span[:3] for span in found}
    seen = {hashlib.sha256(text.encode()).digest()}
    # One decoded part of each depth is held at a time.
    work = [(unwrap(text), lambda a, b: (a, b))]
    while work:
        parts, place = work[-1]
        inner, within = next(parts, (None, None))
        if inner is None:
            work.pop()
            continue
        mark = hashlib.sha256(inner.encode("utf-8", "surrogatepass")).digest()
        if mark in seen:
            continue
        seen.add(mark)

        def outermost(a: int, b: int, within=within, place=place) -> tuple[int, int]:
            return place(*within(a, b))
        for start, end, kind in matches(inner):
            span = (*outermost(start, end), kind)
            if span not in known:
                known.add(span)
                found.append((*span, len(work)))
        work.append((unwrap(inner), outermost))
    order = list(KINDS)
    return sorted(found, key=lambda s: (s[0], order.index(s[2]), s[1]))


SPANS = "array<struct<start:long,end:long,kind:string,depth:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()),
                                   ("depth", pa.int32())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[dict(zip(("start", "end", "kind", "depth"), s, strict=True)) for s in scan(text.as_py() or "")]
                 for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _ARROW_SPANS)], ["id", "spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credentials in every whole text: ``id_col`` and ``spans``, by start.

    A span has its ``start`` and exclusive ``end`` in characters, its ``kind``
    and its ``depth``.  NULL and empty texts have no spans; rows that share an
    id are searched each.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_scan, f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS}") \
        .withColumnRenamed("id", id_col)
