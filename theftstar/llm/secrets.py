"""Find credentials in texts, also where they are encoded.

A worklist starts with the text itself. Every layer is scanned for credentials,
and each URL-encoded, escaped, base64 or compressed part of it becomes a
further layer, until none is new. Layers remember where each of their characters
came from, so a credential found inside one is reported at its place in the text.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_KEYWORD = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#([0-9]{1,7});|&#[xX]([0-9A-Fa-f]{1,6});")
#: Escapes of the sign that starts an escape, as repeated encoding leaves them: %252541, \\u005cu0041, &#38;#65;
_CHAINS = ((re.compile(r"%(?:25)+(?=[0-9A-Fa-f]{2})"), "%"),
           (re.compile(r"\\(?:u005[cC]|x5[cC])+(?=[ux])"), "\\"),
           (re.compile(r"&(?:#38;)+(?=#)"), "&"))

#: The shortest credential has 16 characters, which take 22 characters of base64. Lines of nothing else go on with it.
_BASE64 = re.compile(r"""[A-Za-z0-9+/_-]{22,}+(?:\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++(?==*["'<]?[\x20\t]*(?:[\r\n]|\Z)))*""")
_BREAKS = re.compile(r"[\r\n\x20\t]+")
_STANDARD = str.maketrans("-_", "+/")

#: Compressed bytes as URLs carry them: escapes beyond ASCII between letters that need none.
_HIGH_ESCAPE = re.compile(r"%[89A-Fa-f][0-9A-Fa-f]")
_URL_BYTES = re.compile(r"(?:%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~/+-])++")

#: First bytes of gzip, zlib, bzip2, xz and Zstandard streams.
_PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00|\x28\xb5\x2f\xfd")
_READABLE = re.compile(rb"[\x20-\x7e]{16}")

#: Unpacked content is searched in windows of about this many bytes, each of which repeats the end of the one before.
WINDOW = 4 << 20
OVERLAP = 1 << 18
_FEED = 1 << 16

_SPAN = "array<struct<kind: string, start: int, end: int>>"
RESULT = f"base {_SPAN}, all {_SPAN}"

Span = tuple[str, int, int]


def scan(text: str) -> Iterator[Span]:
    """Credentials that stand in a text as it is."""
    if _KEYWORD.search(text):
        for m in _ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 12:
                yield "assign", m.start(), m.end()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


class Layer:
    """A text with the place in the document that each of its characters came from."""

    def __init__(self, text: str, starts: np.ndarray, ends: np.ndarray, data: bytes = b""):
        self.text, self.starts, self.ends, self.data = text, starts, ends, data

    def key(self) -> bytes:
        return xxhash.xxh3_128_digest(self.data or self.text.encode("utf-8", "surrogatepass"))

    def spliced(self, parts: list[tuple[int, int, str, list[int]]]) -> Layer:
        """The layer with text[a:b] replaced for each part (a, b, new, cuts).

        Character i of the new text came from text[a + cuts[i]:a + cuts[i + 1]].
        """
        text, starts, ends, done = [], [], [], 0
        for a, b, new, cuts in parts:
            text += [self.text[done:a], new]
            cuts = a + np.array(cuts, np.int64)
            starts += [self.starts[done:a], self.starts[cuts[:-1]]]
            ends += [self.ends[done:a], self.ends[cuts[1:] - 1]]
            done = b
        return Layer("".join([*text, self.text[done:]]), np.concatenate([*starts, self.starts[done:]]),
                     np.concatenate([*ends, self.ends[done:]]))

    def inner(self, a: int, b: int, data: bytes) -> Layer:
        """Bytes unpacked from text[a:b], all of which counts as their place.

        Zero bytes are left out of the text, so that UTF-16 reads like ASCII.
        """
        text = data.replace(b"\0", b"").decode("utf-8", "surrogateescape")
        return Layer(text, np.broadcast_to(self.starts[a], len(text)), np.broadcast_to(self.ends[b - 1], len(text)), data)


def _percent_parts(text: str) -> list[tuple[int, int, str, list[int]]]:
    parts = []
    for m in _PERCENT.finditer(text):
        new = bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "surrogateescape")
        sizes = [3 * len(c.encode("utf-8", "surrogateescape")) for c in new]
        parts.append((m.start(), m.end(), new, [0, *np.cumsum(sizes).tolist()]))
    return parts


def _escape_parts(text: str) -> list[tuple[int, int, str, list[int]]]:
    parts = []
    for m in _ESCAPE.finditer(text):
        code = int(m[4]) if m[4] else int(next(x for x in m.groups() if x), 16)
        if code < 0x110000:
            parts.append((m.start(), m.end(), chr(code), [0, m.end() - m.start()]))
    return parts


def _content(data: bytes, at: int) -> Iterator[bytes]:
    """The content of the compressed stream that starts at a byte, in pieces; a broken stream ends early."""
    try:
        if data[at] == 0x28:
            with zstandard.ZstdDecompressor().stream_reader(memoryview(data)[at:]) as stream:
                while piece := stream.read(_FEED):
                    yield piece
            return
        tool = {0x42: bz2.BZ2Decompressor, 0xFD: lzma.LZMADecompressor}.get(data[at], lambda: zlib.decompressobj(47))()
        for first in range(at, len(data), _FEED):
            rest, piece = data[first:first + _FEED], None
            while rest or piece is None or len(piece) == _FEED:
                piece = tool.decompress(rest, _FEED)
                yield piece
                if tool.eof:
                    return
                rest = getattr(tool, "unconsumed_tail", b"")
    except (zlib.error, OSError, EOFError, ValueError, lzma.LZMAError, zstandard.ZstdError):
        return


def _windows(pieces: Iterator[bytes]) -> Iterator[bytes]:
    window, fresh = bytearray(), 0
    for piece in pieces:
        window += piece
        fresh += len(piece)
        if fresh >= WINDOW:
            yield bytes(window)
            del window[:-OVERLAP]
            fresh = 0
    if fresh:
        yield bytes(window)


def _decoded(coded: str) -> Iterator[bytes]:
    """What base64 stands for, read from each of its first four characters: it may follow others, as in a path."""
    coded = _BREAKS.sub("", coded).translate(_STANDARD)
    for first in range(4):
        part = coded[first:]
        part = part[:-1] if len(part) % 4 == 1 else part
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        if _PACKED.search(data) or _READABLE.search(data.replace(b"\0", b"")):
            yield data


def inner_layers(layer: Layer) -> Iterator[Layer]:
    """What the encoded parts of a layer stand for."""
    text = layer.text
    for m in _PACKED.finditer(layer.data):
        for window in _windows(_content(layer.data, m.start())):
            yield layer.inner(0, len(text), window)
    for chain, sign in _CHAINS:
        if parts := [(m.start(), m.end(), sign, [0, m.end() - m.start()]) for m in chain.finditer(text)]:
            yield layer.spliced(parts)
            break
    else:
        if "%" in text and (parts := _percent_parts(text)):
            yield layer.spliced(parts)
        if ("\\" in text or "&#" in text) and (parts := _escape_parts(text)):
            yield layer.spliced(parts)
    if _HIGH_ESCAPE.search(text):
        for m in _URL_BYTES.finditer(text):
            if "%" in m[0] and _PACKED.search(data := unquote_to_bytes(m[0].replace("+", " "))):
                yield layer.inner(m.start(), m.end(), data)
    for m in _BASE64.finditer(text):
        for data in _decoded(m[0]):
            yield layer.inner(m.start(), m.end(), data)


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Spans found in the text itself, and those with the ones in its encoded parts.

    Spans are (kind, start, end) in characters, sorted by start, kind and end. A
    null text has none. A layer seen before is not searched again, so parts that
    decode to each other end. Compressed content of any size is searched, in windows.
    """
    order = lambda span: (span[1], KINDS.index(span[0]), span[2])
    text = text or ""
    base = sorted(scan(text), key=order)
    if not ("%" in text or "\\" in text or "&#" in text or _BASE64.search(text)):
        return base, base
    places = np.arange(len(text) + 1)
    whole = Layer(text, places[:-1], places[1:])
    work, seen, found = [inner_layers(whole)], {whole.key()}, set(base)
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif (key := layer.key()) not in seen:
            seen.add(key)
            found |= {(kind, int(layer.starts[a]), int(layer.ends[b - 1])) for kind, a, b in scan(layer.text)}
            work.append(inner_layers(layer))
    return base, sorted(found, key=order)


def _spans(found: list[list[Span]]) -> pa.Array:
    flat = [span for spans in found for span in spans]
    kinds, starts, ends = zip(*flat) if flat else ((), (), ())
    values = pa.StructArray.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
        ["kind", "start", "end"])
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), values)


def _find_all(texts: pa.Array) -> pa.Array:
    base, every = zip(*(find_secrets(t.as_py()) for t in texts)) if len(texts) else ((), ())
    return pa.StructArray.from_arrays([_spans(base), _spans(every)], ["base", "all"])


def _redact_all(texts: pa.Array, mark: str) -> pa.Array:
    out = []
    for text in texts.to_pylist():
        spans, pieces, done = find_secrets(text)[1], [], 0
        for _, a, b in spans:
            if a >= done:
                pieces += [text[done:a], mark]
            done = max(done, b)
        out.append("".join([*pieces, text[done:]]) if spans else text)
    return pa.array(out, pa.string())


def secret_spans():
    """A function of a text column that gives the spans of ``find_secrets`` as RESULT structs."""
    return F.arrow_udf(_find_all, RESULT).asNondeterministic()


def redacted(mark: str = "[secret]"):
    """A function of a text column that puts a mark in place of every credential; null stays null."""
    return F.arrow_udf(lambda texts: _redact_all(texts, mark), "string").asNondeterministic()
