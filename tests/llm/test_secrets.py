"""All credentials here are made up for the tests."""

import base64
import gzip
import re
import time
import zlib
from urllib.parse import quote

import pytest

from rows import documents
from theftstar.llm import secrets

KEY = "AKIA" + "MADEUPKEY0123456"
ASSIGN = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain(text):
    """Base spans by the plain statement: match greedily, then drop short matches."""
    out = [("assign", m.start(), m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 12]
    out += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return out + [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]


def test_base_spans():
    texts = ["", f"é {KEY}, {KEY}x", "PassWord: 'abcdefabcdefabcdef'", "password=token:abcdefghijklmnopq",
             "toKen=short toKen \" = 0123456789abcdef", "AKIA" * 9, "0123456789abcde 0123456789abcdef0", "a" * 100_000]
    for text in texts:
        base, every = secrets.find_secrets(text)
        assert sorted(base) == sorted(plain(text))
        assert set(base) <= set(every)


def test_nested_layers_map_to_their_place():
    b64 = lambda x: base64.b64encode(x).decode()
    inner = f"see password={'q' * 14} é {KEY}"
    for coded in (b64(inner.encode()), b64(gzip.compress(inner.encode())), b64(quote(b64(inner.encode())).encode())):
        text = f"ü before {coded} after"
        base, every = secrets.find_secrets(text)
        where = (text.index(coded), text.index(coded) + len(coded.rstrip("=")))
        assert {("assign", *where), ("access", *where)} <= set(every) - set(base)
    coded = "".join(f"%{b:02X}" for b in KEY.encode())
    assert ("access", 2, 2 + len(coded)) in secrets.find_secrets(f"é {coded} x")[1]
    coded = "".join(f"\\u{ord(c):04x}" for c in KEY)
    assert secrets.find_secrets(f"{coded} x")[1] == [("access", 0, len(coded))]


B64 = lambda data: base64.b64encode(data).decode()
FILLER = bytes(range(32, 127)) * 3


@pytest.mark.parametrize("coded", [
    base64.encodebytes(b"x" * 45 + KEY.encode() + FILLER).decode(),
    "https://example.com/cb/" + B64(b"to " + KEY.encode()),
    "https://example.com/cb/" + B64(gzip.compress(KEY.encode())),
    B64(b"\x1b[31m " + KEY.encode() + b" \x00\x01"),
    B64(f"key {KEY} é".encode("utf-16")),
    B64(f"key {KEY}".encode("utf-16-be")),
    B64(gzip.compress(b"first") + gzip.compress(KEY.encode())),
    quote(gzip.compress(FILLER + KEY.encode())),
    quote(zlib.compress(FILLER + KEY.encode(), 9)),
    B64(gzip.compress(bytes(70 << 20) + KEY.encode())),
], ids=["wrapped", "path", "packed in a path", "control characters", "utf-16", "utf-16-be", "second member",
        "url bytes", "zlib url bytes", "large"])
def test_encoded_keys_are_found(coded):
    for text in (coded, f"ü see {coded}\nthe end"):
        base, every = secrets.find_secrets(text)
        assert not base and {kind for kind, _, _ in every} == {"access"}
        assert all(text.index(coded[:4]) <= a < b <= len(text) for _, a, b in every)


def test_clean_texts_stay_clean():
    for text in ("supercalifragilisticexpialidocious/and/other/long-words", B64(FILLER), "x^2 + y^2 is 50% of it",
                 "\n".join(["word" * 8] * 50)):
        assert secrets.find_secrets(text) == ([], [])


def test_repeated_encoding_takes_linear_time():
    for start, again, last in (("%", "25", "41"), ("\\", "u005c", "u0041"), ("&", "#38;", "#65;")):
        text, began = start + again * 40_000 + last + KEY[1:], time.monotonic()
        assert ("access", 0, len(text)) in secrets.find_secrets(text)[1]
        assert time.monotonic() - began < 5


def test_odd_layers_end():
    for text in ("%" * 999, "%25" * 500 + "41", "\\u{ffffff}&#9999999;\\ud83d", "%ff%fe" + "A" * 5000):
        secrets.find_secrets(text)


def test_columns(spark):
    docs = documents(spark, [None, "", f"a {KEY} b {KEY}", "clean"])
    got = docs.select(secrets.secret_spans()("text").alias("s"), secrets.redacted()("text").alias("t")).collect()
    assert [r.t for r in got] == [None, "", "a [secret] b [secret]", "clean"]
    assert [len(r.s.base) for r in got] == [0, 0, 2, 0]
    assert documents(spark, []).select(secrets.secret_spans()("text")).count() == 0
