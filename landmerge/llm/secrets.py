"""Find secrets in texts: marked values by pattern, keys and tokens by their structure.

Patterns find assigned passwords and tokens, cloud access keys and long hex
runs.  Beyond these, every long base64 or hex run is decoded and reported only
if its bytes have the structure of a private key or a signed token: nested
lengths that fit exactly, an algorithm in the token's header.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In the order in which spans with one start are listed; the first three are found by pattern.
KINDS = ["assign", "access", "hex", "key", "token"]

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: The body of an armoured key, or a run of base64 (either alphabet) or hex on its own.
#: Inside a quoted string, as in JSON, the body's line breaks and slashes may be escaped.
ARMOUR = re.compile(r"-----BEGIN [A-Z0-9 ]+-----([A-Za-z0-9+/=\s]*(?:\\+[nr/][A-Za-z0-9+/=\s]*)*)-----END [A-Z0-9 ]+-----")
#: Armoured keys with header lines: their label, the headers and the body.
HEADED = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY[A-Z ]*)-----\s*((?:[A-Z][A-Za-z-]+: .*\s+)*)([A-Za-z0-9+/=\s]+)-----END \1-----")
#: Full lines of base64 and a last one, as a key without its armour has them.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/]{60,76}[ \t]*\r?\n[ \t]*)+[A-Za-z0-9+/]+={0,2}")
#: Starts of encoded keys inside longer runs, as after a path.
INSIDE = re.compile(r"/(?=MI[A-Za-z0-9]|b3BlbnNzaC1rZXkt)")
ESCAPED = re.compile(r"\\+[nr]?|\s+")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
OPENSSH = b"openssh-key-v1\0"
#: Object identifiers under which keys are encrypted with a password.
PASSWORD_SCHEMES = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def decoded(text: str) -> list[bytes]:
    """What a run of hex or base64 characters may stand for."""
    text = ESCAPED.sub("", text).removeprefix("0x")
    found = []
    if re.fullmatch(r"[0-9A-Fa-f]+", text) and len(text) % 2 == 0:
        found.append(bytes.fromhex(text))
    plain = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        found.append(base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True))
    except (binascii.Error, ValueError):
        pass
    return found


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged elements that fill ``data`` exactly, or None if their lengths do not fit."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length > 127:
            width = length & 127
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: one sequence that starts with a small version number and holds key parts."""
    if data.startswith(OPENSSH):
        at, fields = len(OPENSSH), 0
        while at + 4 <= len(data) and fields < 3:
            at += 4 + int.from_bytes(data[at : at + 4], "big")
            fields += 1
        return fields == 3 and at + 4 <= len(data)
    if data[:1] != b"\x30":
        return False
    outer = elements(data)
    if not outer or len(outer) != 1:
        return False
    parts = elements(outer[0][1])
    if parts and [tag for tag, _ in parts] == [0x30, 4]:
        scheme = elements(parts[0][1])
        return bool(scheme) and scheme[0][0] == 6 and scheme[0][1].startswith(PASSWORD_SCHEMES)
    if not parts or len(parts) < 3 or parts[0][0] != 2 or parts[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in parts]
    numbers = len(parts) >= 6 and set(tags[:6]) == {2}
    wrapped = tags[1:3] == [0x30, 4] and bool(elements(parts[1][1]))
    return numbers or wrapped or tags[1] == 4


def is_headed_key(label: str, headers: str, body: str) -> bool:
    """Whether an armoured block with header lines holds a private key.

    That of a PGP key starts with the packet of a secret key.  An older
    encrypted key says so in its headers and fills whole cipher blocks.
    """
    data = decoded(re.sub(r"\n=[A-Za-z0-9+/]{4}\s*\Z", "", body))
    if not data or not data[-1]:
        return False
    first = data[-1][0]
    if label.startswith("PGP"):
        return first & 0x80 > 0 and (first & 0x3F if first & 0x40 else (first & 0x3C) >> 2) == 5
    return "ENCRYPTED" in headers and len(data[-1]) % 8 == 0


def _keys(text: str) -> list[tuple[int, int]]:
    """Places of private keys: armoured ones first, then those that stand alone."""
    found: list[tuple[int, int]] = []
    if "-----BEGIN" in text:
        found += [m.span() for m in ARMOUR.finditer(text) if any(map(is_private_key, decoded(m[1])))]
        found += [m.span() for m in HEADED.finditer(text) if m.span() not in found and is_headed_key(*m.groups())]
    for pattern in (WRAPPED, ENCODED):
        for m in pattern.finditer(text):
            starts = [m.start(), *(m.start() + inner.end() for inner in INSIDE.finditer(m[0]))]
            for start in starts:
                if any(a <= start < b for a, b in found):
                    break
                if any(map(is_private_key, decoded(text[start : m.end()]))):
                    found.append((start, m.end()))
                    break
    return found


def is_signed_token(text: str) -> bool:
    """Whether the first two of three dotted parts decode to objects and the first names an algorithm."""
    try:
        header, body = (json.loads(decoded(part)[-1]) for part in text.split(".")[:2])
    except (ValueError, IndexError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(body, dict) and isinstance(header.get("alg"), str)


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret in code points, sorted; ``kind`` is a place in KINDS."""
    text = text or ""
    found = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(a, 3, b) for a, b in _keys(text)]
    if "eyJ" in text:
        found += [(m.start(), 4, m.end()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found)


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redacted(text: str, mark: str = "[{}]") -> str:
    """The text with each secret, or run of overlapping ones, replaced by the kind of the first."""
    parts, at = [], 0
    for start, kind, end in secret_spans(text):
        if start >= at:
            parts += [text[at:start], mark.format(KINDS[kind])]
        at = max(at, end)
    return "".join([*parts, text[at:]])


SCANNED = "n_assign BIGINT, n_access BIGINT, n_hex BIGINT, base_sha256 STRING, spans STRING"


def _scan() -> Callable:
    @F.pandas_udf(SCANNED)
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for spans in map(secret_spans, texts):
                base = [x for x in spans if x[1] < 3]
                counts = [sum(x[1] == kind for x in base) for kind in range(3)]
                rows.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return each


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its id, counts by pattern, a digest of the spans found by pattern, and all spans.

    Null and empty texts have no spans.  Repeated rows are scanned as they are.
    """
    return docs.select("doc_id", _scan()("text").alias("s")).select("doc_id", "s.*")


def without_secrets(text: Column) -> Column:
    """The text with its secrets replaced by marks; null stays null."""

    @F.pandas_udf("string")
    def each(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return each(text)
