"""Secrets in text: fixed patterns, and values in a credential context that are hard to guess.

Patterns find assignments, access keys and long hexadecimal strings. Beside them, a value
that follows a credential word ("pwd", "passphrase", "bearer", ...) is reported if a person
could hardly have chosen it: the cheapest way to guess it is found by dynamic programming
over segments that are common words, dates, repeats, keyboard walks or brute force. The
scheme of an HTTP credential ("Bearer", "Basic", "Token") may stand before the value, and
"bearer" needs no colon. As ordinary words often follow all of these ("the private key is
required"), a value in context counts only if it has a digit or a capital after a small letter.

Spans are in code points, end exclusive. Null and empty texts have none. A pattern's
matches do not overlap each other; ``context`` spans never overlap a pattern's span.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcheck.llm.texts import Taken, Texts, map_texts

KINDS = ("assign", "access", "hex", "context")
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_WORDS = r"(?:pass(?:phrase|code)?|pwd|pin|credentials?|bearer|auth(?:orization)?|(?:private|access|client|encryption)[_ -]?key)"
_VALUE = r"""([^\s"']{6,})"""
_NO_WORD = r"""(?=[^\s"']*(?-i:[0-9]|[a-z][A-Z]))"""


def _context(looks: str) -> str:
    """Pattern of a credential word and its value, which ``looks`` like that too."""
    schemed, plain = rf"""\s+["']?{looks}{_VALUE}""", f"{looks}{_VALUE}"
    return rf"""(?:{_WORDS}["']?\x20*(?:[:=]|\x20is\x20)\x20*["']?(?:(?:bearer|basic|token){schemed}|{plain})|bearer{schemed})"""


LEAST_GUESSES = 9.0  # powers of ten from which a value in context counts as a secret
_PATTERNS = {
    "assign": re.compile(ASSIGN, re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    "context": re.compile(r"(?<![a-z])" + _context(_NO_WORD), re.I | re.A),
}
# Texts worth a closer look, as one linear scan over a whole column.
_HINT = f"(?i:{ASSIGN}|{_context('')})|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}"

# Words that people build passwords from, most common first.
COMMON_WORDS = (
    "password pass admin love welcome login master dragon monkey secret letmein shadow sunshine princess football baseball "
    "hello freedom whatever trust michael jordan summer winter spring autumn test guest user root super killer star computer "
    "internet server change default temp demo access database company hunter tiger soccer hockey charlie jennifer thomas "
    "robert daniel george orange banana cheese coffee silver golden purple flower happy lucky angel money good home the and you me"
).split()
_RANK = {word: i + 1 for i, word in enumerate(COMMON_WORDS)}
_LONGEST = max(map(len, COMMON_WORDS))
_PLAIN = str.maketrans("@4031$57!", "aaoeissti")
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_KEYS = {key: (x + y / 2, y) for y, row in enumerate(_KEY_ROWS) for x, key in enumerate(row)}
_DATE = re.compile(r"(?:19|20)\d\d|(?:0?[1-9]|[12]\d|3[01])(?:0?[1-9]|1[0-2])(?:19|20)\d\d|(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])")


def _near(a: str, b: str) -> bool:
    """Whether two keys are neighbours on the keyboard."""
    if a not in _KEYS or b not in _KEYS or a == b:
        return False
    (x, y), (u, v) = _KEYS[a], _KEYS[b]
    return abs(x - u) <= 1 and abs(y - v) <= 1


def _brute(character: str) -> float:
    """Powers of ten for one character tried blindly."""
    return 1.0 if character.isdigit() else math.log10(26) if character.isalpha() else math.log10(33)


def _segments(value: str, end: int, walk: int, repeat: int) -> Iterator[tuple[int, float]]:
    """Begin and cost of every segment that ends before ``end``.

    ``walk`` and ``repeat`` are where the keyboard walk and the run of one character that
    reach ``end`` began.
    """
    yield end - 1, _brute(value[end - 1])
    for begin in range(max(0, end - _LONGEST), end - 1):
        piece = value[begin:end]
        lower = piece.lower()
        for word, extra in ((lower, 0.0), (lower.translate(_PLAIN), 0.5)):
            if word in _RANK:
                yield begin, math.log10(_RANK[word]) + extra + 0.3 * (piece != lower)
        if end - begin in (4, 6, 7, 8) and _DATE.fullmatch(piece):
            yield begin, math.log10(200 if end - begin == 4 else 73000)
    if end - walk >= 3:
        yield walk, math.log10(len(_KEYS) * 6 * (end - walk))
    if end - repeat >= 3:
        yield repeat, _brute(value[repeat]) + math.log10(end - repeat)


def guesses(value: str) -> float:
    """Powers of ten of the guesses that the cheapest segmentation of ``value`` needs."""
    best, walk, repeat = [0.0], 0, 0
    for end in range(1, len(value) + 1):
        if end > 1:
            a, b = value[end - 2].lower(), value[end - 1].lower()
            walk = walk if _near(a, b) else end - 1
            repeat = repeat if value[end - 2] == value[end - 1] else end - 1
        best.append(min(best[begin] + cost + 0.1 * (begin > 0) for begin, cost in _segments(value, end, walk, repeat)))
    return best[-1]


def secrets_of(text: str) -> list[tuple[int, int, int, float]]:
    """(start, number of the kind, end, guesses) of every secret, in order."""
    found = []
    for number, kind in enumerate(KINDS):
        taken = Taken((start, end) for start, _, end, _ in found) if kind == "context" else None
        for match in _PATTERNS[kind].finditer(text):
            value = match[match.lastindex or 0]
            if kind == "assign" and len(value) < 6:
                continue
            if taken and taken.overlaps(*match.span()):
                continue
            cost = guesses(value)
            if kind != "context" or cost >= LEAST_GUESSES:
                found.append((match.start(), number, match.end(), cost))
    return sorted(found)


def _joined(found: list[tuple[int, int, int, float]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in found)


def _suspects(texts: Texts) -> list[list[tuple[int, int, int, float]]]:
    column = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(texts.offsets.tobytes()), pa.py_buffer(texts.data)])
    out: list[list[tuple[int, int, int, float]]] = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(pc.match_substring_regex(column, _HINT).to_numpy(zero_copy_only=False)):
        out[i] = secrets_of(texts.text(i))
    return out


def scan(docs: DataFrame, keep: dict[str, Column | str], text: str = "text") -> DataFrame:
    """Return ``keep`` with counts per kind, all spans, a digest of the patterns' spans, and the hardest value's guesses."""

    def work(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        found = _suspects(texts)
        counts = [np.array([sum(s[1] == k for s in own) for own in found], dtype=np.int64) for k in range(len(KINDS))]
        fixed = [_joined([s for s in own if KINDS[s[1]] != "context"]) for own in found]
        return {
            **{f"n_{kind}": count for kind, count in zip(KINDS, counts)},
            "base_sha256": pa.array([hashlib.sha256(f.encode()).hexdigest() for f in fixed], pa.string()),
            "spans": pa.array([_joined(own) for own in found], pa.string()),
            "most_guesses": np.array([max((s[3] for s in own), default=0.0) for own in found]),
        }

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_texts(docs, keep, work, f"{counts}, base_sha256 string, spans string, most_guesses double", text)


def redacted(docs: DataFrame, keep: dict[str, Column | str], text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Return ``keep`` and ``text`` with every secret replaced by ``mark``; null texts stay null."""

    def clean(text: str, found: list[tuple[int, int, int, float]]) -> str:
        parts, at = [], 0
        for start, _, end, _ in found:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def work(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        return {"text": pa.array([clean(texts.text(i), found) for i, found in enumerate(_suspects(texts))], pa.string())}

    cleaned = map_texts(docs, {**keep, "_missing": F.col(text).isNull()}, work, "text string", text)
    return cleaned.withColumn("text", F.when(~F.col("_missing"), F.col("text"))).drop("_missing")
