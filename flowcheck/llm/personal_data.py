"""Personal data in text: fixed patterns, and a character tagger that learns from them.

Patterns find e-mail addresses, IP addresses, card numbers (with their check digit) and
international phone numbers. A small bidirectional LSTM with CRF transitions is trained on
texts in which these spans are labelled; it adds spans that look alike but break a pattern's
rules, such as a phone number without its plus sign.

The tagger reads overlapping windows over whole texts. Every span must hold a digit or an
at sign, so windows without either are skipped, which changes no result. Each character
takes the tag of the window in whose middle it lies; runs of one tag across all windows of a
text then become spans, unless they touch a pattern's span.

Spans are in code points, end exclusive. Null and empty texts have none. If the texts to
learn from hold no labelled span, only the patterns apply.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcheck.llm.texts import Taken, Texts, map_texts, mix

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
UNITS = 10
LABELLED_WINDOWS = 600  # windows to learn from for each kind of labelled span, at most about this many,
PLAIN_WINDOWS = 2000  # and windows without any; both are drawn by hash from the whole texts of all documents
EPOCHS = 6
SHORTEST = 7  # characters of a span that only the tagger finds

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Signs that stand for themselves; letters, capitals, digits, white space and the rest each share a class.
_SIGNS = "@.+-()_%:/,"
_CLASSES = np.full(256, 1, dtype=np.int64)
_CLASSES[ord("a") : ord("z") + 1] = 2
_CLASSES[128:] = 2
_CLASSES[ord("A") : ord("Z") + 1] = 3
_CLASSES[ord("0") : ord("9") + 1] = 4
_CLASSES[[9, 10, 11, 12, 13, 32]] = 5
for _i, _sign in enumerate(_SIGNS):
    _CLASSES[ord(_sign)] = 6 + _i
CLASS_COUNT = 6 + len(_SIGNS)  # class 0 is beyond the end of a text
_TELLING = np.zeros(256, dtype=bool)
_TELLING[ord("0") : ord("9") + 1] = True
_TELLING[ord("@")] = True


def _luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else (2 * int(d) - 9 * (d > "4")) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(number of the kind, start, end) of every pattern match, by kind and start."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((0, start, free))
        at = text.find("@", max(free, at + 1))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((3, *match.span()))
    return found


def _windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows with a digit or an at sign: their documents, byte positions and character classes."""
    telling = np.flatnonzero(_TELLING[texts.data])
    document = np.searchsorted(texts.offsets, telling, "right") - 1
    cell = (telling - texts.offsets[document]) // STRIDE
    keys = np.unique(np.concatenate([document << 32 | cell, document << 32 | np.maximum(cell - 1, 0)]))
    document, cell = keys >> 32, keys & 0xFFFFFFFF
    places = (texts.offsets[document] + cell * STRIDE)[:, None] + np.arange(WINDOW)
    inside = places < texts.offsets[document + 1][:, None]
    places = np.where(inside, places, len(texts.data))
    classes = np.append(_CLASSES[texts.data], 0)[places]
    return document, places, classes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class CharacterTagger:
    """Bidirectional LSTM over character classes with CRF transitions between tags.

    Arrays lead with the direction: ``inputs`` 2 x classes x 4 units, ``hidden`` 2 x units x
    4 units, ``output`` 2 x units x tags. Tag 0 is "no personal data".
    """

    inputs: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transition: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 5) -> "CharacterTagger":
        random, tags = np.random.default_rng(seed), len(KINDS) + 1
        made = cls(
            random.normal(0, 0.3, (2, CLASS_COUNT, 4 * UNITS)), random.normal(0, 0.2, (2, UNITS, 4 * UNITS)),
            random.normal(0, 0.3, (2, UNITS, tags)), np.zeros(tags), np.zeros((tags, tags)),
        )
        made.inputs[:, :, UNITS : 2 * UNITS] += 1.0  # remember by default
        return made

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.hidden, self.output, self.bias, self.transition]

    def emissions(self, classes: np.ndarray) -> tuple[np.ndarray, list]:
        """Scores of every tag at every character (time first), and the states of both directions."""
        total, states = self.bias, []
        for d in (0, 1):
            x = classes.T if d == 0 else classes.T[::-1]
            h = c = np.zeros((x.shape[1], UNITS))
            kept = []
            for step in x:
                z = self.inputs[d][step] + h @ self.hidden[d]
                gates, new = _sigmoid(z[:, : 3 * UNITS]), np.tanh(z[:, 3 * UNITS :])
                before, c = (h, c), gates[:, UNITS : 2 * UNITS] * c + gates[:, :UNITS] * new
                squashed = np.tanh(c)
                h = gates[:, 2 * UNITS :] * squashed
                kept.append((*before, gates, new, squashed, h))
            out = np.stack([k[-1] for k in kept])
            total = total + (out if d == 0 else out[::-1]) @ self.output[d]
            states.append(kept)
        return total, states

    def gradient(self, classes: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood of ``tags`` and its slope in every parameter."""
        scores, states = self.emissions(classes)
        steps, size, kinds = scores.shape
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, steps):
            forward[t] = scores[t] + np.logaddexp.reduce(forward[t - 1][:, :, None] + self.transition, axis=1)
        for t in range(steps - 2, -1, -1):
            backward[t] = np.logaddexp.reduce(self.transition + (scores[t + 1] + backward[t + 1])[:, None, :], axis=2)
        whole = np.logaddexp.reduce(forward[-1], axis=1)
        right, y = np.eye(kinds), tags.T
        slope = (np.exp(forward + backward - whole[:, None]) - right[y]) / size
        pairs = forward[:-1, :, :, None] + self.transition + (scores[1:] + backward[1:])[:, :, None, :] - whole[:, None, None]
        seen = np.zeros((kinds, kinds))
        np.add.at(seen, (y[:-1].ravel(), y[1:].ravel()), 1)
        path = np.take_along_axis(scores, y[:, :, None], 2).sum() + self.transition[y[:-1], y[1:]].sum()
        slopes = [np.zeros_like(p) for p in self.parameters()]
        slopes[3], slopes[4] = slope.sum((0, 1)), (np.exp(pairs).sum((0, 1)) - seen) / size
        for d in (0, 1):
            x, own = (classes.T, slope) if d == 0 else (classes.T[::-1], slope[::-1])
            to_h = to_c = np.zeros((size, UNITS))
            for t in range(steps - 1, -1, -1):
                h0, c0, gates, new, squashed, h = states[d][t]
                slopes[2][d] += h.T @ own[t]
                to_h = to_h + own[t] @ self.output[d].T
                enter, keep, leave = gates[:, :UNITS], gates[:, UNITS : 2 * UNITS], gates[:, 2 * UNITS :]
                to_c = to_c + to_h * leave * (1 - squashed**2)
                to_gates = np.concatenate([to_c * new, to_c * c0, to_h * squashed], axis=1) * gates * (1 - gates)
                to_z = np.concatenate([to_gates, to_c * enter * (1 - new**2)], axis=1)
                np.add.at(slopes[0][d], x[t], to_z)
                slopes[1][d] += h0.T @ to_z
                to_h, to_c = to_z @ self.hidden[d].T, to_c * keep
        return float((whole.sum() - path) / size), slopes

    def tags(self, classes: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window."""
        scores, _ = self.emissions(classes)
        best, came = scores[0], []
        for step in scores[1:]:
            ways = best[:, :, None] + self.transition
            came.append(ways.argmax(1))
            best = step + ways.max(1)
        path = [best.argmax(1)]
        for back in reversed(came):
            path.append(np.take_along_axis(back, path[-1][:, None], 1)[:, 0])
        return np.stack(path[::-1], axis=1)


def fit(classes: np.ndarray, tags: np.ndarray) -> CharacterTagger:
    """Train on windows of character classes and their tags, with adaptive steps."""
    model, random = CharacterTagger.fresh(), np.random.default_rng(8)
    first = [np.zeros_like(p) for p in model.parameters()]
    second = [np.zeros_like(p) for p in model.parameters()]
    step = 0
    for _ in range(EPOCHS):
        for part in np.array_split(random.permutation(len(classes)), max(1, len(classes) // 48)):
            step += 1
            _, slopes = model.gradient(classes[part], tags[part])
            for p, m, v, g in zip(model.parameters(), first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return model


def _labelled_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows with the patterns' spans as tags: documents, byte positions, classes with tags, and which kinds each holds (0: none)."""
    document, places, classes = _windows(texts)
    tags = np.zeros(len(texts.data) + 1, dtype=np.int64)
    for i in np.unique(document):
        text = texts.text(i)
        found = pattern_spans(text)
        if found:
            wide = np.append(np.flatnonzero((texts.data[texts.offsets[i] : texts.offsets[i + 1]] & 0xC0) != 0x80), len(text.encode()))
        for kind, start, end in found:
            tags[texts.offsets[i] + wide[start] : texts.offsets[i] + wide[end]] = kind + 1
    tags = tags[places]
    holds = np.stack([~tags.any(1), *((tags == kind + 1).any(1) for kind in range(len(KINDS)))])
    return document, places, np.stack([classes, tags], axis=1).astype(np.uint8), holds


def train(docs: DataFrame, text: str = "text", key: str = "doc_id") -> CharacterTagger | None:
    """Label the patterns' spans in all documents, draw windows of each kind and fit the tagger to them."""
    seed = {"seed": F.xxhash64(key, text)}

    def count(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        document, _, _, holds = _labelled_windows(texts)
        return {f"n{i}": np.bincount(document[own], minlength=len(texts)) for i, own in enumerate(holds)}

    names = [f"n{i}" for i in range(len(KINDS) + 1)]
    counted = map_texts(docs, seed, count, ", ".join(f"{n} long" for n in names), text).agg(*[F.sum(n).alias(n) for n in names]).first()
    quotas = [PLAIN_WINDOWS] + [LABELLED_WINDOWS] * len(KINDS)
    shares = np.array([min(1.0, quota / max(counted[n] or 0, 1)) for n, quota in zip(names, quotas)])

    def draw(texts: Texts, rows: pa.RecordBatch) -> dict[str, object]:
        document, places, packed, holds = _labelled_windows(texts)
        seeds = rows.column("seed").to_numpy().astype(np.uint64)[document]
        place = (places[:, 0] - texts.offsets[document]).astype(np.uint64)
        lot = (mix(seeds + place * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) / float(1 << 53)
        drawn = np.flatnonzero((holds & (lot < shares[:, None])).any(0))
        first = np.searchsorted(document[drawn], np.arange(len(texts) + 1))
        return {"windows": pa.array([packed[drawn[a:b]].tobytes() for a, b in zip(first, first[1:])], pa.binary())}

    if not sum(counted[n] or 0 for n in names[1:]):
        return None
    found = map_texts(docs, seed, draw, "windows binary", text).where(F.length("windows") > 0).toPandas()
    windows = found.sort_values(["seed", "windows"], kind="stable")["windows"]
    packed = np.frombuffer(b"".join(windows), dtype=np.uint8).reshape(-1, 2, WINDOW).astype(np.int64)
    return fit(packed[:, 0], packed[:, 1]) if packed[:, 1].any() else None


def _tagged(model: CharacterTagger, texts: Texts) -> list[tuple[int, int, int, int]]:
    """(document, number of the kind, start, end) of every run of one tag across all windows, in bytes."""
    document, places, classes = _windows(texts)
    if not len(document):
        return []
    tags = np.concatenate([model.tags(classes[i : i + 2048]) for i in range(0, len(classes), 2048)])
    chosen = np.zeros(len(texts.data) + 1, dtype=np.int64)
    middle = (np.arange(WINDOW) >= STRIDE // 2) & (np.arange(WINDOW) < STRIDE // 2 + STRIDE)
    for part in (~middle, middle):  # what lies in the middle of a window overrules the edges
        chosen[places[:, part]] = tags[:, part]
    chosen[-1] = 0
    change = np.ones(len(chosen), dtype=bool)
    change[1:] = chosen[1:] != chosen[:-1]
    change[texts.offsets] = True
    begins = np.flatnonzero(change)
    ends = np.append(begins[1:], len(chosen))
    holds = np.concatenate([[0], np.cumsum(_TELLING[texts.data]), [0]])
    keep = (chosen[begins] > 0) & (ends - begins >= SHORTEST)
    begins, ends = begins[keep], ends[keep]
    told = holds[ends] > holds[begins]
    begins, ends = begins[told], ends[told]
    owner = np.searchsorted(texts.offsets, begins, "right") - 1
    return list(zip(owner.tolist(), (chosen[begins] - 1).tolist(), texts.characters(owner, begins).tolist(), texts.characters(owner, ends).tolist()))


def _joined(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(found))


def scan(docs: DataFrame, model: CharacterTagger | None, keep: dict[str, Column | str], text: str = "text") -> DataFrame:
    """Return ``keep`` with pattern counts per kind, the number of added spans, all spans, and a digest of the patterns' spans."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        fixed: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        added: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        telling = np.searchsorted(texts.offsets, np.flatnonzero(_TELLING[texts.data]), "right") - 1
        for i in np.unique(telling):
            fixed[i] = pattern_spans(texts.text(i))
        taken = [Taken((start, end) for _, start, end in own) for own in fixed]
        for i, kind, start, end in _tagged(shared.value, texts) if shared.value else []:
            if not taken[i].overlaps(start, end):
                added[i].append((kind, start, end))
        counts = [np.array([sum(s[0] == k for s in own) for own in fixed], dtype=np.int64) for k in range(len(KINDS))]
        return {
            **{f"n_{kind}": count for kind, count in zip(KINDS, counts)},
            "n_added": np.array([len(a) for a in added], dtype=np.int64),
            "base_sha256": pa.array([hashlib.sha256(_joined(own).encode()).hexdigest() for own in fixed], pa.string()),
            "spans": pa.array([_joined(own + more) for own, more in zip(fixed, added)], pa.string()),
        }

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_texts(docs, keep, work, f"{counts}, n_added long, base_sha256 string, spans string", text)
