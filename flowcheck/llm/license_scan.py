"""License notices in text: winnowed fingerprints pick candidates, banded alignment confirms.

Every template's runs of three words are hashed and winnowed: of each few neighbouring runs
the smallest hash is kept. An inverted index of these finds the templates that a document
may hold and where; any five words in common are enough. From each fingerprint found, the
text is aligned with the template in both directions, and reported if enough of the
template's words match, with the span (code points, end exclusive). Long templates may have
more words put in.

Versions and conditions tell licenses apart that are otherwise worded alike, so the numbers and
such words as "lesser" or "nd" in the span must be those of the template: a license is named
rightly or not at all.

Where the places of two templates overlap, the one with more matched words counts, then the
better covered one, then the first by name. Words are runs of letters and digits, A-Z in
lower case. Null and empty texts hold no license.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcheck.llm.texts import PUNCTUATION, Taken, Texts, map_texts, word_runs

RUN, NEIGHBOURS = 3, 3  # words in a fingerprint, and fingerprints of which one is kept
LEAST_COVERAGE = 0.8
# Words that, like numbers, make another license of the same text.
TELLING = "lesser library affero nc nd sa noncommercial noderivatives noderivs sharealike".split()
LEAST_EXTRA = 8  # words that may be put into a notice, and into a long one as many as may be missing


def default_templates() -> dict[str, str]:
    """Common license notices by name."""
    blocks = resources.files(__package__).joinpath("license_templates.txt").read_text().strip().split("\n\n")
    return {name: text for name, _, text in (block.partition("\n") for block in blocks)}


def winnow(hashes: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Positions of the smallest of every ``neighbours`` hashes in a row; of fewer, the smallest."""
    if len(hashes) <= neighbours:
        return np.array([int(hashes.argmin())] if len(hashes) else [], dtype=np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, neighbours)
    return np.unique(np.arange(len(windows)) + windows.argmin(1))


def align(template: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best alignment of a beginning of ``template`` with one of ``words``: matched words, and words used.

    A match scores 1; a word that is changed, left out or put in costs 1/2.
    """
    edit, match = -(1 << 20), (2 << 20) + 1  # half points, with the number of matches in the low bits
    steps = np.arange(len(words) + 1) * edit
    row, best, used = steps, 0, 0
    for wanted in template:
        new = row + edit
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(words == wanted, match, edit))
        row = np.maximum.accumulate(new - steps) + steps
        end = int(row.argmax())
        if row[end] > best:
            best, used = int(row[end]), end
    return best & ((1 << 20) - 1), used


@dataclass
class TemplateIndex:
    names: list[str]
    words: list[np.ndarray]
    hashes: np.ndarray  # kept fingerprints in order, with their templates and places
    template: np.ndarray
    place: np.ndarray
    telling: np.ndarray

    @classmethod
    def of(cls, templates: dict[str, str]) -> "TemplateIndex":
        names = sorted(templates)
        texts = Texts.of([templates[n] for n in names])
        starts, ends, first = texts.words(PUNCTUATION)
        hashes = texts.hashes(starts, ends)
        words = [hashes[a:b] for a, b in zip(first, first[1:])]
        runs = [word_runs(w, RUN) for w in words]
        kept = [winnow(r) for r in runs]
        flat = np.concatenate([r[k] for r, k in zip(runs, kept)])
        order = np.argsort(flat, kind="stable")
        template = np.concatenate([np.full(len(k), i) for i, k in enumerate(kept)])
        told = Texts.of([" ".join([*TELLING, *map(str, range(100))])])
        telling = told.hashes(*told.words(PUNCTUATION)[:2])
        return cls(names, words, flat[order], template[order], np.concatenate(kept)[order], telling)

    def told(self, words: np.ndarray) -> set[int]:
        return set(words[np.isin(words, self.telling)].tolist())

    def matches(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, str, float, int, int]]:
        """(document, template, coverage, first word, end) of every notice."""
        runs = word_runs(words, RUN)
        low = np.searchsorted(self.hashes, runs)
        hits = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == runs)
        places: dict[tuple[int, int, int], int] = {}
        for hit in hits.tolist():
            document = int(np.searchsorted(first, hit, "right")) - 1
            for entry in range(low[hit], int(np.searchsorted(self.hashes, runs[hit], "right"))):
                # Fingerprints at equal distances from the template's lead to the same alignment.
                place = int(self.place[entry])
                key = (document, int(self.template[entry]), hit - place)
                places[key] = min(place, places.get(key, place))
        found = []
        for (document, template, begin), place in sorted(places.items()):
            wanted, hit = self.words[template], begin + place
            extra = max(LEAST_EXTRA, math.ceil((1 - LEAST_COVERAGE) * len(wanted)))
            after = words[hit : min(int(first[document + 1]), begin + len(wanted) + extra)]
            before = words[max(int(first[document]), begin - extra) : hit]
            matched, end = align(wanted[place:], after)
            more, start = align(wanted[:place][::-1], before[::-1])
            matched += more
            if matched >= LEAST_COVERAGE * len(wanted) and self.told(words[hit - start : hit + end]) == self.told(wanted):
                found.append((-matched, -matched / len(wanted), template, document, hit - start, hit + end))
        taken: dict[int, Taken] = {}
        for _, coverage, template, document, start, end in sorted(found):
            own = taken.setdefault(document, Taken())
            if not own.overlaps(start, end):
                own.add(start, end)
                yield document, self.names[template], -coverage, start, end


def scan(docs: DataFrame, templates: dict[str, str] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return one row per license notice: ``key``, license, coverage of the template, start and end."""
    shared = docs.sparkSession.sparkContext.broadcast(TemplateIndex.of(templates or default_templates()))

    def work(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        starts, ends, first = texts.words(PUNCTUATION)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for document, name, coverage, begin, end in shared.value.matches(texts.hashes(starts, ends), first):
            place = texts.characters(np.array([document] * 2), np.array([starts[begin], ends[end - 1]])).tolist()
            out[document].append({"license": name, "coverage": coverage, "start": place[0], "end": place[1]})
        fields = [("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]
        return {"found": pa.array([sorted(f, key=lambda x: x["start"]) for f in out], pa.list_(pa.struct(fields)))}

    schema = "found array<struct<license:string, coverage:double, start:long, end:long>>"
    return map_texts(docs, {key: key}, work, schema, text).select(key, F.inline("found"))
