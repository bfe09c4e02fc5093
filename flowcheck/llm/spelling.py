"""Group spelling variants: words one edit apart, each led to its far more common form.

Words are runs of Latin letters, A-Z in lower case. To find the neighbours of a word without
comparing words pairwise, every word gets an end mark and is written in all its rotations. When
a letter at some place is replaced, the rotation that begins behind that place changes in its last
character alone; when a letter is put in there, the rotation grows by that character. So sorted
rotations bring all neighbours by one edit at one place together, as those that share a prefix:

    colour$  ->  r$colou, ur$colo, ...      color$  ->  r$colo, ...      prefix r$colo

A group with one prefix holds a word per letter of the alphabet at most, whatever the corpus, and
is only counted and scanned for its most common word; pairs are never written out.

Null and empty texts hold no words, a long text is read whole, repeated rows count again, and a
table without words gives an empty result. Further columns of the table play no part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcheck.llm.storage import settled, written
from flowcheck.llm.texts import text_chunks

LEAST_LETTERS = 7  # shorter words have neighbours by chance
LEAST_COUNT = 2
TIMES_AS_COMMON = 10  # how much more often than its variant a form occurs
LETTERS = r"a-zÀ-ÿ"
END = "$"
_HELD = 200_000  # different words a task counts before it hands them on
_ROTATED = 50_000  # words whose rotations a task makes


def count_words(docs: DataFrame, text: str = "text", letters: int = LEAST_LETTERS) -> DataFrame:
    """Return each word of at least ``letters`` letters with ``n``, its occurrences in all whole texts."""
    pattern = re.compile(f"[{LETTERS}]{{{letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for _, texts in text_chunks(batch.column(0)):
                for i in range(len(texts)):
                    seen.update(pattern.findall(texts.encoded(i).lower().decode("utf-8", "replace")))
                if len(seen) > _HELD:
                    yield _counted(seen)
                    seen = Counter()
        yield _counted(seen)

    found = docs.select(F.col(text).cast("string")).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(seen: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])


def rotations(words: DataFrame) -> DataFrame:
    """Each word, as ``prefix`` and ``letter``, under the prefixes that its neighbours share.

    ``letter`` is the last character of a rotation, or empty where the prefix is the whole rotation.
    Where a letter is repeated, leaving out any of its repeats gives the same word: ``once`` marks the
    first. The word itself is not kept, its prefix and letter hold it.
    """
    word, size, at = F.col("word"), F.length("word"), F.col("at")
    rows = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    before, letter = word.substr(F.lit(1), at), word.substr(at + 1, F.lit(1))
    whole = F.struct(F.concat(letter, word.substr(at + 2, size), F.lit(END), before).alias("prefix"), F.lit("").alias("letter"), F.lit(False).alias("once"))
    edited = F.struct(
        F.concat(word.substr(at + 2, size), F.lit(END), before).alias("prefix"), letter.alias("letter"),
        ((at == 0) | (word.substr(at, F.lit(1)) != letter)).alias("once"),
    )
    return rows.select(F.inline(F.when(at < size, F.array(whole, edited)).otherwise(F.array(whole))), "n")


def neighbours(words: DataFrame) -> DataFrame:
    """Words with a neighbour: ``n_near``, how many, and ``nearest``, the most common of them and the word itself.

    Of equally common words the first in code-point order is taken.
    """
    # Hardly two rotations of a task share a prefix, so they are dealt out first and combined there.
    dealt = rotations(words.repartition(1 + words.count() // _ROTATED, "word")).repartition("prefix")
    groups = dealt.groupBy("prefix").agg(F.collect_list(F.struct("letter", "once", "n")).alias("members")).where(F.size("members") > 1)
    behind, before = F.substring_index("prefix", END, 1), F.substring_index("prefix", END, -1)
    named = F.transform("members", lambda m: F.struct((-m["n"]).alias("less"), F.concat(before, m["letter"], behind).alias("word"), m["letter"] != "", m["once"]))
    groups = groups.select(named.cast("array<struct<less:bigint, word:string, edited:boolean, once:boolean>>").alias("members"))
    member = groups.select(
        F.size(F.filter("members", lambda m: m["edited"])).alias("edited"),
        F.size(F.filter("members", lambda m: m["once"])).alias("once"), F.size("members").alias("all"),
        F.array_min(F.transform("members", lambda m: F.struct(m["less"], m["word"]))).alias("nearest"), F.explode("members").alias("m"),
    )
    whole = F.when(F.col("m.once"), F.col("all") - F.col("edited")).otherwise(0)
    others = F.when(F.col("m.edited"), F.col("edited") - 1 + whole).otherwise(F.col("once"))
    return member.groupBy(F.col("m.word").alias("word")).agg(F.sum(others).alias("n_near"), F.min("nearest").alias("nearest"))


def roots(forms: DataFrame) -> DataFrame:
    """For (word, form), return (word, root): the end of the chain of forms.

    Every form is many times as common as its word, so chains are short; each step doubles their reach.
    """
    reached = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = settled(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        reached = stepped.select("word", "root")
        if stepped.where(F.col("next").isNotNull()).isEmpty():
            return reached


def variants(words: DataFrame, least: int = LEAST_COUNT, times: int = TIMES_AS_COMMON) -> DataFrame:
    """Lead each word (with its count ``n``) to the common form that it is probably a variant of.

    Return word, form, root, n, n_near and form_n for words that occur ``least`` times. The form is
    the most common word one edit away, if it occurs ``times`` as often, else null; the root is what
    forms lead to in the end, or the word itself.
    """
    words = written(words.select("word", "n").where(F.col("n") >= least), "words")
    near = words.join(neighbours(words), "word", "left")
    form_n = -F.col("nearest.less")
    known = F.coalesce(form_n >= times * F.col("n"), F.lit(False))
    near = written(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, F.col("nearest.word")).alias("form"), F.when(known, form_n).alias("form_n"),
    ), "word_forms")
    ends = roots(near.where(F.col("form").isNotNull()))
    return near.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
