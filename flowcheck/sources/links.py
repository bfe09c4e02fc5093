"""Data-file link discovery on crawled download pages.

Anchors are extracted with JVM regexes over whole pages (comments and scripts
removed first). Only the chosen href of each page reaches Python, where a small
Arrow-batched helper decodes character entities and applies the standard
relative-reference resolution.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATA_SUFFIXES = (".csv", ".xlsx", ".xls")

_COMMENTS = r"(?s)<!--.*?-->"
_SCRIPTS = r"(?is)<script\b.*?</script\s*>"
# Values in quotes are passed over whole, so only an attribute named just "href" counts.
_HREFS = r"""(?is)<a(?=\s)(?:[^>"']|"[^"]*"|'[^']*')*?(?<=[\s"'])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""


@functools.lru_cache(maxsize=1)
def _udfs():
    # Defined inside so the functions ship by value to Python workers.
    def unescape(values: pd.Series) -> pd.Series:
        import html as h

        return values.map(lambda v: None if v is None else h.unescape(v))

    def resolve(base: pd.Series, href: pd.Series) -> pd.Series:
        from urllib.parse import urljoin as join

        return pd.Series([None if r is None else join(b, r) for b, r in zip(base, href)], dtype=object)

    return F.pandas_udf(unescape, "string"), F.pandas_udf(resolve, "string")


def discover_file_links(pages: DataFrame) -> DataFrame:
    """One row per page: the first anchor whose decoded href ends with a data suffix, made absolute."""
    body = F.regexp_replace(F.regexp_replace(F.col("html"), _COMMENTS, ""), _SCRIPTS, "")
    # One of the three quoting forms matched; the other groups extract as ''.
    hrefs = F.zip_with(
        F.zip_with(
            F.regexp_extract_all(body, F.lit(_HREFS), 1), F.regexp_extract_all(body, F.lit(_HREFS), 2),
            lambda a, b: F.concat(a, b),
        ),
        F.regexp_extract_all(body, F.lit(_HREFS), 3),
        lambda ab, c: F.concat(ab, c),
    )
    page = pages.select("url", hrefs.alias("hrefs"), F.monotonically_increasing_id().alias("page"))
    # Candidates: anchors that end with a suffix as written, or that hold an entity
    # (which may decode into a suffix); only these are decoded in Python.
    cand = page.select(
        "url", "page", F.posexplode_outer(F.filter("hrefs", lambda h: h.contains("&") | h.rlike(r"\.(csv|xlsx|xls)$"))).alias("pos", "h")
    )
    unescape, resolve = _udfs()
    decoded = cand.withColumn("h", F.when(F.col("h").contains("&"), unescape(F.col("h"))).otherwise(F.col("h")))
    ok = F.lit(False)
    for suffix in DATA_SUFFIXES:
        ok = ok | F.col("h").endswith(suffix)
    firsts = decoded.groupBy("page", "url").agg(F.min_by("h", F.when(ok, F.col("pos"))).alias("href"), F.max(ok.cast("int")).alias("any"))
    chosen = firsts.withColumn("href", F.when(F.col("any") == 1, F.col("href")))
    return chosen.select("url", F.when(F.col("href").isNotNull(), resolve(F.col("url"), F.col("href"))).alias("file_url"))
