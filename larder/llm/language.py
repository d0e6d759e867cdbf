"""Language identification by rank-order profiles.

Every language has a profile: its most frequent letter n-grams, by rank. A text
gets a profile of its own, and belongs to the language whose ranks are least
out of place from it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.staging import read_documents

#: N-grams in a profile.
PROFILE = 300
#: One-, two- and three-letter n-grams over 64 classes of characters.
GRAMS = 64 + 64**2 + 64**3


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of each code point: 0 for anything but a letter, 1 to 26 for a
    to z in either case, 27 to 63 shared by all other letters."""
    table = np.zeros(0x110000, np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = ord(c.lower()[0])
            table[i] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return table


def gram_counts(text: str) -> np.ndarray:
    """How often ``text`` has each n-gram. Whatever lies between two words counts
    as one separator."""
    codes = _classes()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)].astype(np.int32)
    codes = codes[np.concatenate([[True], (codes[1:] | codes[:-1]) > 0])]
    two = codes[:-1] * 64 + codes[1:]
    three = two[:-1] * 64 + codes[2:]
    found = np.bincount(np.concatenate([codes, two + 64, three + 64 + 64**2]), minlength=GRAMS)
    found[[0, 64]] = 0
    return found


def top_grams(counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, first the most frequent; ties by n-gram."""
    seen = np.flatnonzero(counts)
    order = (counts[seen] << 20) - seen
    if len(seen) > size:
        best = np.argpartition(-order, size)[:size]
        seen, order = seen[best], order[best]
    return seen[np.argsort(-order)]


def fit_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The profile of each ``lang`` from ``docs(text, lang)``, over all their text.

    The driver gets ``size`` n-grams a language, whatever the corpus holds.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(GRAMS, np.int64))
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"], strict=True):
                total[lang] += gram_counts(text)
        for lang, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": counts[seen]})

    usable = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = usable.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).orderBy("lang", "rank").collect()
    found = defaultdict(list)
    for row in rows:
        found[row["lang"]].append(row["gram"])
    return {lang: np.array(grams) for lang, grams in found.items()}


def out_of_place(grams: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For each row of ``ranks`` the mean distance, from 0 to 1, between the places of ``grams`` there and their own."""
    worst = ranks.max(initial=1)
    places = np.minimum(np.abs(ranks[:, grams] - np.arange(len(grams))), worst)
    return np.where(ranks[:, grams] == worst, worst, places).mean(axis=1) / worst


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, 1 for a text that ranks its
    n-grams as the language does. A text that is null or has no letter, or any
    text when there is no profile, is ``und`` with score 0. Equal distances go
    to the first language by name. Columns of those names are replaced."""
    names = sorted(profiles)
    ranks = np.full((len(names), GRAMS), size, np.int32)
    for row, name in zip(ranks, names, strict=True):
        row[profiles[name]] = np.arange(len(profiles[name]))

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            grams = top_grams(gram_counts(text), size) if text and names else ()
            if len(grams):
                distance = out_of_place(grams, ranks)
                best = int(distance.argmin())
                out.append((names[best], 1.0 - float(distance[best])))
            else:
                out.append(("und", 0.0))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    found = docs.withColumn("_p", predict("text"))
    return found.withColumns({"lang_pred": F.col("_p.lang_pred"), "score": F.col("_p.score")}).drop("_p")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, fixed by their id, that learning leaves out."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The predicted language of every document, from profiles of the documents not held out."""
    docs = read_documents(spark, table_dir, "doc_id", "text", "lang").withColumn("held_out", held_out(F.col("doc_id")))
    found = identify_languages(docs.drop("lang"), fit_profiles(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")
