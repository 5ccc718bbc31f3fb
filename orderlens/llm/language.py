"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent n-grams by rank.  A text gets the same
kind of list, and its distance to a language is the sum of how far each of its
n-grams is out of place there.  The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import limit_batches
from orderlens.llm.word_arrays import slices, text_buffers
from orderlens.session import materialize

PROFILE = 400
"""N-grams in a profile."""

UNKNOWN = "und"

Profiles = dict[str, np.ndarray]
"""The n-grams of each language, most frequent first."""


def letters_only(text: Column) -> Column:
    """Lower-case words between single spaces, without anything but letters."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), r"\P{L}+", " ")


def _grams(data: np.ndarray) -> np.ndarray:
    """All runs of one to three bytes, except lone spaces; a run's length is its highest byte."""
    byte = data.astype(np.uint32)
    two = byte[:-1] | byte[1:] << 8
    one = byte[byte != 0x20] | 1 << 24
    return np.concatenate([one, two | 2 << 24, two[:-1] | byte[2:] << 16 | 3 << 24])


def _counts(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams.sort()
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(np.append(first, len(grams)))


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE) -> Profiles:
    """Profiles of every language in ``labelled``, from all of its texts; rows without a text or language teach nothing.

    N-grams are counted in each slice of texts before they are shuffled.  Only the profiles
    (``size`` n-grams for each language) reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                data, offsets = text_buffers(batch["text"].filter(pa.compute.equal(batch["lang"], lang)))
                for i, j in slices(offsets):
                    part = data[offsets[i] : offsets[j]]
                    if len(part) > 2:
                        grams, n = _counts(_grams(part))
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    limit_batches()
    texts = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), letters_only(F.col(text_col)).alias("text"))
    grams = materialize(texts.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    languages = sorted(row["lang"] for row in grams.select("lang").distinct().collect())
    best = [grams.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(size) for lang in languages]
    return {lang: np.array([row["gram"] for row in top.collect()]) for lang, top in zip(languages, best)}


def identify(text: Column, profiles: Profiles, size: int = PROFILE) -> Column:
    """The language of each whole text, as struct(lang, score).

    ``score`` runs from 0 (no n-gram in common with the language) to 1 (the same ranks).  A text
    that is NULL or has no letter is ``und`` with score 0, and so is every text if nothing was learned.
    Equally near languages are decided by their names' order.
    """
    languages = sorted(profiles)
    known = np.unique(np.concatenate([profiles[lang] for lang in languages])) if languages else np.zeros(1, np.int64)
    places = np.full((len(languages), len(known) + 1), size, np.int32)  # the last column is for all other n-grams
    for row, lang in enumerate(languages):
        places[row, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(data: np.ndarray) -> tuple[str, float]:
        if len(data) < 3 or not languages:
            return UNKNOWN, 0.0
        grams, n = _counts(_grams(data))
        if len(grams) > size:
            least = np.partition(n, len(n) - size)[len(n) - size]
            grams, n = grams[n >= least], n[n >= least]
        top = grams[np.argsort(-n, kind="stable")[:size]].astype(np.int64)
        at = np.searchsorted(known, top)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != top)] = len(known)
        found = places[:, at]
        distance = np.where(found < size, np.abs(found - np.arange(len(top))), size).sum(axis=1)
        best = int(distance.argmin())
        return languages[best], 1 - float(distance[best]) / (size * len(top))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = text_buffers(texts)
            found = [nearest(data[i:j]) for i, j in zip(offsets[:-1], offsets[1:])]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    limit_batches()
    return predict(letters_only(text))
