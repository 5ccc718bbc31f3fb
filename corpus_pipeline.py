"""Cleaning a text corpus for language-model training, stage by stage.

``STAGES`` lists the stages in order.  Each takes the documents that the one before has kept and returns
documents with the same columns; the last returns their token ids.  :func:`run` writes what every stage returns to
the session's shared folder and reads it again for the next, so a failure repeats one stage at most.

A document whose text is NULL, has no letter or is in an unknown language leaves in the first stage.  Later stages keep such rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_bpe, decontaminate, language, secrets
from orderlens.llm.near_duplicates import keep_one_of_each
from orderlens.llm.queries import learn_languages
from orderlens.session import shared_dir


LEAST_SCORE = 0.25
"""Language score below which a text is in none of the learned languages.

Labelled documents score 0.4 and more, a few letters such as "ok" 0.28, and Russian, Chinese or Greek beside English,
German, Spanish and French under 0.03.  Languages close to a learned one, such as Italian (0.36), can't be told apart by it.
"""


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a single letter, and those in a language that none of the labelled documents is in.

    A language with too few labelled texts for a full profile rejects nothing, as its own texts could score low.
    Without labelled documents, all that have letters stay.
    """
    profiles = learn_languages(docs)
    found = language.identify(F.col("text"), profiles)
    well_known = [lang for lang, grams in profiles.items() if len(grams) >= language.PROFILE]
    return docs.where(F.col("text").rlike(r"\p{L}") & (~found["lang"].isin(well_known) | (found["score"] >= LEAST_SCORE)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs, words=5, similarity="0.8")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of benchmark items, and drop documents that consist mostly of them."""
    return decontaminate.remove_benchmark(docs, decontaminate.read_benchmark(spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    return docs.withColumn("text", secrets.redact(F.col("text"), secrets.find_secrets(F.col("text"))))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents for training."""
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(docs, tokens).withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of corpus tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
