"""The corpus operators applied to a folder of corpus tables, with production parameters.

Each function takes ``(spark, source)``, where ``source`` is a folder with the
tables ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text) as Parquet.  All
read whole tables and whole texts.  Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_bpe, decontaminate, language, licenses, main_text, piece_counts, secrets, top_k
from orderlens.llm.near_duplicates import near_duplicate_components
from orderlens.llm.token_alignment import token_links


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _how_many(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def byte_bpe_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Token ids of every document under the multilingual byte-level vocabulary, and the texts decoded from them, as digests."""
    tokens = byte_bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(_table(spark, source, "documents"), tokens)
    described = encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    return byte_bpe.decode(described, tokens).withColumn("decoded", F.sha2("decoded", 256)).withColumnRenamed("decoded", "decoded_sha256")


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn_languages(documents: DataFrame) -> language.Profiles:
    """Language profiles from all labelled documents that are not held out."""
    return language.learn_profiles(documents.where(F.coalesce(~held_out(F.col("doc_id")), F.lit(True))))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    documents = _table(spark, source, "documents")
    found = language.identify(F.col("text"), learn_languages(documents))
    rows = documents.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, source, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where."""
    found = _table(spark, source, "documents").select("doc_id", secrets.find_secrets(F.col("text")).alias("found"))
    known = F.filter("found", lambda span: span["kind"] < 3)
    counts = [_how_many("found", k).alias(f"n_{name}") for k, name in enumerate(secrets.KINDS)]
    return found.select("doc_id", *counts[:3], F.sha2(secrets.span_list(known), 256).alias("base_sha256"), secrets.span_list(F.col("found")).alias("spans"), counts[3])


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items, and those items."""
    documents = _table(spark, source, "documents")
    items = decontaminate.read_benchmark(_table(spark, source, "benchmark"))
    found = documents.select("doc_id", decontaminate.contamination(F.col("text"), items).alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = _table(spark, source, "embeddings").select("vec_id", top_k.whole_numbers(F.col("embedding")).alias("embedding"))
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Documents that are licence texts, and licence notices inside the others."""
    return licenses.find_licenses(_table(spark, source, "documents"), *licenses.known_licenses(spark))


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return near_duplicate_components(_table(spark, source, "documents"), words=3, similarity="0.9")


def piece_token_counts(spark: SparkSession, source: str, limit: int = 4096) -> DataFrame:
    """Token counts of every document under the piece vocabulary, and whether it fits a context of ``limit`` tokens."""
    pieces = piece_counts.read_pieces(_tokenizer("piece_bpe_32k.model"))
    text = F.coalesce("text", F.lit(""))
    counted = _table(spark, source, "documents").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), piece_counts.token_count(text, pieces).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_correspondence(spark: SparkSession, source: str) -> DataFrame:
    """How the byte-level tokens and the pieces of every document correspond, and how usual their pairs are."""
    return token_links(_table(spark, source, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
