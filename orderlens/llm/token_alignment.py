"""Alignment of the tokens that two tokenizers make of the same texts.

Where both have a token end at the same byte, the text can be cut for both.  Cuts are found by divide and conquer:
look for a common end near the middle of a stretch by bisection, then go on with both halves, until a stretch has
none.  Such a stretch is a group: tokens of one tokenizer that correspond to those of the other only together.

Over a corpus, pairs of overlapping tokens show which token of one vocabulary stands for which of the other, for
example to carry embeddings over.  Their counts are too many to send to every task, and a row per document and pair would be larger
than the texts.  So documents are held in chunks, and a chunk asks for the count of each pair once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm.batches import free_memory, limit_batches
from orderlens.llm.byte_bpe import SPLIT_PATTERN
from orderlens.llm.word_arrays import slices, text_buffers
from orderlens.session import materialize

CHUNK_LINKS = 4_000_000
"""A chunk of documents is closed when its tokens overlap this many times."""

_LONG_SPACE = re.compile(r"\s{5000}")


class ByteLevelTokens:
    """Byte-level BPE from the JSON file of a ``tokenizers`` vocabulary; special tokens inside texts are ordinary text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        if parts["normalizer"] or parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only byte-level vocabularies without normalisation can be aligned")
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that stand for themselves in the file
        moved = (b for b in range(256) if b not in plain)
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in parts["model"]["vocab"].items()}
        merged = [parts["model"]["vocab"]["".join(pair)] for pair in parts["model"]["merges"]]
        if merged != list(range(256, len(ranks))):
            raise ValueError("tokens must be numbered in the order of their merges")
        self.tokens = sorted(ranks, key=ranks.get)
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = Tokenizer.from_str(definition)
        self._whole.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encode(" " + text) for text in texts]

    def _encode(self, text: str) -> list[int]:
        if len(text) >= 5000 and _LONG_SPACE.search(text):  # the faster library gives up on very long white space
            return self._whole.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class PieceTokens:
    """A ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = map(self._model.id_to_piece, range(len(self._model)))
        self.tokens = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class Side(NamedTuple):
    """The tokens that one tokenizer makes of some texts, one text after the other."""

    ids: np.ndarray
    ends: np.ndarray
    """Where each token ends among the bytes of all texts"""
    bounds: np.ndarray
    """Tokens of text i are ``bounds[i]:bounds[i + 1]``."""


def _nearest_common_end(a: np.ndarray, b: np.ndarray, middle: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each stretch ``low:high`` of ``a``, the place of an end that ``b`` has too: the first from the middle on, or else the last before it, or else -1.

    Each look-up leaps to the next end of the other side by bisection.  All stretches are looked up at once.
    """
    found = np.full(len(middle), -1)
    for first, side, step in ((middle, "left", 0), (middle - 1, "right", -1)):
        open_ = np.flatnonzero((found < 0) & (first >= low) & (first < high))
        at = first[open_]
        while len(open_):
            other = b[np.maximum(np.searchsorted(b, a[at], side) + step, 0)]
            same = other == a[at]
            found[open_[same]] = at[same]
            open_, before = open_[~same], at[~same]
            at = np.searchsorted(a, other[~same], side) + step
            inside = (at < before) & (at >= low[open_]) if step else at < high[open_]
            open_, at = open_[inside], at[inside]
    return found


def common_ends(a: Side, b: Side) -> np.ndarray:
    """Whether each token of ``a`` ends where one of ``b`` does, by divide and conquer.  Both cover the same texts."""
    shared = np.zeros(len(a.ids), bool)
    filled = a.bounds[:-1] < a.bounds[1:]
    low, high = a.bounds[:-1][filled], a.bounds[1:][filled] - 1
    shared[high] = True  # the end of a text
    while len(low):
        middle = (low + high) // 2
        cut = _nearest_common_end(a.ends, b.ends, middle, low, high)
        low, high, middle, cut = (x[cut >= 0] for x in (low, high, middle, cut))
        shared[cut] = True
        # What lies between the middle and the cut has no common end.
        right = cut >= middle
        low, high = np.concatenate([low, cut[right] + 1]), np.concatenate([np.minimum(cut, middle), high[right]])
        low, high = low[low < high], high[low < high]
    return shared


class Alignment(NamedTuple):
    links: tuple[np.ndarray, np.ndarray]
    """Ids of overlapping tokens, text by text"""
    link_bounds: np.ndarray
    group_bounds: np.ndarray
    groups: list[bytes]
    """Groups of each text: ids of both sides, as in ``1,2|3;4|5,6``"""


class Aligner:
    """Aligns texts between two tokenizers."""

    def __init__(self, first, second):
        self.first, self.second = first, second
        self._size = max(len(first.tokens), len(second.tokens))
        self._written = np.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self._size)])

    def _side(self, tokenizer, encoded: list[list[int]]) -> Side:
        lengths = np.array([len(token) for token in tokenizer.tokens])
        ids = np.concatenate([np.zeros(0, np.int64), *(np.array(x, np.int64) for x in encoded)])
        return Side(ids, np.cumsum(lengths[ids]), np.concatenate([[0], np.cumsum([len(x) for x in encoded], dtype=np.int64)]))

    def _encode(self, texts: list[str]) -> tuple[Side, Side]:
        """Tokens of both sides; none where they do not spell a space and the text."""
        encoded = [side.encode(texts) for side in (self.first, self.second)]
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or any(b"".join(map(side.tokens.__getitem__, ids[i])) != whole for side, ids in zip((self.first, self.second), encoded)):
                encoded[0][i], encoded[1][i] = [], []
        return self._side(self.first, encoded[0]), self._side(self.second, encoded[1])

    def align(self, texts: list[str]) -> tuple[Side, Side, Alignment]:
        a, b = self._encode(texts)
        shared = common_ends(a, b)
        shared_b = np.zeros(len(b.ids), bool)
        shared_b[np.searchsorted(b.ends, a.ends[shared])] = True
        # Each end of either side closes one overlap.
        ends = np.concatenate([a.ends, b.ends[~shared_b]])
        ends.sort(kind="stable")
        links = a.ids[np.searchsorted(a.ends, ends)], b.ids[np.searchsorted(b.ends, ends)]
        groups = np.concatenate([[0], np.cumsum(shared)])[a.bounds]
        link_bounds = a.bounds + b.bounds - groups
        return a, b, Alignment(links, link_bounds, groups, self._write(a, b, shared, shared_b))

    def _write(self, a: Side, b: Side, shared: np.ndarray, shared_b: np.ndarray) -> list[bytes]:
        last_a, last_b = np.flatnonzero(shared), np.flatnonzero(shared_b)  # by group
        first_b = np.concatenate([[0], last_b + 1])
        places = np.zeros(len(a.ids) + len(b.ids), np.int64)
        places[np.arange(len(a.ids)) + first_b[np.cumsum(shared) - shared]] = a.ids + self._size * shared
        if len(b.ids):
            places[np.arange(len(b.ids)) + last_a[np.cumsum(shared_b) - shared_b] + 1] = b.ids + 2 * self._size * shared_b
        bounds = (a.bounds + b.bounds).tolist()
        return [self._written[places[i:j]].tobytes().replace(b"\0", b"")[:-1] for i, j in zip(bounds, bounds[1:])]


def _aligned(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[tuple[pa.Array, Side, Side, Alignment]]:
    for batch in batches:
        texts = batch["text"].fill_null("")
        for i, j in slices(text_buffers(texts)[1]):
            yield batch["id"][i:j], *aligner.align(texts[i:j].to_pylist())


def _load(byte_level: str, pieces: str) -> Callable[[], Aligner]:
    """Read the vocabulary files here and make the tokenizers in the tasks."""
    with open(byte_level, encoding="utf-8") as file:
        definition = file.read()
    with open(pieces, "rb") as file:
        model = file.read()
    return lambda: Aligner(ByteLevelTokens(definition), PieceTokens(model))


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The groups of every whole text, as (doc_id, ``groups``): ids of both sides, as in ``1,2|3;4|5,6``.

    ``byte_level`` and ``pieces`` are paths of a byte-level ``tokenizers`` file and of a ``sentencepiece`` model.
    Texts that are NULL or empty, or that one side does not spell exactly (it may fold or drop characters), have no groups.
    """
    load = _load(byte_level, pieces)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, _, found in _aligned(batches, load()):
            yield pa.RecordBatch.from_arrays([ids, pa.array([g.decode() for g in found.groups], pa.string())], ["doc_id", "groups"])

    limit_batches()
    rows = documents.select(F.col("doc_id").alias("id"), F.col("text").alias("text"))
    return rows.mapInArrow(align, f"doc_id {rows.schema['id'].dataType.simpleString()}, groups string")


def token_links(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How each text's tokens correspond, and how usual that is in the corpus.

    Takes what :func:`align_tokens` takes.  Returns for each row of ``documents``, repeated ones too: ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups``;
    ``n_links``, overlaps of two tokens; ``n_best``, links to the partner that their first token has in the most documents (or one of several such);
    ``count_sum``, over all links the number of documents that have the pair; and ``groups_sha256``, '' without tokens.
    """
    load = _load(byte_level, pieces)
    counts = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    limit_batches()
    rows = documents.select(F.col("doc_id").alias("id"), F.col("text").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"chunk bigint, docs array<struct<id {id_type}, {counts}, digest string>>, places binary, pairs array<struct<a int, b int, docs int>>"
    chunks = materialize(rows.mapInArrow(lambda batches: _chunks(batches, load()), schema))
    pairs = chunks.select("chunk", F.posexplode("pairs").alias("place", "pair")).select("chunk", "place", "pair.*")
    known = pairs.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    known = known.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    answers = pairs.select("chunk", "place", "a", "b").join(known, ["a", "b"]).select(F.col("chunk").alias("asker"), "place", "count", "best")
    result = f"doc_id {id_type}, {counts}, n_best bigint, count_sum bigint, groups_sha256 string"
    return chunks.select("chunk", "docs", "places").groupBy("chunk").cogroup(answers.groupBy("asker")).applyInArrow(_look_up, result)


def _chunks(batches: Iterator[pa.RecordBatch], aligner: Aligner) -> Iterator[pa.RecordBatch]:
    """Documents in chunks: each with its distinct pairs, the documents that have them, and the place of every link's pair."""
    docs: list[pa.StructArray] = []
    links: list[np.ndarray] = []
    sizes: list[np.ndarray] = []
    width = len(aligner.second.tokens)
    number = TaskContext.get().partitionId() << 32

    def chunk() -> pa.RecordBatch:
        pairs, places = np.unique(np.concatenate(links), return_inverse=True)
        places = places.astype(np.int32)
        having = np.zeros(len(pairs), np.int32)
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        for i, j in zip(bounds[:-1], bounds[1:]):
            having[np.unique(places[i:j])] += 1
        counted = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs // width, pairs % width, having)], ["a", "b", "docs"])
        packed = pa.array([pa.compress(places.tobytes(), "zstd", asbytes=True)], pa.binary())
        row = [pa.array([number]), _one_list(pa.concat_arrays(docs)), packed, _one_list(counted)]
        for kept in (docs, links, sizes):
            kept.clear()
        return pa.RecordBatch.from_arrays(row, ["chunk", "docs", "places", "pairs"])

    held = 0
    for ids, a, b, found in _aligned(batches, aligner):
        size = np.diff(found.link_bounds)
        digests = [hashlib.sha256(groups).hexdigest() if groups else "" for groups in found.groups]
        numbers = [pa.array(np.diff(x)) for x in (a.bounds, b.bounds, found.group_bounds, found.link_bounds)]
        docs.append(pa.StructArray.from_arrays([ids, *numbers, pa.array(digests, pa.string())], ["id", "n_a", "n_b", "n_groups", "n_links", "digest"]))
        links.append(found.links[0] * width + found.links[1])
        sizes.append(size)
        held += size.sum()
        if held >= CHUNK_LINKS:
            yield chunk()
            free_memory()
            number, held = number + 1, 0
    if docs:
        yield chunk()
    free_memory()


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _look_up(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """Add up the counts of every document's links."""
    docs = chunk["docs"].combine_chunks().flatten()
    ids, n_a, n_b, n_groups, n_links, digest = docs.flatten()
    bounds = np.concatenate([[0], np.cumsum(n_links.to_numpy())])
    places = np.frombuffer(pa.decompress(chunk["places"][0].as_py(), 4 * int(bounds[-1]), "zstd"), np.int32)
    at = answers["place"].to_numpy()
    sums = []
    for name in ("best", "count"):
        values = np.zeros(len(at), np.int64)
        values[at] = answers[name].to_numpy()
        sums.append(np.diff(np.concatenate([[0], np.cumsum(values[places])])[bounds]))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return pa.table([ids, n_a, n_b, n_groups, n_links, *map(pa.array, sums), digest], names)
