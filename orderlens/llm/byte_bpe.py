"""Byte-level BPE: texts to token ids and back.

Words repeat, so each is encoded once per batch of documents: a batch is
reduced to its distinct words, Spark's higher-order functions encode those,
and the documents are put together from the results.

Encoding a word is a fold.  Every token longer than a byte was learned as the
merge of one pair of shorter tokens, and merges apply in the order of
their ranks.  The tokens that occur in the word as byte strings are looked up in a
rank map, sorted by rank, and each replaces its pair wherever the pair stands.
Tokens are single characters during the fold, so a merge is a plain string replacement.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.batches import free_memory, limit_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Merges never cross the matches of this pattern; ``\\s`` is any Unicode white space."""

_BUCKETS = 1 << 17
_WORDS_HELD = 12_000_000
_WORDS_AT_ONCE = 250_000
_ROWS_AT_ONCE = 500


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank, from a file of lines with a token in base64 and its rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def merged_pairs(tokens: list[bytes]) -> list[tuple[int, int] | None]:
    """The pair of tokens that each token is merged from; None for single bytes.

    The pair is what merging the token's own bytes by all lower ranks leaves.
    """
    ranks = {token: i for i, token in enumerate(tokens)}
    pairs: list[tuple[int, int] | None] = []
    for limit, token in enumerate(tokens):
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= limit:
                raise ValueError(f"token {limit} is not a merge of two tokens of lower rank")
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        pairs.append((ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None)
    return pairs


def _character(token: int) -> str:
    """A token as one character, leaving out surrogates and the first 256, which stand for bytes."""
    code = token + 0x100
    return chr(code if code < 0xD800 else code + 0x800)


class Vocabulary:
    """Ranks and merges as columns of a table with one row.

    Scalar subqueries bring them into the query.  As literals they would be written out in every
    description of the plan that Spark makes, and each is megabytes long.
    """

    def __init__(self, tokens: list[bytes]):
        self.longest = max(map(len, tokens))
        buckets: list[list[tuple[bytes, int]]] = [[] for _ in range(_BUCKETS)]
        for rank, token in enumerate(tokens):
            if len(token) > 1:
                buckets[zlib.crc32(token) % _BUCKETS].append((token, rank))
        single = {token[0]: rank for rank, token in enumerate(tokens) if len(token) == 1}
        if len(single) != 256:
            raise ValueError("every single byte must be a token")
        columns = {
            # Most lookups end at a bucket that is NULL.
            "ranks": pa.array([[bucket or None for bucket in buckets]], pa.list_(pa.map_(pa.binary(), pa.int32()))),
            "pairs": pa.array([["".join(map(_character, pair)) if pair else None for pair in merged_pairs(tokens)]], pa.list_(pa.string())),
            "merged": pa.array([[_character(rank) for rank in range(len(tokens))]], pa.list_(pa.string())),
        }
        table = SparkSession.active().createDataFrame(pa.table(columns))
        self.columns = {name: table.select(name).scalar() for name in columns}
        self._bytes = "".join(map(chr, range(256))), "".join(_character(single[b]) for b in range(256))

    def encode_word(self, word: Column) -> Column:
        """The tokens of a word without the split pattern, as one character each; needs a table with ``columns``."""
        data = word.cast("binary")
        size = F.octet_length(word)
        pieces = F.transform(
            F.sequence(F.lit(1), size - 1),
            lambda start: F.transform(
                F.sequence(F.lit(2), F.least(F.lit(self.longest), size - start + 1)), lambda length: _rank(F.substring(data, start, length))
            ),
        )
        merges = F.sort_array(F.array_distinct(F.flatten(pieces)))  # and one NULL for all other pieces
        start = F.translate(F.decode(data, "ISO-8859-1"), *self._bytes)
        fold = F.aggregate(merges, start, lambda text, rank: F.coalesce(F.replace(text, F.col("pairs")[rank], F.col("merged")[rank]), text))
        return F.when(size > 1, fold).otherwise(start)


def _rank(piece: Column) -> Column:
    return F.col("ranks")[F.crc32(piece).bitwiseAND(F.lit(_BUCKETS - 1))][piece]


def encode(documents: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, as (id, ``tokens``).

    ``tokens`` is binary: the ids as little-endian unsigned 32-bit integers, the
    form in which training reads them.  Ordinary text only: strings that look like special
    tokens are encoded as they stand.  A NULL or empty text has no tokens (an empty value).
    Rows with repeated or NULL ids stay separate rows.
    """
    limit_batches()
    words = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(java_pattern(SPLIT_PATTERN)), F.lit(0))
    texts = documents.select(F.col(id_col).alias("id"), words.alias("words"))
    id_type = texts.schema["id"].dataType.simpleString()
    batches = texts.mapInArrow(_distinct_words, f"ids array<{id_type}>, sizes array<int>, places binary, words array<string>")
    vocabulary = Vocabulary(tokens)
    encoded = batches.withColumns(vocabulary.columns).select("ids", "sizes", "places", F.transform("words", vocabulary.encode_word).alias("words"))
    return encoded.mapInArrow(_texts, f"id {id_type}, tokens binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Replace the ``tokens`` column by ``decoded``, the bytes that the ids stand for."""
    kept = [name for name in encoded.columns if name != "tokens"]

    def concatenate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(i, _ROWS_AT_ONCE) for batch in batches for i in range(0, len(batch), _ROWS_AT_ONCE)):
            decoded = [None if ids is None else b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]) for ids in batch["tokens"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), pa.array(decoded, pa.binary())], [*kept, "decoded"])

    schema = encoded.select(*kept).schema.add("decoded", "binary")
    return encoded.select(*kept, "tokens").mapInArrow(concatenate, schema)


def java_pattern(pattern: str) -> str:
    """A pattern whose ``\\s`` means Unicode white space, as Java writes it."""
    return pattern.replace(r"\s", r"\p{IsWhite_Space}").replace(r"\S", r"\P{IsWhite_Space}")


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every ``_WORDS_HELD`` or so: the distinct words, and for each text the places of its words among them.

    Only places are held, not the texts: four bytes for each word.
    """
    place_of: dict[str, int] = {}
    ids: list = []
    sizes: list[np.ndarray] = []
    places: list[np.ndarray] = []
    held = 0

    def row(id_type: pa.DataType) -> pa.RecordBatch:
        joined = np.concatenate(places)
        places.clear()
        offsets = pa.py_buffer(np.array([0, joined.nbytes], np.int32))
        columns = [
            _one_list(pa.array(ids, id_type)),
            _one_list(pa.array(np.concatenate(sizes))),
            pa.BinaryArray.from_buffers(pa.binary(), 1, [None, offsets, pa.py_buffer(joined)]),
            _one_list(pa.array(list(place_of), pa.string())),
        ]
        for kept in (ids, sizes, place_of):
            kept.clear()
        return pa.RecordBatch.from_arrays(columns, ["ids", "sizes", "places", "words"])

    for batch in batches:
        words = batch["words"].flatten().dictionary_encode()
        here = np.array([place_of.setdefault(word, len(place_of)) for word in words.dictionary.to_pylist()], "<i4")
        places.append(here[words.indices.to_numpy()])
        sizes.append(batch["words"].value_lengths().to_numpy())
        ids += batch["id"].to_pylist()
        held += len(words)
        if held >= _WORDS_HELD:
            yield row(batch["id"].type)
            free_memory()
            held = 0
    if ids:
        yield row(batch["id"].type)
    free_memory()


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Undo ``_distinct_words``: the texts with their words' tokens."""
    for batch in batches:
        for row in range(len(batch)):
            ids, sizes = batch["ids"][row].values, batch["sizes"][row].values.to_numpy()
            places = np.frombuffer(batch["places"][row].as_buffer(), "<i4")
            words = batch["words"][row].values
            lengths = pa.compute.utf8_length(words).to_numpy()
            starts = np.cumsum(lengths) - lengths
            codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
            codes = np.where(codes < 0xD800, codes, codes - 0x800) - np.uint32(0x100)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            first = 0
            while first < len(sizes):
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _WORDS_AT_ONCE, side="right")) - 1)
                here = places[bounds[first] : bounds[last]]
                ends = np.concatenate([[0], np.cumsum(lengths[here])])
                at = np.repeat(starts[here] - ends[:-1], lengths[here]) + np.arange(ends[-1])
                data = codes[at].astype("<u4")
                cuts = ends[bounds[first : last + 1] - bounds[first]]
                tokens = [data[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([ids.slice(first, last - first), pa.array(tokens, pa.binary())], ["id", "tokens"])
                first = last
        free_memory()
