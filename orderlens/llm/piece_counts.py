"""How many tokens a text has under a piece vocabulary, without making the tokens.

A word's symbols form a linked list, and its adjacent pairs that join to
a piece wait in a heap.  The best pair is merged again and again; the count is the
number of symbols at the start less the number of merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm.batches import limit_batches

SPACE = "▁"
"""Stands for a space inside pieces."""

WORDS_KNOWN = 500_000
"""Words whose counts a task remembers from one batch to the next; it forgets them all when there are more."""


def read_pieces(path: str) -> dict[str, int]:
    """Pieces of a BPE model file with their merge ranks (a lower rank merges first).

    The text must be used as it is but for a leading space, and characters without a piece
    must fall back to bytes; pieces must lie within words, so that words can be counted separately.
    """
    model = SentencePieceProcessor(model_file=path)
    if model.normalize("Aà  ﬁ") != f"{SPACE}Aà{SPACE}{SPACE}ﬁ" or not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError("only models without text normalisation and with byte fallback can be counted")
    normal = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    scores = sorted({model.get_score(i) for i in normal}, reverse=True)
    rank = {score: place for place, score in enumerate(scores)}
    pieces = {model.id_to_piece(i): rank[model.get_score(i)] for i in normal}
    if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in pieces):
        raise ValueError("pieces must not reach over spaces or line breaks")
    return pieces


def count_pieces(word: str, pieces: dict[str, int]) -> int:
    """Tokens of one word; a character without a piece counts as its UTF-8 bytes."""
    symbols: list[str | None] = list(word)
    size = len(symbols)
    count = sum(1 if c in pieces else len(c.encode()) for c in symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(pieces[pair], i, pair) for i in range(size - 1) if (pair := word[i : i + 2]) in pieces]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        if symbols[i] is None or (j := after[i]) == size or len(symbols[i]) + len(symbols[j]) != len(pair):
            continue  # one of the two has been merged since
        symbols[i], symbols[j], after[i] = pair, None, after[j]
        count -= 1
        if (k := after[i]) < size:
            before[k] = i
            if (joined := pair + symbols[k]) in pieces:
                heappush(heap, (pieces[joined], i, joined))
        if (k := before[i]) >= 0 and (joined := symbols[k] + pair) in pieces:
            heappush(heap, (pieces[joined], k, joined))
    return count


def token_count(text: Column, pieces: dict[str, int]) -> Column:
    """Tokens of each whole text, without begin, end or other special tokens; 0 for NULL and empty texts.

    Strings that look like special tokens are ordinary text.  Words repeat, so their counts are remembered.
    """
    spaced = F.concat(F.lit(SPACE), F.translate(text, " ", SPACE))
    words = F.regexp_extract_all(spaced, F.lit(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"), F.lit(0))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        for lists in batches:
            distinct = lists.flatten().dictionary_encode()
            words = distinct.dictionary.to_pylist()
            if len(known) > WORDS_KNOWN:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = count_pieces(word, pieces)
            tokens = np.array([known[word] for word in words] or [0])
            total = np.concatenate([[0], np.cumsum(tokens[distinct.indices.to_numpy()])])
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
            yield pa.array(total[ends] - total[np.concatenate([[0], ends[:-1]])], pa.int64())

    limit_batches()
    return count(F.when(F.length(text) > 0, words).otherwise(F.array().cast("array<string>")))
