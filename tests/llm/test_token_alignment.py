"""Token alignment against a plain version that compares all tokens of a text."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm import token_alignment
from orderlens.llm.token_alignment import Side, align_tokens, common_ends, token_links

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def made_up_texts() -> list[str | None]:
    """Made-up texts, some odd, with repeated ones; '▁' is a character that the pieces cannot spell."""
    pick = random.Random(5)
    words = "the straightforward counterexample naïve 東京都 😀 12345 don't  stop\n\n \t <|endoftext|> <s> ok! über ﬁ \x00 zzzzqqq".split(" ")
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(80)]
    return [*texts, *texts[:20], None, "", " ", "\n", "a", "▁a", " a", "x" * 30_000, " " * 12_000 + "a", "the of " * 20_000]


def spans(ids, tokens):
    end = 0
    for i in ids:
        yield i, end, (end := end + len(tokens[i]))


def plain_alignment(text, tokenizer, model, byte_of):
    """Token spans of both sides, groups as text and all overlapping pairs."""
    if not text:
        return [], [], "", []
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = model.encode(text)
    a_tokens = {i: bytes(byte_of[c] for c in tokenizer.id_to_token(i)) for i in set(a)}
    b_tokens = {i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in set(b)}
    if {b"".join(a_tokens[i] for i in a), b"".join(b_tokens[i] for i in b)} != {b" " + text.encode()}:
        return [], [], "", []
    a, b = list(spans(a, a_tokens)), list(spans(b, b_tokens))
    cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
    groups = defaultdict(lambda: ([], []))
    for side, tokens in enumerate((a, b)):
        at = 0
        for i, _, end in tokens:
            groups[at][side].append(str(i))
            at += end == cuts[at]
    links, j = [], 0
    for i, start, end in a:
        while b[j][2] <= start:
            j += 1
        k = j
        while k < len(b) and b[k][1] < end:
            links.append((i, b[k][0]))
            k += 1
    return a, b, ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups.values()), links


@pytest.mark.parametrize("chunk", [token_alignment.CHUNK_LINKS, 1])
def test_links_and_groups_equal_a_plain_version(spark, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_LINKS", chunk)
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    tokenizer.encode_special_tokens = True
    keep = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in keep} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in keep)}
    model = SentencePieceProcessor(model_file=PIECES)
    texts = made_up_texts()
    plain = [plain_alignment(text, tokenizer, model, byte_of) for text in texts]
    docs_with = Counter(pair for *_, links in plain for pair in set(links))
    best = defaultdict(int)
    for (a, _), count in docs_with.items():
        best[a] = max(best[a], count)
    expected = Counter(
        (
            i % 90,
            len(a),
            len(b),
            groups.count(";") + 1 if groups else 0,
            len(links),
            sum(docs_with[x] == best[x[0]] for x in links),
            sum(docs_with[x] for x in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for i, (a, b, groups, links) in enumerate(plain)
    )
    docs = spark.createDataFrame([(i % 90, text, 1, "x") for i, text in enumerate(texts)], "doc_id long, text string, id int, chunk string").repartition(3)
    assert Counter(map(tuple, token_links(docs, BYTE_LEVEL, PIECES).collect())) == expected
    found = align_tokens(docs, BYTE_LEVEL, PIECES).collect()
    assert Counter(map(tuple, found)) == Counter((i % 90, groups) for i, (*_, groups, _) in enumerate(plain))
    assert token_links(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0


def test_common_ends_of_random_stretches():
    pick = np.random.default_rng(3)
    for _ in range(300):
        sides, base = ([], []), 0
        for size in pick.integers(0, 60, 5):  # texts, some of them empty
            for side in sides:
                inner = np.flatnonzero(pick.random(max(size - 1, 0)) < pick.random()) + 1
                side.append(base + np.concatenate([inner, [size]]) if size else np.zeros(0, np.int64))
            base += size
        a, b = (Side(np.zeros(sum(map(len, s)), np.int64), np.concatenate(s).astype(np.int64), np.concatenate([[0], np.cumsum(list(map(len, s)))])) for s in sides)
        assert (common_ends(a, b) == np.isin(a.ends, b.ends)).all()
