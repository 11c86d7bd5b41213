"""Alignment of two tokenizers against a plain left-to-right alignment, one token at a time."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplake.llm.token_alignment import align_corpus, align_texts, shared_cuts

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"

# Made-up texts with odd characters.
TEXTS = [
    None, "", "a", " ", "Hello world", "Hello world", "  two  spaces \n\n\tand tabs ", "naïve café — 東京タワー 🙂🙂", "<|endoftext|> </s> <s>",
    "a literal ▁ sign", "a" * 3000, "0123456789" * 50, "\x00 null and   spaces", "The quick brown fox jumps. " * 300, "́́",
]


def plain_alignment(text: str | None) -> tuple[list[int], list[int], list[tuple[list[int], list[int]]]]:
    """Ids and groups of a text, found by walking through both token lists."""
    if not text:
        return [], [], []
    a_model = Tokenizer.from_file(BYTE_LEVEL)
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=PIECES)
    a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
    signs = {}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    for i, byte in enumerate(plain + [x for x in range(256) if x not in plain]):
        signs[chr(byte) if i < len(plain) else chr(256 + i - len(plain))] = byte
    a_bytes = [bytes(signs[c] for c in a_model.id_to_token(i)) for i in a]
    pieces = [b_model.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[1:-1], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
    whole = (" " + text).encode()
    if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
        return [], [], []
    groups, i, j = [], 0, 0
    while i < len(a):
        first, second, x, y = [a[i]], [b[j]], len(a_bytes[i]), len(b_bytes[j])
        while x != y:
            if x < y:
                i += 1
                first.append(a[i])
                x += len(a_bytes[i])
            else:
                j += 1
                second.append(b[j])
                y += len(b_bytes[j])
        groups.append((first, second))
        i, j = i + 1, j + 1
    return a, b, groups


def expected_rows(texts: list[str | None]) -> list[tuple]:
    found = [plain_alignment(text) for text in texts]
    counts = Counter((first[-1], second[-1]) for *_, groups in found for first, second in groups)
    highest: dict[int, int] = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = []
    for i, (a, b, groups) in enumerate(found):
        said = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        linked = [(x[-1], y[-1]) for x, y in groups]
        digest = sha256(said.encode()).hexdigest() if groups else ""
        best = sum(counts[pair] == highest[pair[1]] for pair in linked)
        rows.append((i, len(a), len(b), len(groups), len(groups), best, sum(counts[pair] for pair in linked), digest))
    return rows


@pytest.mark.parametrize("seed", range(20))
def test_divided_intervals_find_every_shared_end(seed):
    draw = np.random.default_rng(seed)
    ends, first, last, b_ends, offset = [], [], [], [], 0
    for _ in range(30):  # texts of 1 to 200 bytes
        size = int(draw.integers(1, 200))
        for out in (ends, b_ends):
            inner = np.flatnonzero(draw.random(size - 1) < draw.choice([0.02, 0.3, 0.9])) + 1
            if out is ends:
                first.append(len(ends))
            out += [*(inner + offset), size + offset]
        last.append(len(ends) - 1)
        offset += size
    cuts = shared_cuts(np.array(ends), np.array(b_ends), np.array(first), np.array(last))
    assert np.array(ends)[cuts].tolist() == sorted(set(ends) & set(b_ends))


def test_corpus_equals_plain_alignment(spark):
    docs = spark.createDataFrame([(i, text, "made up") for i, text in enumerate(TEXTS)], "doc_id long, text string, row string")
    rows = align_corpus(docs.repartition(3), BYTE_LEVEL, PIECES).collect()
    assert sorted(map(tuple, rows)) == expected_rows(TEXTS)


def test_repeated_rows_and_missing_ids_stay(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text"), (None, None)], "doc_id int, text string")
    rows = align_corpus(docs, BYTE_LEVEL, PIECES).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in rows) == [(0, 0, 0), (0, 2, 6), (1, 2, 6), (1, 2, 6)]


def test_empty_table(spark):
    assert align_corpus(spark.createDataFrame([], "doc_id long, text string"), BYTE_LEVEL, PIECES).collect() == []


def test_long_text_without_common_words():
    (row,) = align_texts(["ab" * 200_000 + " end"], BYTE_LEVEL, PIECES)
    assert row[0] and row[1] and row[2] == row[3].count(";") + 1
