"""Score documents with a stupid-backoff language model of the corpus itself.

A word is worth the share of the times that the two before it were followed by it.  If
they never were, a shorter context counts, at 0.4 times its share, and so on.  Documents
are dealt into groups, and each is scored by the counts of all other groups, or every
text would explain itself.

Each group counts its n-grams and sends them as sorted hashes, cut into ranges.  Each
range is summed over all groups and answers every group with counts in the order of the
hashes it sent, which the group finds again from its texts.  A group sends an n-gram
once, however frequent it is, so none is too much for a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.near_duplicates import STEP, mixed
from shoplake.sources.tables import read_table

ORDER = 3
BACKOFF = 0.4
#: A word that no other group has is worth as much as half an occurrence.
UNSEEN = 0.5
GROUP_DOCUMENTS, LEAST_GROUPS = 2000, 8
#: With so many bits, and one more for each doubling of the groups, one n-gram in about a million is taken for another.
HASH_BITS = 41
#: Texts are hashed so many at a time, which keeps the numbers in the processor's cache.
HASHED_TEXTS = 32
#: Each character is a word in scripts without spaces (Thai to Burmese, Khmer, kana, Han), as is each punctuation mark.
SINGLE = [
    (0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF),
    (0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E), (0x2010, 0x2027), (0x3001, 0x303F),
]
SPACE, LETTER, WORD = 0, 1, 2
KIND = np.full(0x110000, LETTER, np.uint8)
KIND[[code for code in range(0x3001) if chr(code).isspace()]] = SPACE
for first, last in SINGLE:
    KIND[first : last + 1] = WORD


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the number of words of each text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(text) for text in texts], np.int64)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    kind = KIND[codes]
    begins = np.append(True, kind[:-1] != LETTER)[: len(kind)] | (kind == WORD)
    begins[starts] = True
    chars = np.flatnonzero(kind != SPACE)
    begins = np.flatnonzero(begins[chars])
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    place = np.arange(len(chars)) - np.repeat(begins, np.diff(begins, append=len(chars)))
    hashes = np.add.reduceat(mixed((place.astype(np.uint64) << np.uint64(21)) + codes[chars] + STEP), begins)
    return hashes, np.diff(np.searchsorted(chars[begins], np.append(0, np.cumsum(sizes))))


def ngrams(texts: list[str], bits: int, order: int = ORDER) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The text of each word, and for each length the n-gram that ends there and whether its text has it whole."""
    slices = [word_hashes(texts[i : i + HASHED_TEXTS]) for i in range(0, len(texts), HASHED_TEXTS)]
    codes, sizes = (np.concatenate(column) for column in zip(*slices))
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams, whole = [], []
    shorter = np.zeros(len(codes), np.uint64)
    for n in range(1, order + 1):
        gram = mixed(shorter + codes + np.uint64(n))
        grams.append(gram >> np.uint64(64 - bits))
        whole.append(place >= n - 1)
        shorter = np.append(np.zeros(1, np.uint64), gram)[: len(gram)]
    return text, grams, whole


def counted(grams: list[np.ndarray], whole: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams in order and their counts; n-gram 0 stands for all words."""
    found, n = np.unique(np.concatenate([g[w] for g, w in zip(grams, whole)]), return_counts=True)
    return np.append(np.zeros(1, np.uint64), found), np.append(len(grams[0]), n)


def places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` stands in ``known``, which has them all, sorted and evenly spread: a table of their leading bits leads close."""
    lead = np.uint64(max(0, int(known[-1]).bit_length() - len(known).bit_length()))
    starts = np.searchsorted(known, np.arange(int(known[-1] >> lead) + 1, dtype=np.uint64) << lead)
    at = starts[wanted >> lead]
    short = np.flatnonzero(known[at] < wanted)
    while len(short):
        at[short] += 1
        short = short[known[at[short]] < wanted[short]]
    return at


def packed(numbers: np.ndarray) -> bytes:
    """First all lowest bytes, then all second ones and so on: the high ones, mostly zeros, compress to nothing."""
    return numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``score``, the mean natural logarithm of the worth of a text's words.

    ``docs`` has ``doc_id`` and ``text``, read in lower case.  A text that is null or
    has no words has a null score.  Repeated rows are scored each.
    """
    groups = max(LEAST_GROUPS, -(-docs.count() // GROUP_DOCUMENTS))
    bits = HASH_BITS + groups.bit_length()
    edges = np.arange(groups, dtype=np.uint64) * np.uint64(2**bits // groups)
    dealt = docs.select("doc_id", F.lower("text").alias("text"), F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("part"))

    def count(group: pa.Table) -> pa.Table:
        _, grams, whole = ngrams([text or "" for text in group["text"].to_pylist()], bits)
        found, n = counted(grams, whole)
        cuts = np.searchsorted(found, edges[1:])
        steps = [packed(np.diff(own, prepend=edge)) for edge, own in zip(edges, np.split(found, cuts))]
        sums = [packed(own) for own in np.split(n, cuts)]
        return pa.table({"part": np.full(groups, group["part"][0].as_py()), "range": np.arange(groups), "steps": steps, "n": sums})

    def add(ranges: pa.Table) -> pa.Table:
        found = [np.cumsum(unpacked(steps), dtype=np.uint64) for steps in ranges["steps"].to_pylist()]
        n = np.concatenate([unpacked(sums) for sums in ranges["n"].to_pylist()]).astype(np.int64)
        grams = np.concatenate(found)
        gram = places(np.unique(grams), grams) if len(grams) else np.zeros(0, np.int64)
        others = np.bincount(gram, n).astype(np.int64)[gram] - n
        answers = [packed(own) for own in np.split(others, np.cumsum([len(own) for own in found])[:-1])]
        return pa.table({"part": ranges["part"], "range": ranges["range"], "others": pa.array(answers, pa.binary())})

    def score(group: pa.Table, ranges: pa.Table) -> pa.Table:
        texts = [text or "" for text in group["text"].to_pylist()]
        text, grams, whole = ngrams(texts, bits)
        known, _ = counted(grams, whole)
        others = np.concatenate([unpacked(own) for own in ranges.sort_by("range")["others"].to_pylist()]).astype(np.int64)
        everything = max(1, int(others[0]))
        before = np.full(len(text), everything)
        worth = np.full(len(text), UNSEEN / everything) * BACKOFF ** (ORDER - 1)
        for n, (gram, has) in enumerate(zip(grams, whole), 1):
            times = np.zeros(len(gram), np.int64)
            times[has] = others[places(known, gram[has])]
            seen = times > 0
            worth[seen] = BACKOFF ** (ORDER - n) * times[seen] / before[seen]
            before = np.append(1, times[:-1])[: len(times)]
        sizes = np.bincount(text, minlength=group.num_rows)
        sums = np.bincount(text, np.log(worth), group.num_rows)
        means = pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)
        return pa.table({"doc_id": group["doc_id"], "n_chars": pa.array([len(t) for t in texts], pa.int64()), "score": means})

    counts = dealt.groupBy("part").applyInArrow(count, "part long, range long, steps binary, n binary")
    others = counts.groupBy("range").applyInArrow(add, "part long, range long, others binary")
    return dealt.groupBy("part").cogroup(others.groupBy("part")).applyInArrow(score, "doc_id long, n_chars long, score double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return score_documents(read_table(spark, source_dir, "documents"))
