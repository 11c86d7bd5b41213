"""Align the tokens of two tokenizers over the same text.

Both tokenizers cover the text's bytes, so their tokens can be compared where they
end.  A byte offset at which a token of each ends is a shared cut.  Alignment divides
and conquers: in an interval it looks for the shared cut nearest to the middle, by
bisecting the other tokenizer's ends, and goes on in both halves; an interval without
a cut is a group.  All intervals of a batch of texts take each step together, so that
the work runs on whole arrays.

The two tokens that end at a cut are linked.  How often the corpus links two token ids
tells which id of one vocabulary stands for an id of the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.batches import text_slices
from shoplake.llm.vocabulary import encoding
from shoplake.session import shared_dir
from shoplake.sources.tables import read_table

#: Texts are aligned in slices of about so many bytes.
SLICE = 1 << 20
#: Up to so many linked id pairs are broadcast (about 50 MB); more are joined by a shuffle.
BROADCAST_PAIRS = 1 << 20
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,times:int>>"


@lru_cache(maxsize=2)
def piece_model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The model at ``path`` and the bytes of each of its ids."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    signs = (bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in ids)
    return model, [*signs]


@lru_cache(maxsize=2)
def byte_tokens(path: str) -> list[bytes]:
    """The bytes of each id of the byte-level vocabulary at ``path``."""
    encoder = encoding(path)
    return [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]


@lru_cache(maxsize=1)
def _written(size: int) -> list[str]:
    """Every id below ``size`` in digits, followed by each of the signs ``,`` ``|`` ``;`` and nothing."""
    return [f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(size)]


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``a_ends`` of all ends that ``b_ends`` has too, in order.

    ``first`` and ``last`` are the first and last token of each text, whose last end is shared.
    """
    found = [last]
    while len(first):
        middle, cut = (first + last) // 2, np.full(len(first), -1)
        near, far = 0, 1  # how far from the middle to look
        undecided = np.flatnonzero(first < last)
        while len(undecided):
            away = np.arange(near, far)
            tried = middle[undecided, None] + np.stack([-away, away], axis=1).ravel()
            inside = (tried >= first[undecided, None]) & (tried < last[undecided, None])
            ends = a_ends[np.where(inside, tried, 0)]
            shared = inside & (b_ends[np.searchsorted(b_ends, ends)] == ends)
            nearest = shared.argmax(axis=1)
            hit = shared[np.arange(len(undecided)), nearest]
            cut[undecided[hit]] = tried[hit, nearest[hit]]
            undecided = undecided[~hit & inside.any(axis=1)]
            near, far = far, 2 * far
        split = cut >= 0
        found.append(cut[split])
        first, last = np.stack([first[split], cut[split] + 1], axis=1).ravel(), np.stack([cut[split], last[split]], axis=1).ravel()
    return np.sort(np.concatenate(found))


def _ends(ids: list[list[int]], tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and the byte offset at which each ends."""
    flat = np.fromiter(chain.from_iterable(ids), np.int64, sum(map(len, ids)))
    return flat, np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens))[flat])


def align_texts(texts: list[str], byte_vocabulary: str, piece_vocabulary: str) -> list[tuple[int, int, int, str, list[tuple[int, int, int]]]]:
    """Numbers of tokens and of groups, the groups and the links of each text."""
    encoder, (model, b_tokens), a_tokens = encoding(byte_vocabulary), piece_model(piece_vocabulary), byte_tokens(byte_vocabulary)
    out: list = [(0, 0, 0, "", [])] * len(texts)
    a_ids, b_ids = [encoder.encode_ordinary(" " + text) for text in texts], model.encode(texts, num_threads=1)
    kept = []
    for i, text in enumerate(texts):
        whole = b" " + text.encode()
        if text and b"".join(map(a_tokens.__getitem__, a_ids[i])) == whole == b"".join(map(b_tokens.__getitem__, b_ids[i])):
            kept.append(i)
    if not kept:
        return out
    a_counts, b_counts = (np.array([len(ids[i]) for i in kept]) for ids in (a_ids, b_ids))
    a, a_ends = _ends([a_ids[i] for i in kept], a_tokens)
    b, b_ends = _ends([b_ids[i] for i in kept], b_tokens)
    a_last, b_last = np.cumsum(a_counts) - 1, np.cumsum(b_counts) - 1
    a_cuts = shared_cuts(a_ends, b_ends, a_last - a_counts + 1, a_last)
    b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])

    # Each group's ids of one tokenizer, then those of the other; a token is followed by a comma unless a part ends.
    size = max(len(a_tokens), len(b_tokens))
    a_code, b_code = a.copy(), b.copy()
    a_code[a_cuts] += size
    b_code[b_cuts] += 2 * size
    b_code[b_last] += size
    a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.repeat(b_cuts + 1 - b_sizes, a_sizes)] = a_code
    codes[np.arange(len(b)) + np.repeat(a_cuts + 1, b_sizes)] = b_code

    ends = np.searchsorted(a_cuts, a_last) + 1  # groups up to each text's end
    pairs = a[a_cuts] << 32 | b[b_cuts]
    written, token, group = _written(size), 0, 0
    for i, n_a, n_b, end in zip(kept, a_counts.tolist(), b_counts.tolist(), ends.tolist()):
        groups = "".join(map(written.__getitem__, codes[token : token + n_a + n_b].tolist()))
        linked, times = np.unique(pairs[group:end], return_counts=True)
        out[i] = n_a, n_b, end - group, groups, (linked >> 32, linked & 0xFFFFFFFF, times)
        token, group = token + n_a + n_b, end
    return out


def aligned(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Groups and links of every text of ``docs`` (``doc_id``, ``text``), with a number for each row.

    ``groups`` is written ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers, group by group.
    ``links`` counts the pairs of tokens that end together.  A text that is null or
    empty, or that a tokenizer doesn't give back byte for byte behind one space, has
    neither.  Repeated rows stay, other columns of ``docs`` go.
    """

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        for batch in text_slices(batches, "text", SLICE):
            texts = [text or "" for text in batch["text"].to_pylist()]
            *columns, links = zip(*align_texts(texts, byte_vocabulary, piece_vocabulary))
            offsets = np.cumsum([0] + [len(link[0]) if link else 0 for link in links])
            parts = [np.concatenate([np.zeros(0, np.int64)] + [link[k] for link in links if link]) for k in range(3)]
            struct = pa.StructArray.from_arrays([pa.array(p, pa.int32()) for p in parts], ["a", "b", "times"])
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)] + [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), struct)]
            names = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "links"]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], *arrays], names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(align, ALIGNED)


def pair_counts(links: DataFrame) -> DataFrame:
    """How often all texts link two ids, and whether no other first id is linked to the second more often."""
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def align_corpus(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Each document's alignment in figures, with how common its links are in all of ``docs``.

    Adds to the numbers of tokens and groups: ``n_links``; ``n_best``, the links whose
    pair is the most frequent one of its second id, ties included; ``count_sum``, the
    sum of the links' corpus-wide counts; and the SHA-256 of ``groups``.  Texts are
    tokenized once: what the counting needs of them is stored in the shared folder.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/alignment-{uuid4().hex}"
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned(docs, byte_vocabulary, piece_vocabulary).select(
        "row", "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest, "links"
    ).write.parquet(f"{folder}/documents")
    stored = spark.read.parquet(f"{folder}/documents")
    links = stored.select("row", F.inline("links"))
    pair_counts(links).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    if pairs.count() <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    sums = links.join(pairs, ["a", "b"]).groupBy(F.col("row").alias("of")).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count") * F.col("times")).alias("count_sum"),
    )
    none = F.lit(0).cast("long")
    return stored.drop("links").join(sums, F.col("row") == F.col("of"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, source_dir, "documents")
    return align_corpus(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
