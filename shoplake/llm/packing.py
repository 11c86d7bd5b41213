"""Pack tokenized documents into as few sequences as possible.

A document's tokens end with an end token.  Documents longer than a sequence are
cut into whole sequences and one shorter first piece.  Pieces are packed in groups
of bounded size, so that packing runs in parallel.  In a group, best fit in
decreasing order fills the sequences; then a local search empties the least filled
ones: it moves a piece to another sequence, exchanges it for a smaller one, or
exchanges two for one, always so that the sum of squared fills grows.  The same search
then empties underfull sequences that different groups left.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import combinations_with_replacement
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.batches import text_slices
from shoplake.llm.vocabulary import encoding
from shoplake.session import shared_dir
from shoplake.sources.tables import read_table

CAPACITY = 1024
END_TOKEN = 2
#: Pieces are packed in groups of about as many documents.
GROUP_DOCUMENTS = 4000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECE_NAMES = [field.split()[0] for field in PIECE.split(", ")]


def _pieces(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """Number, start, length and checksum of each piece; only the first may be shorter than a sequence."""
    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
        yield piece, start, end - start, crc32(ids[start:end].astype("<u4").tobytes())


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each document of ``docs`` (``doc_id``, ``text``); a null text is an end token alone."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(tokenizer)
        for batch in text_slices(batches, "text"):
            rows = [
                (doc_id, *piece)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                for piece in _pieces(np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), END_TOKEN), capacity)
            ]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], PIECE_NAMES)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


def best_fit(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Put each size, largest first, into the fullest bin that has room; the bins' sizes."""
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []  # room and bin, in order
    for size in sorted(sizes, reverse=True):
        at = bisect_left(rooms, (size, 0))
        room, which = rooms.pop(at) if at < len(rooms) else (capacity, len(bins))
        if which == len(bins):
            bins.append([])
        bins[which].append(size)
        if room > size:
            insort(rooms, (room - size, which))
    return bins


@lru_cache(maxsize=1 << 14)
def _best_exchange(giver: tuple[int, ...], taker: tuple[int, ...], room: int) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
    """What the giver gives and gets so that the taker fills up most: one or two for none, one or two."""
    best, exchange = 0, None
    for given in [(a,) for a in set(giver)] + [p for p in set(combinations_with_replacement(giver, 2)) if p[0] != p[1] or giver.count(p[0]) > 1]:
        back = [()] if len(given) == 1 else []
        back += [(a,) for a in set(taker)]
        if len(given) == 1:
            back += [p for p in set(combinations_with_replacement(taker, 2)) if p[0] != p[1] or taker.count(p[0]) > 1]
        for got in back:
            gain = sum(given) - sum(got)
            if best < gain <= room:
                best, exchange = gain, (given, got)
            if best == room:
                return exchange
    return exchange


def empty_bins(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Exchange sizes between underfull bins until as few bins remain as their sum needs, or nothing moves."""
    least = -(-sum(map(sum, bins)) // capacity)
    full = [b for b in bins if sum(b) == capacity]
    under = sorted((b for b in bins if sum(b) < capacity), key=sum)
    while len(full) + len(under) > least:
        giver, moved = under[0], False
        for taker in sorted(under[1:], key=sum):  # the roomiest first
            room = capacity - sum(taker)
            while giver and room and (found := _best_exchange(tuple(sorted(giver)), tuple(sorted(taker)), room)):
                given, got = found
                if sum(taker) + sum(given) - sum(got) <= sum(giver):
                    break  # squared fill must grow
                for size in given:
                    giver.remove(size)
                    taker.append(size)
                for size in got:
                    taker.remove(size)
                    giver.append(size)
                room, moved = capacity - sum(taker), True
        if not moved:
            break
        full += [b for b in under if sum(b) == capacity]
        under = sorted((b for b in under if 0 < sum(b) < capacity), key=sum)
    return full + under


def _pack_groups(pieces: DataFrame, group: Column, first: int, capacity: int) -> DataFrame:
    """Pack each group of pieces; sequences that exist already (``sequence_id``) are where the search starts.

    Groups are numbered from ``first`` on.  ``fill`` is the length of a piece's sequence.
    """
    begun = "sequence_id" in pieces.columns

    def place(table: pa.Table) -> pa.Table:
        number = first + table["pack_group"][0].as_py()
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        if begun:
            held = defaultdict(list)
            for length, sequence in zip(lengths.tolist(), table["sequence_id"].to_pylist()):
                held[sequence].append(length)
            bins = [held[sequence] for sequence in sorted(held)]
        else:
            bins = best_fit(lengths.tolist(), capacity)
        next_row = dict(zip(*(x.tolist() for x in np.unique(-lengths, return_index=True))))
        sequence, offset, fill = (np.zeros(len(lengths), np.int64) for _ in range(3))
        for i, sizes in enumerate(empty_bins(bins, capacity)):
            at = 0
            for size in sizes:
                row = next_row[-size]
                next_row[-size] = row + 1
                sequence[row], offset[row], fill[row] = number << 32 | i, at, sum(sizes)
                at += size
        table = table.select(PIECE_NAMES)
        for name, column in (("sequence_id", sequence), ("offset", offset), ("fill", fill)):
            table = table.append_column(name, pa.array(column))
        return table

    dealt = pieces.withColumn("pack_group", group)
    return dealt.groupBy("pack_group").applyInArrow(place, PIECE + ", sequence_id long, offset long, fill long")


def pack(pieces: DataFrame, documents: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece; ``documents`` tells how many groups to make.

    Every group leaves a few underfull sequences.  Those of many groups meet in new
    groups, where the search empties some of them, and so on until one group holds
    them all, or until more than three quarters of the groups stay.
    """
    groups, first, done = max(1, -(-documents // GROUP_DOCUMENTS)), 0, []
    packed = _pack_groups(pieces, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)), first, capacity)
    while groups > 1:
        shared_dir(pieces.sparkSession)
        packed = packed.checkpoint()
        rest = packed.where(F.col("fill") < capacity)
        fewer = max(1, -(-rest.count() // GROUP_DOCUMENTS))
        done.append(packed.where(F.col("fill") == capacity))
        first += groups
        packed = _pack_groups(rest, F.pmod(F.xxhash64("sequence_id"), F.lit(fewer)), first, capacity)
        groups = fewer if fewer <= 0.75 * groups else 1
    return reduce(DataFrame.union, done, packed).drop("fill")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack whole documents; repeated documents are packed as often as they occur."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(tokenized_pieces(docs, tokenizer), docs.count())


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences."""
    return pack_documents(read_table(spark, source_dir, "documents"))
