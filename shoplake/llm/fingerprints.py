"""Fingerprint documents with Order MinHash.

A text is the sequence of its runs of K characters, each numbered by how often the
run occurred before.  Every sketch ranks these numbered runs by a hash of its own,
selects the least few, puts them back in text order and hashes the ordered tuple.
Texts agree in a sketch if the selected runs are the same in the same order, so the
share of equal sketches falls with every insertion, deletion and move.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.batches import text_slices
from shoplake.llm.near_duplicates import mixed
from shoplake.session import shared_dir
from shoplake.sources.tables import read_table

RUN_CHARS = 10
SKETCHES = 48
#: So many runs make the tuple of a sketch.
TUPLE = 2
#: Long texts are hashed in stretches, to bound memory.
STRETCH = 1 << 14
ODD = np.uint64(0x9E3779B97F4A7C15)


MULTIPLIERS = (mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64) * ODD) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def numbered_runs(text: str, chars: int = RUN_CHARS) -> np.ndarray:
    """A 32-bit hash of every run with its number, in text order; a shorter text is one run."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    count = len(codes) - chars + 1
    if count < 1:
        codes, count = np.append(codes, np.zeros(chars - len(codes), np.uint64)), 1
    runs = np.zeros(count, np.uint64)
    for i in range(chars):
        runs = runs * ODD + codes[i : i + count]
    runs = mixed(runs)
    order = np.argsort(runs, kind="stable")
    new = np.append(True, np.diff(runs[order]) != 0)
    place = np.arange(count)
    number = np.empty(count, np.uint64)
    number[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return (mixed(runs + number * ODD) >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str) -> str:
    """The sketches of a text as four hexadecimal digits each; equal texts have equal fingerprints."""
    runs = numbered_runs(text)
    selected = min(TUPLE, len(runs))
    places = []
    for begin in range(0, len(runs), STRETCH):
        ranks = MULTIPLIERS[:, None] * runs[None, begin : begin + STRETCH]
        rows = np.arange(SKETCHES)
        for _ in range(min(selected, ranks.shape[1])):
            least = ranks.argmin(axis=1)
            places.append(least + begin)
            ranks[rows, least] = np.uint32(0xFFFFFFFF)
    places = np.stack(places, axis=1)
    if places.shape[1] > selected:
        ranks = MULTIPLIERS[:, None] * runs[places]
        places = np.take_along_axis(places, np.argsort(ranks, axis=1, kind="stable")[:, :selected], axis=1)
    sketch = np.zeros(SKETCHES, np.uint64)
    for column in np.sort(places, axis=1).T:
        sketch = mixed(sketch + ODD) + runs[column]
    return (mixed(sketch) >> np.uint64(48)).astype(">u2").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share of common runs in the same order, from 0 to 1: 1 for equal fingerprints.

    A sketch needs all runs of its tuple to agree, hence the root.
    """
    a, b = (np.frombuffer(bytes.fromhex(x), ">u2") for x in (one, other))
    return float((a == b).mean() ** (1 / TUPLE))


FINGERPRINTS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
NAMES = [field.split()[0] for field in FINGERPRINTS.split(", ")]


def comparison(doc_id: int, text: str, own: str, after: str, next_print: str) -> tuple:
    """The result's row for a document and the text after it, given the fingerprints of both."""
    half = len(text) // 2
    edited = text[: len(text) - half] + after[:half]
    edited_print = fingerprint(edited)
    digest = sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), digest, own, edited_print, likeness(own, edited_print), likeness(own, next_print)


def _compare_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted partition with the next one.

    The last row's next one is in another partition.  It comes out uncompared, with
    its text, the text of the partition's first row, and the partition's number.
    """
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int32(), pa.string(), pa.string()]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*NAMES, "part", "text", "first_text"])

    first = held = part = None
    for batch in text_slices(batches, "text"):
        rows, part = [], batch["part"][0].as_py()
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            now = doc_id, text, fingerprint(text)
            if held is None:
                first = text
            else:
                rows.append((*comparison(*held, *now[1:]), None, None, None))
            held = now
        yield made(rows)
    if held is not None:
        yield made([(held[0], *[None] * 6, part, held[1], first)])


def _compare_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare ``text`` with ``after`` in each row."""
    for batch in text_slices(batches, "text"):
        rows = [comparison(i, t, fingerprint(t), a, fingerprint(a)) for i, t, a in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "after")))]
        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], NAMES)


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how near they are.

    The edited text has the second half replaced by as many characters from the
    begin of the next document by descending id, or all it has; after the last
    comes the first.  A null text is empty; rows without an id have no neighbours
    and are left out; copies of a row follow each other.

    Documents are sorted into ranges of ids, and each task reads its range once, a
    few texts at a time.  Only the last document of each range is compared afterwards.
    """
    shared_dir(docs.sparkSession)
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = F.col("doc_id").desc(), F.xxhash64("text")
    ranges = texts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    compared = ranges.mapInArrow(_compare_neighbours, FINGERPRINTS + ", part int, text string, first_text string").checkpoint()

    ends = compared.where("part is not null").select("doc_id", "part", "text", "first_text")  # a row for each range
    by_range = Window.orderBy("part")
    following = F.coalesce(F.lead("part").over(by_range), F.first("part").over(by_range))
    after = ends.select(F.col("part").alias("next_part"), F.col("first_text").alias("after"))
    pairs = ends.select("part").withColumn("next_part", following).join(ends, "part").join(after, "next_part")
    return compared.where("part is null").select(*NAMES).union(pairs.select("doc_id", "text", "after").mapInArrow(_compare_pairs, FINGERPRINTS))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with their edited texts and their neighbours."""
    return compare_with_edited(read_table(spark, source_dir, "documents").select("doc_id", "text"))
