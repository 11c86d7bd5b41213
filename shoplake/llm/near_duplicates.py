"""Find near-duplicate documents with ProbMinHash signatures.

A document is its set of word shingles, each weighted by the logarithm of how often
it occurs.  Every shingle arrives at random places of the signature at the times of
a Poisson process whose rate is its weight, and each place keeps the first to
arrive; a shingle stops once all places have earlier arrivals.  Two signatures agree
at a place with the probability Jaccard similarity of their documents.  A document that
repeats shingles has a second signature with equal weights, which agrees with the plain
Jaccard similarity that links are made of.

Documents whose signatures agree in a band of places form families.  Within a
family, similarity is verified on the shingles themselves.  Exact copies are one
document to all this.  Large families are verified in pairs of blocks, so no task
holds a whole one, and only links that join what was apart are written.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh3_64_intdigest

from shoplake.llm.batches import text_slices, with_columns
from shoplake.llm.components import connected_components
from shoplake.session import shared_dir
from shoplake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With these, documents of similarity 0.8 share a band with probability 0.99998.
BANDS, BAND_PLACES = 28, 5
FAMILY_BLOCK = 256
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different runs of so many words, in order, and their counts; a shorter text is one run."""
    hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
    if not len(hashes):
        return hashes, hashes
    runs = max(1, len(hashes) - words + 1)
    joined = np.zeros(runs, np.uint64)
    for i in range(min(words, len(hashes))):
        joined = mixed(joined + STEP) + hashes[i : i + runs]
    return np.unique(joined, return_counts=True)


def signature(elements: np.ndarray, weights: np.ndarray, places: int) -> np.ndarray:
    """ProbMinHash: the element that arrives first at each place."""
    first, owner = np.full(places, np.inf), np.zeros(places, np.uint64)
    time, state = np.zeros(len(elements)), elements
    while len(elements):
        state = mixed(state + STEP)
        time = time - np.log1p((state >> np.uint64(11)) * -(2.0**-53)) / weights
        early = time < first.max()
        elements, weights, time, state = elements[early], weights[early], time[early], state[early]
        latest_first = np.argsort(-time, kind="stable")
        place = (mixed(state ^ STEP) % np.uint64(places)).astype(np.int64)[latest_first]
        arrived = np.full(places, np.inf)
        newest = np.zeros(places, np.uint64)
        arrived[place], newest[place] = time[latest_first], elements[latest_first]  # the earliest is written last
        sooner = arrived < first
        first[sooner], owner[sooner] = arrived[sooner], newest[sooner]
    return owner


def bands(text: str) -> list[int]:
    """One number per band of the text's signatures; none for a text without words.

    Without repeated shingles both signatures are the same.
    """
    elements, counts = shingles(text)
    if not len(elements):
        return []
    weights = [np.ones(len(elements))]
    if counts.max() > 1:
        weights.append(1 + np.log2(counts))
    places = np.stack([signature(elements, own, BANDS * BAND_PLACES).reshape(BANDS, BAND_PLACES) for own in weights])
    key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(weights), 1))
    for i in range(BAND_PLACES):
        key = mixed(key + STEP) + places[:, :, i]
    return np.unique(key.view(np.int64)).tolist()


def with_bands(texts: DataFrame) -> DataFrame:
    """Replace column ``text`` by ``bands``."""

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            keys = [bands(text or "") for text in batch["text"].to_pylist()]
            yield with_columns(batch, "text", bands=pa.array(keys, pa.list_(pa.int64())))

    return texts.mapInArrow(signed, texts.drop("text").schema.add("bands", ArrayType(LongType())))


def with_shingles(texts: DataFrame) -> DataFrame:
    """Replace column ``text`` by ``shingles``, its different shingles in binary form."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = [shingles(text or "")[0].tobytes() for text in batch["text"].to_pylist()]
            yield with_columns(batch, "text", shingles=pa.array(sets, pa.binary()))

    return texts.mapInArrow(cut, texts.drop("text").schema.add("shingles", "binary"))


def joining_links(sets: list[np.ndarray], least: float) -> list[tuple[int, int]]:
    """Links of Jaccard similarity ``least`` or more that join all sets which such links connect.

    One set at a time is compared with all others.  Sets that are already joined
    need no comparison with each other, so it ends when all sets that weren't
    compared yet are in one part.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    part, open_, links = np.arange(len(sets)), np.ones(len(sets), bool), []
    while True:
        parts = np.bincount(part[open_], minlength=len(sets))
        apart = np.flatnonzero(open_ & (part != parts.argmax()))
        if not len(apart):
            return links
        one = apart[0]
        open_[one] = False
        own = np.zeros(codes.max() + 1, bool)
        own[codes[begins[one] : begins[one] + sizes[one]]] = True
        common = np.add.reduceat(own[codes], begins, dtype=np.int64)
        similar = common >= least * (sizes + sizes[one] - common)
        for label in np.unique(part[similar]):
            if label != part[one]:
                links.append((int(one), int(np.flatnonzero(similar & (part == label))[0])))
                part[part == label] = part[one]


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents joined by links of similarity ``least`` or more have the same class,
    named by its least ``doc_id``.  A null text is in a class of its own, as is a
    text without words that has no exact copy.
    """
    shared_dir(docs.sparkSession)
    key = F.coalesce(F.md5("text"), F.concat(F.lit("null "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    signed = with_bands(docs.select("doc_id", key.alias("key"), "text")).checkpoint()
    copies = signed.groupBy("key").agg(F.min("doc_id").alias("first"), F.min("bands").alias("bands"))
    banded = copies.select("first", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("first").alias("leader"), F.count("*").alias("n")).where("n > 1")
    collisions = banded.join(leaders, "band").select(F.col("first").alias("a"), F.col("leader").alias("b"))
    families = connected_components(collisions).checkpoint()

    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / FAMILY_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != own) | (F.col("blocks") == 1)))
    members = docs.select("doc_id", "text").join(families, F.col("doc_id") == F.col("node")).drop("node")
    dealt = (
        with_shingles(members)
        .join(blocks, "component")
        .withColumnRenamed("doc_id", "node")
        .withColumn("other", other)
        .select("component", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"), "node", "shingles")
    )

    def verify(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        ids = group["node"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        links = np.array(joining_links(sets, least), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    links = dealt.groupBy("component", "low", "high").applyInArrow(verify, "a long, b long")
    classes = copies.select("key", "first").join(
        connected_components(links), F.col("first") == F.col("node"), "left"
    )
    named = classes.select("key", F.coalesce("component", "first").alias("class_id"))
    return signed.select("doc_id", "key").join(named, "key").select("doc_id", "class_id")


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, source_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class: the one with the least id.

    Of rows that repeat an id one stays.  Rows without an id have no place in a class and stay.
    """
    classes = near_duplicate_classes(docs)
    others = classes.where("doc_id != class_id").select("doc_id")
    repeated = docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))
