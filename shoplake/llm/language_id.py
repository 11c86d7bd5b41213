"""Identify languages by cross-parsing entropy.

A text is parsed into phrases, each the longest stretch that occurs somewhere in
a language's sample text.  A text needs few, long phrases from a sample of its
own language and many short ones from others.  A suffix automaton of the sample
recognises its stretches.  Phrases times the bits that name a place in the
sample estimate the cross entropy; the language with the least wins.

The automata are tables of numbers, and many stretches of many texts are parsed
at once, so that all characters of all texts take part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.batches import text_slices, with_columns
from shoplake.sources.tables import read_table

UNKNOWN = "und"
#: The languages' sample: so many excerpts of so many characters from each.
SAMPLE_TEXTS = 40
EXCERPT_CHARS = 500
#: Frequent characters have a symbol of their own; others share the rest.
OWN_SYMBOLS, SHARED_SYMBOLS = 190, 64
#: A parse starts anew after so many characters.
LANE_CHARS = 512


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the stretches of ``symbols``; state 0 starts."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at != -1:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                twin = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = twin
                while at != -1 and moves[at].get(symbol) == target:
                    moves[at][symbol] = twin
                    at = link[at]
        last = new
    return moves


class CrossParser:
    """Counts the phrases that texts need from each language's sample."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in samples]
        self.bits = np.array([log2(len(sample) + 1) for _, sample in samples])
        common = Counter("".join(sample for _, sample in samples)).most_common(OWN_SYMBOLS)
        #: Symbol 0 fills lanes up and moves nothing.
        self.symbol = (1 + len(common) + np.arange(0x110000) % SHARED_SYMBOLS).astype(np.uint8)
        for i, (char, _) in enumerate(common):
            self.symbol[ord(char)] = 1 + i
        self.width = 1 + len(common) + SHARED_SYMBOLS
        tables, self.roots = [], []
        for _, sample in samples:
            root = sum(map(len, tables))  # each table ends with a state after an unknown symbol
            moves = suffix_automaton(self.symbol[[*map(ord, sample)]].tolist())
            start = np.full(self.width, root + len(moves))
            start[[*moves[0]]] = [root + to for to in moves[0].values()]
            table = np.tile(~start, (len(moves) + 1, 1)).astype(np.int32)  # ~state: a phrase ends before this symbol
            table[0] = start
            for state, row in enumerate(moves):
                table[state, [*row]] = [root + to for to in row.values()]
            table[:, 0] = root + np.arange(len(table))
            tables.append(table)
            self.roots.append(root)
        self.moves = np.concatenate(tables).ravel()

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per text and language."""
        sizes = np.array([len(text) for text in texts])
        lanes = -(-sizes // LANE_CHARS)
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        grid = np.zeros(lanes.sum() * LANE_CHARS, np.uint8)
        gaps = lanes * LANE_CHARS - sizes
        shift = np.repeat(np.cumsum(gaps) - gaps, sizes)
        grid[np.arange(len(codes)) + shift] = self.symbol[codes]
        grid = np.ascontiguousarray(grid.reshape(-1, LANE_CHARS).T).astype(np.int32)
        state = np.repeat(np.array(self.roots, np.int32)[:, None], grid.shape[1], axis=1)
        ended = np.zeros(state.shape, np.int32)
        for symbols in grid:
            state = self.moves.take(state * self.width + symbols)
            over = state >> 31
            ended -= over
            state ^= over
        per_lane = np.concatenate([np.zeros((len(self.roots), 1), np.int64), np.cumsum(ended + 1, axis=1)], axis=1)
        ends = np.cumsum(lanes)
        return (per_lane[:, ends] - per_lane[:, ends - lanes]).T

    def best(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The winning language of each text, and by which share it needs fewer bits than the next."""
        bits = self.phrases(texts) * self.bits
        order = np.sort(bits, axis=1)
        lead = 1 - order[:, 0] / np.maximum(order[:, min(1, len(self.names) - 1)], 1e-9) if len(self.names) > 1 else np.ones(len(texts))
        return [self.names[i] for i in bits.argmin(axis=1)], lead


@lru_cache(maxsize=2)
def parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """The parser for ``samples``, built once in each worker process."""
    return CrossParser(samples)


def language_samples(
    labelled: DataFrame, key: Column, texts: int = SAMPLE_TEXTS, chars: int = EXCERPT_CHARS
) -> tuple[tuple[str, str], ...]:
    """Per language in column ``lang``, its name and joined excerpts of ``chars`` characters from ``texts`` seeded texts."""
    draw = F.xxhash64(key)
    room = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    excerpt = F.lower(F.substr(F.col("text"), (F.pmod(draw, room) + 1).cast("int"), F.lit(chars)))
    seeded = Window.partitionBy("lang").orderBy("draw", "excerpt")
    picked = (
        labelled.where(F.col("lang").isNotNull() & F.rlike("text", F.lit(r"\p{L}")))
        .select("lang", draw.alias("draw"), excerpt.alias("excerpt"))
        .withColumn("place", F.row_number().over(seeded))
        .where(F.col("place") <= texts)
        .groupBy("lang")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "excerpt"))), lambda x: x.excerpt), "\n").alias("sample"))
    )
    return tuple((row["lang"], row["sample"]) for row in picked.orderBy("lang").collect())


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...], text: str = "text") -> DataFrame:
    """Replace column ``text`` by ``lang_pred`` and ``score``.

    The score, from 0 to 1, is the share of bits that the language saves against
    the next best.  A text that is null or has no letter is ``und`` with score 0,
    as is every text if there are no samples.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            texts = batch[text].to_pylist()
            known = [i for i, t in enumerate(texts) if t is not None and samples]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if known:
                found, scores[known] = parser(samples).best([texts[i] for i in known])
                for i, name in zip(known, found):
                    names[i] = name
            yield with_columns(batch, text, lang_pred=pa.array(names, pa.string()), score=pa.array(scores))

    readable = F.when(F.rlike(text, F.lit(r"\p{L}")), F.lower(text))
    others = [field for field in docs.schema if field.name != text]
    schema = docs.select(*(field.name for field in others)).schema.add("lang_pred", "string").add("score", "double")
    return docs.withColumn(text, readable).mapInArrow(predict, schema)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fifth of all, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, learned from labelled documents that aren't held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    samples = language_samples(docs.where(~is_held_out(F.col("doc_id"))), F.col("doc_id"))
    return identify(docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text"), samples)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose text is in some language; those without text or letters go.

    A document without a label gets the language that its text is identified as.
    """
    samples = language_samples(docs, F.col("doc_id"))
    if not samples:  # nothing tells languages apart, but letters are still some language's
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    found = identify(docs.select(F.struct(*docs.columns).alias("doc"), "text"), samples)
    lang = F.coalesce("doc.lang", "lang_pred").alias("lang")
    return found.where(F.col("lang_pred") != UNKNOWN).select(*(lang if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))
