"""Count a tokenizer's tokens with a finite-state transducer.

A byte-level BPE tokenizer is compiled into a deterministic transducer that reads
a text once.  Every transition carries the number of tokens by which the text's
count changes, which may be negative where a character completes a merge.  States
and transitions are compiled when a text first needs them, and kept.

Why finitely many states do: a row of tokens is what BPE makes of its bytes
exactly if BPE leaves every two neighbours as they are.  So the next token depends
only on the token before it, and a state holds just the places where a token that
is still growing may have begun, each with the token that ends there.

A long text is cut into chunks.  What a chunk does to the state is a map: from any
state it runs a short head, up to the first white space after a word; from there
on, its count and last state don't depend on where it began.  These maps compose
associatively, so a parallel prefix scan gives the count up to the end of each.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.batches import text_slices, with_columns
from shoplake.llm.vocabulary import byte_signs
from shoplake.sources.tables import read_table

CHUNK_CHARS = 1 << 15
#: Compiled transitions are thrown away beyond this number, and compiled anew as needed.
MOST_TRANSITIONS = 600_000
#: After an apostrophe that begins a token, these endings make one token with it.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
WORD_END = re.compile(r"[^\W_]\s")


class Merges:
    """BPE on bytes: the vocabulary, and what the merges make of short byte strings."""

    def __init__(self, merges: list[list[str]]):
        signs = byte_signs()
        pairs = [tuple(bytes(signs[c] for c in part) for part in pair) for pair in merges]
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.tokens = {bytes([byte]) for byte in range(256)} | {left + right for left, right in pairs}
        self.beginnings = {token[:i] for token in self.tokens for i in range(1, len(token))}
        self.made = {left + right: (i, left, right) for (left, right), i in self.rank.items()}
        self.stays_whole = lru_cache(maxsize=None)(self._stays_whole)  # one entry a token

    def apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge joins bytes of two neighbouring tokens.

        Undoes the merges that made the tokens, the last one first.  What then meets
        at the border must not have a merge that comes before those undone.
        """
        limit = len(self.rank)
        byte = (-1, b"", b"")
        while self.rank.get((left, right), limit) >= limit:
            (last, _, inner), (first, outer, _) = self.made.get(left, byte), self.made.get(right, byte)
            if last > first:
                limit, left = last, inner
            elif first >= 0:
                limit, right = first + 1, outer  # equal merges happen from left to right
            else:
                return True
        return False

    def _stays_whole(self, token: bytes) -> bool:
        """Whether the merges make this one token of its bytes."""
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get((parts[i], parts[i + 1]), len(self.rank)))
            pair = (parts[best], parts[best + 1])
            if pair not in self.rank:
                break
            merged, i = [], 0
            while i < len(parts):
                together = (*parts[i : i + 2],) == pair
                merged.append(pair[0] + pair[1] if together else parts[i])
                i += 1 + together
            parts = merged
        return len(parts) == 1


#: Where a growing token may have begun: its bytes so far, the token before it, and the tokens up to there less those up to now.
Piece = tuple[tuple[bytes, bytes, int], ...]
BEGIN: Piece = ((b"", b"", 0),)


class Point(NamedTuple):
    """What a state knows: the run it is in, the piece it reads, and for white space the last sign and what it added."""

    run: str
    piece: Piece = BEGIN
    last: str = ""
    added: int = 0


START = Point("")


class State(dict):
    """Transitions by character: the next state and the tokens that it adds."""

    def __init__(self, transducer: Transducer, point: Point):
        self.transducer, self.point = transducer, point

    def __missing__(self, char: str) -> tuple[State, int]:
        point, added = self.transducer.step(self.point, char)
        self[char] = move = self.transducer.state(point), added
        self.transducer.compiled += 1
        return move


class ChunkMap(NamedTuple):
    """What a chunk does to any state: read ``head``, add ``tokens``, go to ``end`` (if it has one)."""

    head: str
    tokens: int
    end: Point | None


class Transducer:
    """Counts tokens as the tokenizer in the file at ``path`` makes them, special tokens of the text included."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            said = json.load(file)
        self.merges = Merges(said["model"]["merges"])
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        special = sorted((token["content"] for token in said["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.forget()

    def forget(self) -> None:
        self.states: dict[Point, State] = {}
        self.kinds: dict[str, str] = {}
        self.compiled = 0

    def state(self, point: Point) -> State:
        if point not in self.states:
            self.states[point] = State(self, point)
        return self.states[point]

    def kind(self, char: str) -> str:
        """The kind of run that a character belongs to: ``a`` letters, ``1`` numbers, ``!`` others, or white space."""
        if char not in self.kinds:
            self.kinds[char] = next((run for run in "a1!" if len(self.split(run + char)) == 1), " ")
        return self.kinds[char]

    def grow(self, piece: Piece, char: str) -> tuple[Piece, int]:
        """Read one more character of a piece; how many tokens more the piece has."""
        total = 0
        for byte in char.encode("utf-8", "surrogatepass"):
            longer = [(begun + bytes([byte]), before, less) for begun, before, less in piece]
            for token, before, less in longer:
                if token in self.merges.tokens and self.merges.stays_whole(token) and (not before or self.merges.apart(before, token)):
                    added = less + 1
                    break
            growing = [(begun, before, less - added) for begun, before, less in longer if begun in self.merges.beginnings]
            piece = (*growing, (b"", token, 0))
            total += added
        return piece, total

    def begin(self, char: str) -> tuple[Point, int]:
        """Begin a new piece with a character."""
        piece, added = self.grow(BEGIN, char)
        kind = self.kind(char)
        if kind == " ":
            return Point(" ", piece, char, added), added
        return Point("'" if char == "'" else kind, piece), added

    def step(self, point: Point, char: str) -> tuple[Point, int]:
        """The transition from a state's point by one character."""
        kind, run = self.kind(char), point.run
        if run == " " and kind != " ":
            # The run gives its last sign back: a space begins the next piece, any other stands alone.
            piece, added = self.grow(BEGIN, point.last)
            if point.last == " ":
                piece, more = self.grow(piece, char)
                return Point(kind, piece), added + more - point.added
            after, more = self.begin(char)
            return after, added + more - point.added
        if run.startswith("'"):
            ending = run[1:] + char
            if ending in CONTRACTIONS:
                return START, self.grow(BEGIN, "'" + ending)[1] - len(run)
            if any(whole.startswith(ending) for whole in CONTRACTIONS):
                return Point("'" + ending, self.grow(BEGIN, char)[0]), 1
            run = "a" if run[1:] else "!"
        if run == kind:
            piece, added = self.grow(point.piece, char)
            return Point(kind, piece, *((char, added) if kind == " " else ())), added
        return self.begin(char)

    def run(self, point: Point, text: str) -> tuple[Point, int]:
        """Read a text from a state: the last state and the tokens added."""
        state, total = self.state(point), 0
        for char in text:
            state, added = state[char]
            total += added
        return state.point, total

    def chunk_map(self, chunk: str) -> ChunkMap:
        found = WORD_END.search(chunk)
        if not found:
            return ChunkMap(chunk, 0, None)
        point, _ = self.run(START, found[0])
        end, tokens = self.run(point, chunk[found.end() :])
        return ChunkMap(chunk[: found.end()], tokens, end)

    def compose(self, first: ChunkMap, then: ChunkMap) -> ChunkMap:
        """The map of two chunks in a row."""
        if first.end is None:
            return ChunkMap(first.head + then.head, then.tokens, then.end)
        end, tokens = self.run(first.end, then.head)
        return ChunkMap(first.head, first.tokens + tokens + then.tokens, then.end or end)

    def scan(self, maps: list[ChunkMap]) -> list[ChunkMap]:
        """The maps from the text's begin to the end of each chunk; every round doubles their reach."""
        reach = 1
        while reach < len(maps):
            maps = maps[:reach] + [self.compose(*pair) for pair in zip(maps, maps[reach:])]
            reach *= 2
        return maps

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            whole = ChunkMap(part, 0, None)
            if len(part) > CHUNK_CHARS:
                cuts = range(0, len(part), CHUNK_CHARS)
                whole = self.scan([self.chunk_map(part[i : i + CHUNK_CHARS]) for i in cuts])[-1]
            total += self.run(START, whole.head)[1] + whole.tokens
        if self.compiled > MOST_TRANSITIONS:
            self.forget()
        return total


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The transducer for a tokenizer file, compiled once in each worker process."""
    return Transducer(path)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Replace column ``text`` by ``n_tokens``, the tokens of the whole text; a null text has none.

    ``tokenizer`` is a byte-level BPE file in JSON that every worker can read.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = transducer(tokenizer).count
        for batch in text_slices(batches, text):
            tokens = np.array([count(t or "") for t in batch[text].to_pylist()], np.int64)
            yield with_columns(batch, text, n_tokens=pa.array(tokens))

    return docs.mapInArrow(counted, docs.drop(text).schema.add("n_tokens", "long"))


def document_tokens(spark: SparkSession, source_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = read_table(spark, source_dir, "documents")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = count_tokens(sized, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
