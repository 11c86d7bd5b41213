"""Find and mask personal data with patterns, checksums and context words.

A pattern per kind proposes spans.  Validators confirm them: Luhn for cards,
mod-97 for bank accounts, value and digit limits for the others.  Words of the
kind near a span raise its score.  Offsets are code points, ends exclusive.
Everything runs as SQL functions: a text's matches and the pieces between them
give the offsets.

Repetitions are possessive and runs are entered at their start only.  Both keep
the leftmost matches and make long runs of digits or letters linear in time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.tables import read_table


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn check: from the right, every second digit doubled and its digits added."""

    def worth(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (i % 2 + 1)
        return value - F.when(value > 9, 9).otherwise(0)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), "(?!$)"), worth), F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Bank account check: first four signs moved to the end, letters as 10 to 35, remainder 1."""
    signs = F.split(F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4))), "(?!$)")

    def step(rest: Column, sign: Column) -> Column:
        letter = F.ascii(sign) - 55
        return F.when(F.ascii(sign) >= 65, rest * 100 + letter).otherwise(rest * 10 + F.ascii(sign) - 48) % 97

    return F.aggregate(signs, F.lit(0), step) == 1


def _octets(hit: Column) -> Column:
    small = lambda part: F.coalesce(F.ltrim(part, F.lit("0")).try_cast("decimal(38,0)"), F.lit(0)) <= 255
    return F.forall(F.split(hit, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & small(part))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what proposes it, what confirms it, what speaks for it nearby."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda hit: F.lit(True),
        0.8,
        "mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.6, "address|server|host|login"),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda hit: F.length(_digits(hit)).between(16, 19) & passes_luhn(_digits(hit)),
        0.7,
        "card|credit|visa|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda hit: F.length(_digits(hit)).between(8, 15),
        0.7,
        "phone|mobile|call|fax",
    ),
)
ADDED_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda hit: passes_mod97(F.replace(hit, F.lit(" "), F.lit(""))),
        0.7,
        "iban|account|bank|transfer",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        lambda hit: F.lit(True),
        0.3,
        "phone|mobile|call|fax",
    ),
)
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.2
LEAST_SCORE = 0.5


def find_kind(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, in text order: kind, start, end, score.

    A span scores what its kind does by itself, and more if a context word stands
    within 40 characters of it.
    """
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    none = F.array().cast("array<struct<start:long,end:long,hit:string>>")

    def place(found: Column, piece: Column) -> Column:
        start = found.at + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(found.spans, F.array(span)).alias("spans"))

    pieces = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull())
    placed = F.aggregate(pieces, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), place, lambda a: a.spans)

    def scored(span: Column) -> Column:
        first = F.greatest(span.start - CONTEXT_CHARS, F.lit(0))
        before = F.substr(text, (first + 1).cast("int"), (span.start - first).cast("int"))
        near = F.concat_ws("\n", before, F.substr(text, (span.end + 1).cast("int"), F.lit(CONTEXT_CHARS)))
        extra = F.when(F.rlike(near, F.lit(f"(?i)(?:{kind.context})")), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"), span.start.alias("start"), span.end.alias("end"), (F.lit(kind.score) + extra).alias("score")
        )

    return F.transform(F.filter(placed, lambda span: kind.valid(span.hit)), scored)


def with_personal_data(docs: DataFrame, text: str, base: str, added: str) -> DataFrame:
    """Add two arrays of spans, by kind and then start; a null text has none.

    ``base`` holds every confirmed span of the base kinds.  ``added`` holds bank
    accounts, and phone numbers without a country code that context words support.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    more = F.concat(*(find_kind(whole, kind) for kind in ADDED_KINDS))
    return docs.withColumns(
        {
            base: F.concat(*(find_kind(whole, kind) for kind in BASE_KINDS)),
            added: F.filter(more, lambda span: span.score >= LEAST_SCORE),
        }
    )


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans give one mask."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))

    def step(done: Column, span: Column) -> Column:
        clear = F.substr(text, (done.at + 1).cast("int"), (span.start - done.at).cast("int"))
        fresh = F.concat(done.out, clear, F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.struct(
            F.greatest(span.end, done.at).alias("at"),
            F.when(span.start >= done.at, fresh).otherwise(done.out).alias("out"),
        )

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    end = lambda done: F.concat(done.out, F.substr(text, (done.at + 1).cast("int")))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, begin, step, end)).otherwise(text)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: counts of emails, addresses, cards and phones, and where all personal data stands."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs, "text", "base", "added")

    def count(kind: Kind) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind.name)).cast("long").alias(f"n_{kind.name}")

    every = F.concat("base", "added")
    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(every).alias("spans"),
        F.transform(every, lambda s: s.score).alias("scores"),
    )


def mask_documents(docs: DataFrame) -> DataFrame:
    """The documents with all personal data in their texts masked and ``n_chars`` brought up to date."""
    found = docs.select(F.struct(*docs.columns).alias("doc"), F.col("text").alias("whole"))
    found = with_personal_data(found, "whole", "base", "added")
    clean = found.select("doc", masked(F.col("whole"), F.concat("base", "added")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
