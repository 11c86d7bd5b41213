"""Mix sources to target weights.

The words of all sources are shared out among the sources by weight.  No source
gives more than ``repeats`` times its own words; what it cannot give goes to the
others by weight.  The mix is made of blocks of equally many words.  The
Sainte-Laguë method allocates the blocks first to sources, then to the shards of
each source: a party of weight w has the quotients w, w/3, w/5, ..., and the
highest quotients get a block each.  Within a shard the documents are laid out
in a seeded random order and the first blocks of that order are selected, after
as many whole passes over the shard as its quota holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import shared_dir
from shoplake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """Per source: its words, its target, and the mix's total words.

    Sources in code-point order, null last, take the weights in turn.  A source
    is capped if it is among those that fill up first: with sources sorted by
    cap over weight, one is capped when the share left for it exceeds its cap.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    before = everything.orderBy(F.col("cap") / F.col("weight"), F.col("rank")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def earlier(column: str) -> Column:
        return F.coalesce(F.sum(column).over(before), F.lit(0))

    turn = (F.col("rank") - 1) % len(weights) + 1
    totals = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("cap", F.col("source_size") * repeats)
        .withColumn("all_words", F.sum("source_size").over(everything))
        .withColumn("all_weight", F.sum("weight").over(everything))
    )
    level = (F.col("all_words") - earlier("cap")) / (F.col("all_weight") - earlier("weight"))
    left_words = F.col("all_words") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0)).over(everything)
    left_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    return (
        totals.withColumn("full", F.col("cap") / F.col("weight") <= level)
        .withColumn("share", F.try_divide(left_words, left_weight))
        .select(
            "source",
            "source_size",
            "all_words",
            F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * F.col("share")).cast("double").alias("target"),
        )
    )


def apportion(parties: DataFrame, group: list[str], name: str, weight: str, seats: str) -> DataFrame:
    """Add ``quota``: how many of its group's ``seats`` a party gets by Sainte-Laguë.

    With n parties, the divisor that shares out n/2 seats too few gives every
    party seats that are certainly among the highest quotients, and the divisor
    for n/2 seats too many gives all that may be.  Only the at most 2n quotients
    in between are ranked, however many seats there are.  Ties go to the smaller
    name, null last.
    """
    same = Window.partitionBy(*(group or [F.lit(0)]))
    per_seat = F.col(weight) / F.sum(weight).over(same)
    half = F.count(F.lit(1)).over(same) / 2

    def seats_at(total: Column) -> Column:
        return F.coalesce(F.floor(per_seat * F.greatest(total, F.lit(0)) + 0.5), F.lit(0))

    bounded = (
        parties.withColumn("sure", seats_at(F.col(seats) - half))
        .withColumn("most", seats_at(F.col(seats) + half))
        .withColumn("open", F.col(seats) - F.sum("sure").over(same))
    )
    next_seats = F.when(F.col("most") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("most")))
    highest = same.orderBy(
        F.col("quotient").desc_nulls_last(), F.col(name).asc_nulls_last(), F.col("seat")
    )
    won = F.col("quotient").isNotNull() & (F.col("place") <= F.col("open"))
    return (
        bounded.withColumn("seat", F.explode_outer(next_seats))
        .withColumn("quotient", F.col(weight) / (2 * F.col("seat") - 1))
        .withColumn("place", F.row_number().over(highest))
        .groupBy(*parties.columns, "sure")
        .agg(F.count_if(won).alias("won"))
        .withColumn("quota", F.col("sure") + F.col("won"))
        .drop("sure", "won")
    )


def mix_sources(
    sized: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    repeats: int = 3,
    block_words: int = 1000,
    shard_words: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """How many words the mix takes from every document.

    ``sized`` has ``source``, ``key`` (what tells documents apart), ``size``
    (words) and any other columns; the result adds ``source_size``, ``target``
    and ``taken``, which counts repeats and is at most ``repeats`` times the
    size.  Blocks are shorter than ``block_words`` where the smallest target
    would otherwise get fewer than 200.  Equal rows may swap their ``taken``;
    documents without words get 0; an empty table stays empty.
    """
    everything = Window.partitionBy(F.lit(0))
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    targets = (
        source_targets(sized, weights, repeats)
        .withColumn("block", F.greatest(F.least(F.floor(smallest / 200), F.lit(block_words)), F.lit(1)))
        .withColumn("blocks", F.round(F.col("all_words") / F.col("block")).cast("long"))
    )
    sources = apportion(targets, [], "source", "target", "blocks").select(
        F.col("source").alias("of_source"),
        "source_size",
        "target",
        "block",
        F.col("quota").alias("source_blocks"),
        F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)).alias("shards"),
    )
    dealt = sized.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "key"), F.col("shards"))
    )
    shards = dealt.groupBy("of_source", "shard", "source_blocks", "block").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(shards, ["of_source"], "shard", "shard_size", "source_blocks").select(
        F.col("of_source").alias("its_source"),
        F.col("shard").alias("its_shard"),
        "shard_size",
        F.least(F.col("quota") * F.col("block"), F.col("shard_size") * repeats).alias("words"),
    )
    seeded = (
        Window.partitionBy("of_source", "shard")
        .orderBy(F.xxhash64(F.lit(seed + 1), "key"), "key", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.coalesce(F.sum("size").over(seeded), F.lit(0))
    passes = F.coalesce(F.floor(F.try_divide("words", "shard_size")), F.lit(0))
    in_part = F.greatest(F.least(F.col("words") - passes * F.col("shard_size") - start, F.col("size")), F.lit(0))
    same_shard = F.col("of_source").eqNullSafe(F.col("its_source")) & (F.col("shard") == F.col("its_shard"))
    return dealt.join(quotas, same_shard).select(
        *sized.columns, "source_size", "target", (passes * F.col("size") + in_part).cast("long").alias("taken")
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    shared_dir(spark)
    docs = read_table(spark, source_dir, "documents")
    sized = docs.select("source", F.col("doc_id").alias("key"), word_count(F.col("text")).alias("size"))
    mixed = mix_sources(sized.checkpoint())
    return mixed.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def apply_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix: each as many times as the mix takes it, to the nearest whole copy."""
    sized = docs.select(
        F.struct(*docs.columns).alias("doc"), "source", F.col("doc_id").alias("key"), word_count(F.col("text")).alias("size")
    )
    copies = F.round(F.try_divide("taken", "size")).cast("int")
    mixed = mix_sources(sized).where(copies > 0)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).select("doc.*")
