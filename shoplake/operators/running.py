"""Running totals up to a moment, without a whole user's history in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(
    probes: DataFrame, events: DataFrame, key: str, time: str, sums: Sequence[str] = (), latest: Sequence[str] = ()
) -> DataFrame:
    """Each row of ``probes`` with the totals of the key's ``events`` strictly before its time.

    ``sums`` are added up (0 without events), of ``latest`` the greatest is taken (null
    without events).  Both inputs have ``key`` and a timestamp ``time``.  A window covers
    one key and day only; what earlier days add up to comes from a table with one row for
    each of them, so a key with a large share of the events spreads over its days.
    """
    carried = [c for c in probes.columns if c not in (key, time)]
    types = dict(probes.dtypes)
    measures = [(c, F.sum) for c in sums] + [(c, F.max) for c in latest]
    rows = events.select(
        key, time, *[F.col(c) for c, _ in measures], *[F.lit(None).cast(types[c]).alias(c) for c in carried], F.lit(False).alias("_probe")
    ).unionByName(probes.withColumn("_probe", F.lit(True)), allowMissingColumns=True)
    rows = rows.withColumn("_day", F.to_date(time)).withColumn("_at", F.unix_micros(time))
    in_day = Window.partitionBy(key, "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "_day").agg(*[total(c).alias(f"_of_{c}") for c, total in measures])
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", *[total(f"_of_{c}").over(earlier).alias(f"_before_{c}") for c, total in measures])
    asked = rows.withColumns({f"_today_{c}": total(c).over(in_day) for c, total in measures}).where("_probe").join(days, [key, "_day"])

    def figure(name: str, total: Callable) -> Column:
        if total is F.max:
            return F.greatest(f"_today_{name}", f"_before_{name}").alias(name)
        return (F.coalesce(f"_today_{name}", F.lit(0)) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name)

    return asked.select(key, time, *carried, *[figure(c, total) for c, total in measures])
