"""Ordered scans per key that stay parallel when one key is hot.

Many telemetry rules look at a device's rows in time order: the previous
point, the latest reading so far, a running count of trips. A window
partitioned by device alone would put a device's whole history into one
task, and one training bike can send a large share of all messages.

These helpers split each key's timeline into buckets (by default the UTC day
of the event time), run the window inside ``(key, bucket)`` and carry the
state in from earlier buckets through a small per-bucket table: one row per
key and bucket, whose own window per key is tiny. The result is exact, and
the heavy window is spread over every (device, day) pair.

The bucket must be non-decreasing in the scan order (a day of the ordering
time satisfies this).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KB = "__kb"


def day_bucket(ts: str | Column) -> Column:
    """Days since the epoch of a timestamp: the default scan bucket."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("long")


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _keyed(df: DataFrame, key: Sequence[str], bucket: Column) -> DataFrame:
    """Add ``__kb``: one struct of (key, bucket).

    Partitioning, windows and the carry join all use this single column.
    Struct equality treats null fields as equal (a null device is a key like
    any other) without the rewrite a null-safe join needs, so the join reuses
    the window's partitioning instead of shuffling the rows again.
    """
    return df.withColumn(KB, F.struct(F.struct(*[F.col(k) for k in key]).alias("k"), bucket.alias("b")))


def _carry_window() -> Window:
    return Window.partitionBy(F.col(f"{KB}.k")).orderBy(F.col(f"{KB}.b"))


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    values: dict[str, Column | str],
    bucket: Column,
    out: str = "prev",
) -> DataFrame:
    """Append ``out``: a struct of ``values`` taken from the previous row of the same key.

    Null for each key's first row. ``order`` must make rows of a key distinct
    for the result to be deterministic.
    """
    spec = F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in values.items()])
    rows = _keyed(df, key, bucket)
    w = Window.partitionBy(KB).orderBy(*_cols(order))
    rows = rows.withColumn("__in_bucket", F.lag(spec).over(w))
    order_key = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(_cols(order))])
    last_per_bucket = rows.groupBy(KB).agg(F.max_by(spec, order_key).alias("__last"))
    carry = last_per_bucket.select(KB, F.lag("__last").over(_carry_window()).alias("__carry"))
    joined = rows.join(carry, on=KB, how="left")
    return joined.withColumn(out, F.coalesce(F.col("__in_bucket"), F.col("__carry"))).drop(
        "__in_bucket", "__carry", KB
    )


def with_last_non_null(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    values: dict[str, Column],
    bucket: Column,
    inclusive: bool = True,
) -> DataFrame:
    """For each ``out: value`` pair, append ``out``: the latest non-null ``value``
    of the same key at or before each row.

    With ``inclusive=False`` the row itself is excluded (strictly before).
    Values are typically structs that are null on rows that carry nothing.
    Several values share one window and one carry table.
    """
    names = list(values)
    tmp = {n: f"__v{i}" for i, n in enumerate(names)}
    rows = _keyed(df, key, bucket).withColumns({tmp[n]: values[n] for n in names})
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(KB).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, end)
    rows = rows.withColumns({f"{tmp[n]}_in": F.last(tmp[n], ignorenulls=True).over(w) for n in names})
    order_key = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(_cols(order))])
    # One row per (key, bucket), including buckets without a value, so the
    # carry reaches every bucket; max_by skips rows whose ordering key is null.
    last_per_bucket = rows.groupBy(KB).agg(
        *[F.max_by(tmp[n], F.when(F.col(tmp[n]).isNotNull(), order_key)).alias(f"{tmp[n]}_last") for n in names]
    )
    wb = _carry_window().rowsBetween(Window.unboundedPreceding, -1)
    prior = last_per_bucket.select(
        KB, *[F.last(f"{tmp[n]}_last", ignorenulls=True).over(wb).alias(f"{tmp[n]}_carry") for n in names]
    )
    joined = rows.join(prior, on=KB, how="left")
    joined = joined.withColumns({n: F.coalesce(F.col(f"{tmp[n]}_in"), F.col(f"{tmp[n]}_carry")) for n in names})
    drop = [KB] + [f"{tmp[n]}{sfx}" for n in names for sfx in ("", "_in", "_carry")]
    return joined.drop(*drop)


def running_count(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    flag: Column,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Append ``out``: the number of rows of the key up to and including this one where ``flag`` holds."""
    rows = _keyed(df, key, bucket).withColumn("__f", F.when(flag, 1).otherwise(0))
    w = Window.partitionBy(KB).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__in_bucket", F.sum("__f").over(w))
    per_bucket = rows.groupBy(KB).agg(F.sum("__f").alias("__n"))
    wb = _carry_window().rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(KB, F.coalesce(F.sum("__n").over(wb), F.lit(0)).alias("__carry"))
    joined = rows.join(carry, on=KB, how="left")
    return joined.withColumn(out, (F.col("__in_bucket") + F.col("__carry")).cast("long")).drop(
        "__in_bucket", "__carry", "__f", KB
    )
