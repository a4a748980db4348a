"""Event-time cooldown: keep a key's first row, then each row at least one
interval after the last *kept* row.

This is a recurrence (whether a row is kept depends on which earlier rows were
kept), so no window frame expresses it: minutes 1, 7, 11, 20, 21 with a
10-minute interval keep 1, 11 and 21, where a ``lag`` filter would keep only 1
and tumbling windows 1, 11 and 20.

Plan, exact and parallel even for a device that never pauses:

1. Split each key's rows into *runs* at gaps of at least one interval. The
   row after such a gap is always kept, so runs are independent. The gap uses
   the bucketed previous-row scan, which stays parallel for hot keys.
2. Cut each run into *chunks* of fixed length (at least two intervals). Inside
   a run consecutive kept rows are less than two intervals apart, so every
   chunk holds a kept row, and the first kept row of a chunk is one of the
   rows in its first interval (or the first row after it). For each such
   candidate entry, a vectorised ``searchsorted`` walk gives the chunk's last
   kept row. Chunks are summarised in parallel; each summary holds one row
   per candidate, bounded by the rows in one interval.
3. Walk the chunk summaries of each run in order: the last kept row of a
   chunk fixes the entry of the next. This step sees candidates, not rows.
4. Fold every chunk in parallel from its entry, in an Arrow-batched pass over
   sorted partitions; state (the last kept time) carries across batches.

All four steps run on each key's distinct times, so copies of a row cost
nothing there; rows are marked at the end by joining back the first row
(by tie-break) at each kept time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.operators.ordered import with_last_non_null, with_previous
from fleetlake.session import reuse

RUN = "__run"
CHUNK = "__chunk"
ENTRY = "__entry"
TIME_US = "__t_us"
DEFAULT_CHUNK_SECONDS = 86_400


def _orbit_exits(t: np.ndarray, starts: np.ndarray, interval_us: int) -> np.ndarray:
    """Last kept time of the orbit from each start index over sorted times ``t``."""
    pos = starts.astype(np.int64)
    last = t[pos]
    active = np.ones(len(pos), dtype=bool)
    while active.any():
        nxt = np.searchsorted(t, last[active] + interval_us, side="left")
        ok = nxt < len(t)
        idx = np.flatnonzero(active)
        last[idx[ok]] = t[nxt[ok]]
        active[idx[~ok]] = False
    return last


def _summarise(key_cols: list[str], interval_us: int, chunk_us: int):
    """Per chunk: each candidate entry time and the last kept time reached from it."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        t = np.unique(pdf[TIME_US].to_numpy(dtype=np.int64))
        head = pdf.iloc[0]
        chunk, run_start = int(head[CHUNK]), int(head[RUN])
        if chunk == 0:
            starts = np.array([0])
        else:
            b = run_start + chunk * chunk_us
            window = np.flatnonzero(t < b + interval_us)
            after = np.searchsorted(t, b + interval_us, side="left")
            extra = np.array([after] if after < len(t) else [], dtype=np.int64)
            starts = np.unique(np.concatenate([window.astype(np.int64), extra]))
        exits = _orbit_exits(t, starts, interval_us)
        out = pd.DataFrame({ENTRY: t[starts], "__exit": exits})
        for c in key_cols + [RUN, CHUNK]:
            out[c] = head[c]
        return out

    return run


def _walk(key_cols: list[str], interval_us: int):
    """Per run: follow the chunks in order to find each chunk's entry time."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([CHUNK, ENTRY], kind="stable")
        chunks = {c: g for c, g in pdf.groupby(CHUNK, sort=True)}
        entries, exit_t = [], None
        for c in sorted(chunks):
            g = chunks[c]
            cand = g[ENTRY].to_numpy(dtype=np.int64)
            if exit_t is None:
                i = 0
            else:
                i = int(np.searchsorted(cand, exit_t + interval_us, side="left"))
                if i == len(cand):  # no time of this chunk is due yet
                    entries.append((c, exit_t + interval_us))
                    continue
            entries.append((c, int(cand[i])))
            exit_t = int(g["__exit"].to_numpy(dtype=np.int64)[i])
        out = pd.DataFrame(entries, columns=[CHUNK, ENTRY])
        head = pdf.iloc[0]
        for c in key_cols + [RUN]:
            out[c] = head[c]
        return out

    return run


def _fold_partitions(group_cols: list[str], interval_us: int, out: str):
    """``mapInPandas`` function: mark kept rows of sorted chunks, each from its entry."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state_group = None
        state_last = None
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                yield pdf.assign(**{out: pd.Series([], dtype=bool)})
                continue
            groups = pdf[group_cols]
            times = pdf[TIME_US].to_numpy(dtype=np.int64)
            entry = pdf[ENTRY].to_numpy(dtype=np.int64)
            change = np.ones(n, dtype=bool)
            if n > 1:
                same = np.ones(n - 1, dtype=bool)
                for c in group_cols:
                    col = groups[c].to_numpy()
                    same &= col[1:] == col[:-1]
                change[1:] = ~same
            starts = np.flatnonzero(change)
            ends = np.append(starts[1:], n)
            kept = np.zeros(n, dtype=bool)
            for s, e in zip(starts, ends):
                gkey = tuple(groups.iloc[s])
                t = times[s:e]
                if state_group == gkey:
                    last = state_last
                    pos = len(t) if last is None else int(np.searchsorted(t, last + interval_us, side="left"))
                    if last is None:
                        pos = int(np.searchsorted(t, entry[s], side="left"))
                else:
                    last = None
                    pos = int(np.searchsorted(t, entry[s], side="left"))
                while pos < len(t):
                    kept[s + pos] = True
                    last = int(t[pos])
                    pos = int(np.searchsorted(t, last + interval_us, side="left"))
                state_group, state_last = gkey, last
            yield pdf.assign(**{out: kept})

    return fold


def mark_cooldown(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    tiebreak: Sequence[str],
    interval_seconds: float,
    out: str = "kept",
    chunk_seconds: float = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Append boolean ``out``: whether each row is kept by the cooldown rule.

    Rows are ordered per key by ``(time, *tiebreak)``; ``time`` and the key
    must be non-null (filter before calling). Two rows at the same time: only
    the first can be kept (exact copies: exactly one). ``interval_seconds``
    must be positive.

    The recurrence only depends on each key's distinct times, so runs,
    chunks and folds work on distinct times; the first row (by tie-break) at
    each kept time is then marked by a join. Copies of a row therefore never
    flow through one Python task. The input is computed once (checkpointed)
    so its row ids are stable between the two uses.
    """
    interval_us = int(round(interval_seconds * 1_000_000))
    if interval_us <= 0:
        raise ValueError("the cooldown interval must be positive")
    chunk_us = max(int(round(chunk_seconds * 1_000_000)), 2 * interval_us)
    key_cols = [f"__k{i}" for i in range(len(key))]
    rows = df.withColumns({**{f"__k{i}": F.col(k) for i, k in enumerate(key)}, TIME_US: F.unix_micros(F.col(time))})
    rows = reuse(rows.withColumn("__rid", F.monotonically_increasing_id()))

    # Distinct times per key (copies collapse map-side), split into runs and chunks.
    times = rows.select(*key_cols, TIME_US).distinct()
    t_order = [F.col(TIME_US)]
    bucket = F.floor(F.col(TIME_US) / F.lit(86_400_000_000)).cast("long")
    times = with_previous(times, key_cols, t_order, {"t": TIME_US}, bucket, out="__prev")
    starts_run = F.col("__prev").isNull() | (F.col(TIME_US) - F.col("__prev.t") >= F.lit(interval_us))
    times = with_last_non_null(times, key_cols, t_order, {"__runs": F.when(starts_run, F.struct(F.col(TIME_US).alias("r")))}, bucket)
    times = times.withColumn(RUN, F.col("__runs.r")).drop("__prev", "__runs")
    times = times.withColumn(CHUNK, F.floor((F.col(TIME_US) - F.col(RUN)) / F.lit(chunk_us)).cast("long"))
    key_types = {f"__k{i}": df.schema[k].dataType.simpleString() for i, k in enumerate(key)}
    key_ddl = "".join(f"{c} {key_types[c]}, " for c in key_cols)

    # Entries of chunks after the first, for runs longer than one chunk.
    spans = times.groupBy(*key_cols, RUN).agg(F.max(CHUNK).alias("__last_chunk"))
    long_runs = spans.where(F.col("__last_chunk") >= 1).select(*key_cols, RUN)
    long_times = times.join(long_runs, on=[*key_cols, RUN], how="left_semi")
    summary = long_times.groupBy(*key_cols, RUN, CHUNK).applyInPandas(
        _summarise(key_cols, interval_us, chunk_us),
        f"{ENTRY} bigint, __exit bigint, {key_ddl}{RUN} bigint, {CHUNK} bigint",
    )
    entries = summary.groupBy(*key_cols, RUN).applyInPandas(
        _walk(key_cols, interval_us), f"{CHUNK} bigint, {ENTRY} bigint, {key_ddl}{RUN} bigint"
    )
    times = times.join(entries, on=[*key_cols, RUN, CHUNK], how="left")
    times = times.withColumn(ENTRY, F.coalesce(F.col(ENTRY), F.col(RUN)))

    # Fold each chunk's distinct times from its entry: the kept times.
    group_cols = [*key_cols, RUN, CHUNK]
    sorted_times = times.repartition(*group_cols).sortWithinPartitions(*group_cols, TIME_US)
    schema = T.StructType(sorted_times.schema.fields + [T.StructField("__kept", T.BooleanType(), False)])
    kept_times = (
        sorted_times.mapInPandas(_fold_partitions(group_cols, interval_us, "__kept"), schema)
        .where(F.col("__kept"))
        .select(*key_cols, TIME_US)
    )

    # The first row (by tie-break, then row id) at each kept time is kept.
    order_key = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(tiebreak)], F.col("__rid").alias("rid"))
    firsts = (
        rows.join(kept_times, on=[*key_cols, TIME_US], how="left_semi")
        .groupBy(*key_cols, TIME_US)
        .agg(F.min(order_key).getField("rid").alias("__kept_rid"))
    )
    marked = rows.join(firsts, on=[*key_cols, TIME_US], how="left")
    marked = marked.withColumn(out, F.coalesce(F.col("__rid") == F.col("__kept_rid"), F.lit(False)))
    return marked.drop(TIME_US, "__rid", "__kept_rid", *key_cols)


def cooldown_reference(times_us: Sequence[int], interval_us: int) -> list[bool]:
    """Row-by-row statement of the rule over one key's sorted times (for checks)."""
    kept, last = [], None
    for t in times_us:
        k = last is None or t - last >= interval_us
        kept.append(k)
        if k:
            last = t
    return kept
