"""Order-sensitive per-key aggregates that stay balanced under skew.

A running aggregate ("count so far", "max so far", "value of the previous row") is
naturally written as ``agg(...).over(Window.partitionBy(key).orderBy(order))``. That
puts every row of a key into one task: a key that holds a third of the data becomes a
single sort of a third of the data. The operators here split each key's ordered rows
into *buckets* (any BIGINT column that never decreases along the order, such as
``seq div 1_000_000`` or ``ts_ms div 3_600_000``) and compute the scan in two levels:

1. inside each ``(key, bucket)`` with an ordinary window, which is bounded by the
   bucket width and therefore by the caller, not by the key's size;
2. across buckets, on a small per-``(key, bucket)`` summary table; the summary prefix
   is joined back on ``(key, bucket)``.

The big table is shuffled once, on ``(key, bucket)``; the summary is aggregated
in-partition and is tiny by comparison (one row per bucket). With a bucket width
larger than the data the result is exactly the single-window result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.operators.buckets import TASK_ROWS, deal

_B = "_scan_bucket"
_RN = "_scan_rn"

UNBOUNDED = Window.unboundedPreceding


@dataclass(frozen=True)
class Running:
    """One running aggregate to attach to every row.

    kind:
      ``count``     rows so far;
      ``sum``       sum of ``expr`` so far;
      ``max``/``min`` extreme of ``expr`` so far (structs compare field by field);
      ``first``     ``expr`` on the key's first row in the order;
      ``previous``  ``expr`` on the row just before this one (NULL on the key's first row);
      ``next``      ``expr`` on the row just after this one (NULL on the key's last row).
    ``inclusive`` decides whether the current row takes part (count, sum, max, min).
    """

    name: str
    kind: str
    expr: Column | None = None
    inclusive: bool = True


def _frame(w, inclusive: bool):
    return w.rowsBetween(UNBOUNDED, 0 if inclusive else -1)


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | Sequence[Column],
    aggs: Sequence[Running],
    distinct_rows: bool = False,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Attach running aggregates per ``keys`` along ``order`` (ascending, total order).

    With ``distinct_rows`` exact duplicate rows are removed first, inside the scan's
    own ``(key, bucket)`` partitioning (copies share key and bucket), so the input is
    shuffled once for both the de-duplication and the scan, in tasks of about ``task_rows`` rows.

    ``bucket`` (one column, or several compared left to right) must be
    non-decreasing along ``order`` within a key. ``keys`` may be
    empty for a global scan. Key columns must not be NULL (filter or fill them first):
    plain equality on ``(key, bucket)`` lets the join reuse the window's partitioning,
    so the big table is shuffled only once.
    """
    keys = list(keys)
    order = list(order)
    parts = [bucket] if isinstance(bucket, Column) else list(bucket)
    bcols = [f"{_B}{i}" for i in range(len(parts))]
    # Non-nullable bucket columns: the join below then infers no extra null filter on
    # one branch only, so both branches share (and reuse) the same input exchange.
    data = df.withColumns(dict(zip(bcols, parts)))
    data = data.withColumns({
        n: F.coalesce(F.col(n), F.lit("" if isinstance(data.schema[n].dataType, StringType) else 0)
                      .cast(data.schema[n].dataType))
        for n in bcols
    })
    if distinct_rows:
        data = deal(data, df.count(), *keys, *bcols, task_rows=task_rows).distinct()
    w_local = Window.partitionBy(*keys, *bcols).orderBy(*order)
    w_bucket = Window.partitionBy(*keys).orderBy(*bcols)
    order_struct = F.struct(*[F.col(c) for c in order])

    local_cols: dict[str, Column] = {_RN: F.row_number().over(w_local)}
    summary_aggs: list[Column] = []
    prefix_cols: list[Column] = []
    finals: dict[str, Callable[[], Column]] = {}

    for a in aggs:
        loc, summ, pre = f"_l_{a.name}", f"_s_{a.name}", f"_p_{a.name}"
        if a.kind == "count":
            local_cols[loc] = F.count(F.lit(1)).over(_frame(w_local, a.inclusive))
            prefix_cols.append(
                F.coalesce(F.sum("_s_rows").over(_frame(w_bucket, False)), F.lit(0)).alias(pre)
            )
            finals[a.name] = lambda loc=loc, pre=pre: (F.col(loc) + F.col(pre)).cast("bigint")
        elif a.kind == "sum":
            local_cols[loc] = F.sum(a.expr).over(_frame(w_local, a.inclusive))
            summary_aggs.append(F.sum(a.expr).alias(summ))
            prefix_cols.append(F.sum(summ).over(_frame(w_bucket, False)).alias(pre))
            finals[a.name] = lambda loc=loc, pre=pre: F.when(
                F.col(loc).isNull() & F.col(pre).isNull(), F.lit(None)
            ).otherwise(F.coalesce(F.col(loc), F.lit(0)) + F.coalesce(F.col(pre), F.lit(0)))
        elif a.kind in ("max", "min"):
            fn = F.max if a.kind == "max" else F.min
            pick = F.greatest if a.kind == "max" else F.least
            local_cols[loc] = fn(a.expr).over(_frame(w_local, a.inclusive))
            summary_aggs.append(fn(a.expr).alias(summ))
            prefix_cols.append(fn(summ).over(_frame(w_bucket, False)).alias(pre))
            finals[a.name] = lambda loc=loc, pre=pre, pick=pick: pick(F.col(loc), F.col(pre))
        elif a.kind == "first":
            summary_aggs.append(F.min_by(a.expr, order_struct).alias(summ))
            prefix_cols.append(
                F.first(summ).over(w_bucket.rowsBetween(UNBOUNDED, Window.unboundedFollowing)).alias(pre)
            )
            finals[a.name] = lambda pre=pre: F.col(pre)
        elif a.kind == "previous":
            local_cols[loc] = F.lag(a.expr).over(w_local)
            summary_aggs.append(F.max_by(a.expr, order_struct).alias(summ))
            prefix_cols.append(F.lag(summ).over(w_bucket).alias(pre))
            finals[a.name] = lambda loc=loc, pre=pre: F.when(F.col(_RN) == 1, F.col(pre)).otherwise(
                F.col(loc)
            )
        elif a.kind == "next":
            local_cols[loc] = F.lead(a.expr).over(w_local)
            local_cols[f"_last_{a.name}"] = F.lead(F.lit(1)).over(w_local).isNull()
            summary_aggs.append(F.min_by(a.expr, order_struct).alias(summ))
            prefix_cols.append(F.lead(summ).over(w_bucket).alias(pre))
            finals[a.name] = lambda loc=loc, pre=pre, last=f"_last_{a.name}": F.when(
                F.col(last), F.col(pre)
            ).otherwise(F.col(loc))
        else:
            raise ValueError(f"unknown running aggregate kind {a.kind!r}")

    local = data.withColumns(local_cols)
    if distinct_rows:
        # The summary must see de-duplicated rows, which exist only after the scan's own
        # exchange: take it from the windowed rows (already partitioned by key and bucket).
        summary = local.groupBy(*keys, *bcols).agg(F.max(_RN).alias("_s_rows"), *summary_aggs)
    else:
        # Straight from the input: partial aggregates per task, so only one small row per
        # (key, bucket) and task is shuffled for the summary.
        summary = data.groupBy(*keys, *bcols).agg(F.count(F.lit(1)).alias("_s_rows"), *summary_aggs)
    prefix = summary.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], *[F.col(b).alias(f"_k_{b}") for b in bcols], *prefix_cols
    )
    cond = [F.col(k) == F.col(f"_k_{k}") for k in keys + bcols]
    joined = local.join(prefix, on=cond, how="inner")
    out = joined.withColumns({a.name: finals[a.name]() for a in aggs})
    drop = [*bcols, _RN] + [f"_k_{k}" for k in keys + bcols]
    drop += [c for c in out.columns if c.startswith(("_l_", "_p_", "_last_"))]
    return out.drop(*drop)


def trailing_frame(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    size: int,
    aggs: dict[str, Callable[[Window], Column]],
    chunk: int = 1 << 16,
) -> DataFrame:
    """Aggregates over each row and the ``size - 1`` rows before it, per key.

    ``pos`` is a dense 1-based position per key (for example a ``Running`` count).
    Rows are cut into chunks of ``chunk`` positions; the last ``size - 1`` rows of a
    chunk are also copied into the next chunk as read-only context, so every frame
    is complete inside one ``(key, chunk)`` partition however large the key is.
    ``aggs`` maps an output name to a function of the frame window.
    """
    if size < 1 or chunk < size:
        raise ValueError("need 1 <= size <= chunk")
    home = F.floor((F.col(pos) - 1) / F.lit(chunk)).cast("bigint")
    spill = F.pmod(F.col(pos) - 1, F.lit(chunk)) >= F.lit(chunk - (size - 1))
    copies = F.when(spill & F.lit(size > 1), F.array(home, home + 1)).otherwise(F.array(home))
    data = df.withColumn("_tf_home", home).withColumn("_tf_chunk", F.explode(copies))
    w = Window.partitionBy(*keys, "_tf_chunk").orderBy(pos).rowsBetween(-(size - 1), 0)
    out = data.withColumns({name: fn(w) for name, fn in aggs.items()})
    return out.where(F.col("_tf_chunk") == F.col("_tf_home")).drop("_tf_home", "_tf_chunk")


def position_in_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    breaks: Callable[[Column, Column], Column],
    name: str = "run_pos",
    distinct_rows: bool = False,
) -> DataFrame:
    """Number each row within its run: a run restarts at a key's first row and wherever
    ``breaks(previous_value, value)`` holds between consecutive rows.

    One bucketed pass (no chained scans): inside each ``(key, bucket)`` a window finds
    the previous row and the latest run start after the bucket's first row; a per-bucket
    summary (row count, first and last value, latest inner start) is scanned per key to
    place each bucket's first row and the latest start of earlier buckets; the summary
    is joined back on ``(key, bucket)``. ``bucket`` must be non-decreasing along
    ``order``; key columns must not be NULL.
    """
    keys, order = list(keys), list(order)
    b = "_run_b"
    data = df.withColumn(b, F.coalesce(bucket.cast("bigint"), F.lit(0).cast("bigint")))
    if distinct_rows:  # exact duplicates share key and bucket: drop them after this one shuffle
        data = deal(data, df.count(), *keys, b).distinct()
    w = Window.partitionBy(*keys, b).orderBy(*order)
    local = data.withColumn("_rn", F.row_number().over(w)).withColumn("_prev", F.lag(value).over(w))
    local = local.withColumn("_inner", F.when((F.col("_rn") > 1) & breaks(F.col("_prev"), F.col(value)), F.col("_rn")))
    local = local.withColumn("_inner_run", F.max("_inner").over(w.rowsBetween(UNBOUNDED, 0)))
    summary = local.groupBy(*keys, b).agg(
        F.max("_rn").alias("_rows"), F.max(F.when(F.col("_rn") == 1, F.col(value))).alias("_first"),
        F.max_by(value, "_rn").alias("_last"), F.max("_inner").alias("_inner_max"),
    )
    wb = Window.partitionBy(*keys).orderBy(b)
    before = F.coalesce(F.sum("_rows").over(wb.rowsBetween(UNBOUNDED, -1)), F.lit(0))
    prev_last = F.lag("_last").over(wb)
    first_starts = prev_last.isNull() | breaks(prev_last, F.col("_first"))
    staged = summary.withColumn("_before", before).withColumn("_first_starts", first_starts)
    staged = staged.withColumn(
        "_bucket_start",
        F.greatest(F.col("_before") + F.col("_inner_max"), F.when(F.col("_first_starts"), F.col("_before") + 1)),
    )
    prefix = staged.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col(b).alias("_k_b"), "_before", "_first_starts",
        F.max("_bucket_start").over(wb.rowsBetween(UNBOUNDED, -1)).alias("_earlier_start"),
    )
    cond = [F.col(k) == F.col(f"_k_{k}") for k in keys] + [F.col(b) == F.col("_k_b")]
    joined = local.join(prefix, cond, "inner")
    pos = F.col("_before") + F.col("_rn")
    start = F.greatest(
        F.col("_before") + F.col("_inner_run"),
        F.when(F.col("_first_starts"), F.col("_before") + 1),
        F.col("_earlier_start"),
    )
    drop = [b, "_rn", "_prev", "_inner", "_inner_run", "_k_b", "_before", "_first_starts", "_earlier_start"]
    return joined.withColumn(name, (pos - start + 1).cast("bigint")).drop(*drop, *[f"_k_{k}" for k in keys])
