"""Ranks, running sums and exact quantiles without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  These helpers instead range-partition the rows on all order columns,
tag each row with its range, compute row numbers and running sums inside
each range in parallel, and add the totals of all earlier ranges, which
form a table of one row per range.  The result is exact: where the ranges
begin only affects balance, never the answer.  Rows tied on the first order
columns spread over several ranges by the later ones.

The tagged rows are checkpointed so that the totals and the windows see
exactly the same ranges, and so that a lost executor recomputes from
reliable storage rather than from the raw tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.session import ensure_checkpoint_dir

# (column name, ascending?) pairs; Spark's default null placement applies:
# nulls first when ascending, last when descending.
OrderSpec = Sequence[tuple[str, bool]]

_RANGE = "__range"


def _sort_col(name: str, ascending: bool) -> Column:
    return F.col(name).asc() if ascending else F.col(name).desc()


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's reliable checkpoint folder.

    The rows are cached while the checkpoint is written, so the plan runs
    once rather than once for the count and again for the files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist(blocking=False)


def in_ranges(df: DataFrame, order: OrderSpec, partition_by: Iterable[str] = (),
              ranges: int | None = None) -> DataFrame:
    """``df`` with the column ``__range``: all rows of a lower range sort before those of a higher one.

    ``ranges`` defaults to the session's number of shuffle partitions.
    """
    count = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(g) for g in partition_by], *[_sort_col(c, a) for c, a in order]]
    return checkpointed(df.repartitionByRange(count, *keys).withColumn(_RANGE, F.spark_partition_id()))


def with_rank_and_running(df: DataFrame, order: OrderSpec,
                          sums: Mapping[str, str | Column] | None = None,
                          partition_by: Iterable[str] = (), rank: str = "rank",
                          ranges: int | None = None) -> DataFrame:
    """Add ``rank`` (1-based row number in ``order``) and running sums; see
    ``ranked_with_totals``, which also returns the per-group totals."""
    return ranked_with_totals(df, order, sums, partition_by, rank, ranges)[0]


def ranked_with_totals(df: DataFrame, order: OrderSpec,
                       sums: Mapping[str, str | Column] | None = None,
                       partition_by: Iterable[str] = (), rank: str = "rank",
                       ranges: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Add ``rank`` (1-based row number in ``order``) and running sums.

    ``sums`` maps an output name to a numeric column; each output holds the
    sum of that column over all rows up to and including this one in
    ``order``.  With ``partition_by`` the numbering restarts per group.
    Put a unique combination of columns in ``order`` for a deterministic rank.
    """
    sums = dict(sums or {})
    groups = list(partition_by)
    tagged = in_ranges(df, order, groups, ranges)

    value_cols = {f"__v_{name}": c if isinstance(c, Column) else F.col(c)
                  for name, c in sums.items()}
    within = Window.partitionBy(*groups, _RANGE).orderBy(*[_sort_col(c, a) for c, a in order])
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("__rn", F.row_number().over(within))
    for key, c in value_cols.items():
        local = local.withColumn(f"__run{key}", F.sum(c).over(running))

    totals = tagged.groupBy(*groups, _RANGE).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"__tot{key}") for key, c in value_cols.items()])
    before = Window.partitionBy(*groups).orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, _RANGE,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off_n"),
        *[F.coalesce(F.sum(f"__tot{key}").over(before), F.lit(0)).alias(f"__off{key}")
          for key in value_cols])
    # Without groups the offsets table has one row per range: safe to broadcast.
    offsets = F.broadcast(offsets) if not groups else offsets
    out = local.join(offsets, [*groups, _RANGE], "left")
    out = out.withColumn(rank, (F.col("__off_n") + F.col("__rn")).cast("int"))
    for name in sums:
        key = f"__v_{name}"
        out = out.withColumn(name, F.col(f"__off{key}") + F.col(f"__run{key}"))
    # Group totals from the per-range table: a few rows per group.
    group_totals = totals.groupBy(*groups).agg(
        F.sum("__n").alias("rows"),
        *[F.sum(f"__tot__v_{name}").alias(name) for name in sums])
    return out.select(*df.columns, rank, *sums.keys()), group_totals


def exact_quantiles(df: DataFrame, value: str, probs: Mapping[str, float],
                    group_by: Iterable[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For m values sorted ascending the p-quantile sits at 0-based position
    (m - 1) * p, interpolated between its two neighbours as NumPy and
    pandas do.  Values are first reduced to a (value, count) histogram, so
    a value repeated on a third of all rows is a single row, then positions
    come from distributed running counts.  Returns one row per group (one
    row in total without groups) with a column per entry of ``probs``;
    null when the group has no values.
    """
    groups = list(group_by)
    v = F.col(value).cast("double")
    hist = (df.where(v.isNotNull())
            .groupBy(*groups, v.alias("__v"))
            .agg(F.count(F.lit(1)).alias("__c")))
    ranked, group_totals = ranked_with_totals(hist, [("__v", True)], {"__cum": "__c"}, groups,
                                              rank="__r")
    totals = group_totals.select(*groups, F.col("__cum").alias("__m"))
    if groups:
        joined = ranked.join(totals, groups)
    else:
        joined = ranked.crossJoin(F.broadcast(totals))
    start = F.col("__cum") - F.col("__c")
    aggs = []
    for name, p in probs.items():
        pos = (F.col("__m") - 1).cast("double") * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.when(pos > lo, lo + 1).otherwise(lo)
        aggs += [
            F.max(F.when((start <= lo) & (lo < F.col("__cum")), F.col("__v"))).alias(f"__lo_{name}"),
            F.max(F.when((start <= hi) & (hi < F.col("__cum")), F.col("__v"))).alias(f"__hi_{name}"),
            F.max(pos - lo).alias(f"__t_{name}"),
        ]
    result = joined.groupBy(*groups).agg(*aggs) if groups else joined.agg(*aggs)
    outputs = []
    for name in probs:
        a, b, t = F.col(f"__lo_{name}"), F.col(f"__hi_{name}"), F.col(f"__t_{name}")
        # NumPy's interpolation: a + (b - a) t, or b - (b - a)(1 - t) when t >= 0.5.
        outputs.append(F.when(t >= 0.5, b - (b - a) * (1 - t)).otherwise(a + (b - a) * t)
                       .alias(name))
    # One row per group: materialised so every branch that compares against
    # these cutoffs reads the same values without re-running the ranking.
    if not groups:
        return checkpointed(result.select(*outputs))
    return checkpointed(result.select(*groups, *outputs))


def exact_quantiles_of(df: DataFrame, specs: Mapping[str, tuple[str, float]]) -> DataFrame:
    """One row of exact quantiles of several columns, in one pass.

    ``specs`` maps an output name to (column, probability).  The columns
    are stacked into one (column tag, value) table so that a single
    histogram and ranking serve all of them.
    """
    columns = sorted({c for c, _ in specs.values()})
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("__col"), F.col(c).cast("double").alias("__val"))
        for c in columns])).alias("__s")).select("__s.*")
    probs = {f"__p{i}": p for i, (_, p) in enumerate(specs.values())}
    per_col = exact_quantiles(stacked, "__val", probs, group_by=["__col"])
    picks = []
    for i, (name, (c, _)) in enumerate(specs.items()):
        picks.append(F.max(F.when(F.col("__col") == c, F.col(f"__p{i}"))).alias(name))
    return per_col.agg(*picks)


def approx_quantiles(df: DataFrame, value: str, probs: Mapping[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """One row of sketch-based quantiles; rank error at most 1 / accuracy of the rows."""
    names = list(probs)
    arr = F.percentile_approx(F.col(value).cast("double"), [float(probs[n]) for n in names],
                              accuracy)
    row = df.agg(arr.alias("__q"))
    return row.select(*[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def top_k(df: DataFrame, k: int, order: OrderSpec, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` becomes a per-partition top-k followed by one
    merge of at most k rows per partition, so no task sees more than that.
    """
    cols = [_sort_col(c, a) for c, a in order]
    head = df.orderBy(*cols).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*cols)))
