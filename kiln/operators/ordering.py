"""Order-dependent operators that never gather a group into one task.

The core is :func:`rank_within_groups`: rows are range-partitioned and sorted
on (group, order) keys, so one large group is spread over many partitions.
Each partition counts its rows per group (a table no bigger than partitions +
groups); a small window over those counts gives every partition its offset
inside each group, and a row's position is its offset plus its place in the
partition.  Dense ids are built on top of it; exact quantiles
need only the few values near them (:func:`exact_quantiles`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.joins import broadcast_if_small
from kiln.session import cut_lineage

_PART, _LOCAL = "_kiln_part", "_kiln_local"
_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition index above bit 33


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    pos_col: str = "_pos",
    count_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the zero-based position of each row within its group in ``order``.

    ``order`` must be a total order within each group for the result to be
    unique; rows tied on every key get distinct but arbitrary positions.
    With ``count_col`` the group's row count is added too.
    """
    groups = [F.col(c).asc_nulls_last() for c in group_cols]
    keys = groups + list(order)
    n = _num_partitions(df, num_partitions)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id())
    )
    # One materialisation, so partition ids and local indices are stable below.
    ranged = cut_lineage(ranged)
    ranged = ranged.withColumn(
        _LOCAL, F.col(_LOCAL) - F.col(_PART).cast("long") * F.lit(_SHIFT)
    )
    gkeys = [f"_kiln_g{i}" for i in range(len(group_cols))]
    per_part = ranged.groupBy(
        *[F.col(c).alias(g) for c, g in zip(group_cols, gkeys)],
        F.col(_PART).alias("_kiln_p"),
    ).agg(F.count(F.lit(1)).alias("_cnt"), F.min(_LOCAL).alias("_first"))
    gw = Window.partitionBy(*gkeys).orderBy("_kiln_p")
    per_part = per_part.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_cnt").over(gw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    if count_col:
        per_part = per_part.withColumn(
            count_col, F.sum("_cnt").over(Window.partitionBy(*gkeys))
        )
    per_part = per_part.drop("_cnt")
    cond = [F.col(_PART) == F.col("_kiln_p")] + [
        F.col(c).eqNullSafe(F.col(g)) for c, g in zip(group_cols, gkeys)
    ]
    joined = ranged.join(broadcast_if_small(per_part), cond, "inner")
    extra = [(F.col("_offset") + F.col(_LOCAL) - F.col("_first")).cast("long").alias(pos_col)]
    if count_col:
        extra.append(F.col(count_col).cast("long").alias(count_col))
    return joined.select(*[F.col(c) for c in df.columns], *extra)


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    value_cols: Sequence[str],
    prefix: str = "previous_",
    pos_col: str = "_pos",
) -> DataFrame:
    """Add, per row, the values of the row before it in its group (``lag`` by one).

    Rows are numbered within their group by :func:`rank_within_groups` and
    joined to the row numbered one lower, so a group of any size is spread
    over many tasks.  The first row of a group gets NULLs.  The zero-based
    position stays in ``pos_col``.
    """
    ranked = rank_within_groups(df, group_cols, order, pos_col=pos_col)
    gkeys = [f"_kiln_prev_g{i}" for i in range(len(group_cols))]
    prev = ranked.select(
        *[F.col(c).alias(g) for c, g in zip(group_cols, gkeys)],
        (F.col(pos_col) + 1).alias("_kiln_prev_pos"),
        *[F.col(c).alias(prefix + c) for c in value_cols],
    )
    cond = [F.col(pos_col) == F.col("_kiln_prev_pos")] + [
        F.col(c).eqNullSafe(F.col(g)) for c, g in zip(group_cols, gkeys)
    ]
    joined = ranked.join(prev, cond, "left")
    return joined.select(*df.columns, pos_col, *[prefix + c for c in value_cols])


def with_dense_id(
    df: DataFrame,
    order: Sequence[Column],
    id_col: str = "row_id",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Gap-free ascending ids ``start..start+n-1`` in ``order``, fully distributed."""
    ranked = rank_within_groups(df, [], order, pos_col="_pos", num_partitions=num_partitions)
    return ranked.select(
        (F.col("_pos") + F.lit(start)).cast("long").alias(id_col), *df.columns
    )


def _probe_name(p: float) -> str:
    return f"p{int(round(p * 100)):02d}"


# Accuracy of the sketches that bracket quantiles: their ranks are off by at most a share of 1 / SKETCHED.
SKETCHED = 10_000


def _wanted(n: Column, p: float, method: str) -> tuple[Column, Column]:
    """First and last zero-based position, among ``n`` sorted values, that a quantile needs."""
    if method == "linear":
        first = F.floor((n - 1).cast("double") * F.lit(p))
        return first, F.least(first + 1, n - 1)
    first = F.least(F.floor(n.cast("double") * F.lit(p)), n - 1)
    return first, first


def bracketed(vals: DataFrame, group_cols: Sequence[str], probs: Sequence[float], method: str) -> DataFrame:
    """The values ``_v`` that can be at the positions which the quantiles of their group need.

    Adds ``_i``, the index of the quantile, ``_n``, the group's number of values, and
    ``_below``, how many of them are less than all that are returned for that quantile.
    A sketch gives a narrow range around each wanted position.  A count then checks that
    the position is in it; should it not be, all values of the group are returned.
    """
    slack = 2 / SKETCHED
    bounds = [min(max(p + side * slack, 0.0), 1.0) for p in probs for side in (-1, 1)]
    keys = [f"_kiln_q{i}" for i in range(len(group_cols))]
    sketched = cut_lineage(
        vals.groupBy(*[F.col(c).alias(k) for c, k in zip(group_cols, keys)])
        .agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", bounds, SKETCHED).alias("_q"))
    )
    same = F.lit(True)
    for c, k in zip(group_cols, keys):
        same = same & F.col(c).eqNullSafe(F.col(k))
    counts, ranges = [F.first("_n").alias("_n"), F.first("_q").alias("_q")], []
    for i, p in enumerate(probs):
        low, high = F.col("_q")[2 * i], F.col("_q")[2 * i + 1]
        counts += [F.count(F.when(F.col("_v") < low, 1)).alias(f"_b{i}"), F.count(F.when(F.col("_v") <= high, 1)).alias(f"_h{i}")]
        first, last = _wanted(F.col("_n"), p, method)
        found = (F.col(f"_b{i}") <= first) & (last < F.col(f"_h{i}"))
        ranges.append(F.struct(
            F.lit(i).alias("i"), F.when(found, low).alias("low"), F.when(found, high).alias("high"), F.when(found, F.col(f"_b{i}")).otherwise(0).alias("below")
        ))
    sized = broadcast_if_small(sketched)
    ranged = vals.join(sized, same).groupBy(*keys).agg(*counts).select(*keys, "_n", F.array(*ranges).alias("_ranges"))
    if sized is not sketched:  # as many rows, and hardly wider ones
        ranged = F.broadcast(ranged)
    inside = F.filter("_ranges", lambda x: x["low"].isNull() | F.col("_v").between(x["low"], x["high"]))
    near = vals.join(ranged, same).select(*group_cols, "_v", "_n", F.explode(inside).alias("_range"))
    return near.select(*group_cols, "_v", "_n", F.col("_range.i").alias("_i"), F.col("_range.below").alias("_below"))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    method: str = "linear",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact per-group quantiles of ``value_col`` (NULL values ignored).

    ``method='linear'``: for ascending x0..x(n-1), h = (n-1)p, f = floor(h),
    q = xf + (h-f)(x(f+1)-xf) -- NumPy's default.
    ``method='rank'``: q = x at zero-based index floor(n * p), capped at n-1.

    Most values are only counted: :func:`bracketed` leaves those close to the wanted
    positions, about one in 2,500 for each.  Of these, equal ones are counted where they
    are, and only the different ones of a group and quantile meet in a task to be sorted.
    """
    names = list(names) if names else [_probe_name(p) for p in probs]
    # Stored once, as the values are read three times and may be costly to make.
    vals = cut_lineage(df.select(*group_cols, F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull()))
    near = bracketed(vals, group_cols, probs, method)
    keys = [*group_cols, "_i", "_n", "_below"]
    so_far = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = near.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_same")).withColumn("_end", F.col("_below") + F.sum("_same").over(so_far))
    n, aggs, outs = F.col("_n"), [F.max("_n").alias("_n")], []
    for i, (p, name) in enumerate(zip(probs, names)):
        for end, at in zip(("lo", "hi"), _wanted(n, p, method)):
            here = (F.col("_i") == i) & (F.col("_end") - F.col("_same") <= at) & (at < F.col("_end"))
            aggs.append(F.max(F.when(here, F.col("_v"))).alias(f"_{end}{i}"))
        low, high = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        place = (n - 1).cast("double") * F.lit(p)
        part = place - F.floor(place) if method == "linear" else F.lit(0.0)
        outs.append(F.when((part == 0) | (low == high), low).otherwise(low + part * (high - low)).cast("double").alias(name))
    return placed.groupBy(*group_cols).agg(*aggs).select(*group_cols, *outs)
