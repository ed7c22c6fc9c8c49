"""Portfolio star schema: lookups, roll-ups and request generation.

``positions`` is the fact table (one row per holding), ``securities`` the
dimension.  Lookups filter on the raw key columns so the predicates reach the
Parquet scan; the dimension is broadcast only after a size check.
Roll-ups pre-aggregate positions per (account, security) before the join, so
a hot account is reduced map-side before anything is shuffled.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.columns import date_lit, to_date
from kiln.functions.joins import broadcast_if_small
from kiln.operators.ordering import with_dense_id
from kiln.session import cut_lineage
from kiln.sources.files import path_exists

SECURITY_ATTRS = ["cusip", "security_name", "asset_class", "sector"]
POSITION_COLS = [
    "position_id", "account_id", "security_id", "trade_date", "quantity",
    "market_value", "cost_basis", "unrealized_pnl",
]


def pnl(market_value: Column, cost_basis: Column) -> Column:
    """Unrealised P&L, NULL when either amount is NULL."""
    return (market_value - cost_basis).cast("decimal(12,2)")


def with_pnl(positions: DataFrame) -> DataFrame:
    """Replace ``unrealized_pnl`` with ``market_value - cost_basis``."""
    return positions.withColumn(
        "unrealized_pnl", pnl(F.col("market_value"), F.col("cost_basis"))
    )


def _lookup_order() -> list[Column]:
    return [F.col("market_value").desc_nulls_last(), F.col("position_id").asc()]


def point_lookup(
    positions: DataFrame,
    securities: DataFrame,
    account_id: int = 7,
    trade_date: _dt.date | str = "2026-01-05",
    k: int = 200,
) -> DataFrame:
    """Top ``k`` positions of one account on one day, with security attributes."""
    day = to_date(trade_date)
    hits = positions.filter(
        (F.col("account_id") == F.lit(account_id)) & (F.col("trade_date") == date_lit(day))
    )
    dim = broadcast_if_small(securities.select("security_id", *SECURITY_ATTRS))
    joined = with_pnl(hits).join(dim, "security_id", "inner")
    top = joined.orderBy(*_lookup_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_lookup_order())))
    return ranked.select("rank", *POSITION_COLS, *SECURITY_ATTRS)


def _partial_by_security(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per (keys, security) partial sums; exact decimals, NULL amounts skipped."""
    both = F.col("market_value").isNotNull() & F.col("cost_basis").isNotNull()
    return positions.groupBy(*keys, "security_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("market_value").alias("_mv"),
        F.count("market_value").alias("_mv_n"),
        F.sum(F.when(both, F.col("market_value") - F.col("cost_basis"))).alias("_pnl"),
    )


def _rollup(partial: DataFrame, securities: DataFrame, keys: Sequence[str]) -> DataFrame:
    dim = broadcast_if_small(securities.select("security_id", "asset_class", "sector"))
    joined = partial.join(dim, "security_id", "inner")
    agg = joined.groupBy(*keys, "asset_class", "sector").agg(
        F.sum("_n").cast("long").alias("position_count"),
        F.sum("_mv").cast("decimal(22,2)").alias("total_market_value"),
        F.sum("_pnl").cast("decimal(22,2)").alias("total_pnl"),
        F.sum("_mv_n").alias("_mv_n"),
    )
    return agg.withColumn(
        "avg_market_value",
        (F.col("total_market_value").cast("double") / F.col("_mv_n").cast("double")),
    ).drop("_mv_n")


def portfolio_agg(positions: DataFrame, securities: DataFrame, account_id: int = 7) -> DataFrame:
    """One account's positions rolled up by (asset_class, sector), largest total first."""
    mine = positions.filter(F.col("account_id") == F.lit(account_id))
    out = _rollup(_partial_by_security(mine, []), securities, [])
    order = Window.orderBy(
        F.col("total_market_value").desc_nulls_last(),
        F.col("asset_class").asc_nulls_last(),
        F.col("sector").asc_nulls_last(),
    )
    return out.select(
        F.row_number().over(order).alias("rank"),
        "asset_class", "sector", "position_count", "total_market_value",
        "total_pnl", "avg_market_value",
    )


def batch_portfolio_agg(positions: DataFrame, securities: DataFrame) -> DataFrame:
    """The roll-up of :func:`portfolio_agg` for every account in one job."""
    out = _rollup(_partial_by_security(positions, ["account_id"]), securities, ["account_id"])
    return out.select(
        "account_id", "asset_class", "sector", "position_count",
        "total_market_value", "total_pnl", "avg_market_value",
    )


def refresh_daily_sums(positions: DataFrame, table: str) -> DataFrame:
    """Bring the stored sums per (trade date, account, security) up to date; return them.

    A day is added up again only if it has another number of positions than were stored,
    which takes one column to find out: new days come in, and so do late rows of old
    ones.  Positions are taken to be added, never changed or removed.
    """
    keys, spark, exists = ["trade_date", "account_id"], positions.sparkSession, path_exists(positions.sparkSession, table)
    days = positions.groupBy("trade_date").agg(F.count(F.lit(1)).alias("rows"))
    if exists:
        stored = spark.read.parquet(table).groupBy(F.col("trade_date").alias("day")).agg(F.sum("_n").alias("stored"))
        days = days.join(stored, F.col("trade_date").eqNullSafe(F.col("day")), "left").filter(~F.col("rows").eqNullSafe(F.col("stored")))
    # One value per day.
    changed = [row.trade_date for row in days.select("trade_date").collect()]
    if not changed:
        return spark.read.parquet(table) if exists else _partial_by_security(positions, keys)
    wanted = F.col("trade_date").isin([day for day in changed if day is not None])
    if None in changed:
        wanted = wanted | F.col("trade_date").isNull()
    sums = _partial_by_security(positions.filter(wanted), keys)
    sums.repartitionByRange(*keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trade_date").parquet(table)
    return spark.read.parquet(table)


def rollup_daily_sums(sums: DataFrame, securities: DataFrame) -> DataFrame:
    """The roll-up of :func:`batch_portfolio_agg` from stored daily sums."""
    out = _rollup(sums, securities, ["account_id"])
    return out.select(
        "account_id", "asset_class", "sector", "position_count",
        "total_market_value", "total_pnl", "avg_market_value",
    )


def client_book_report(accounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Accounts, positions, market value and profit by account type and status.

    Positions of accounts that aren't listed form a row of their own with ``listed``
    false.  Positions are added up per account first, so a hot account is one row.
    """
    both = F.col("market_value") - F.col("cost_basis")
    held = positions.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"), F.sum("market_value").alias("mv"), F.sum(both).alias("pnl"))
    listed = accounts.select("account_id", "account_type", "status", F.lit(True).alias("listed"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(22,2)")

    book = listed.join(held, "account_id", "full").groupBy("account_type", "status", F.coalesce("listed", F.lit(False)).alias("listed")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count("n").alias("funded_accounts"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("positions"),
        total("mv").alias("total_market_value"), total("pnl").alias("total_pnl"),
    )
    # One row per type and status, so the window over all of them is small.
    whole = F.sum("total_market_value").over(Window.partitionBy()).cast("double")
    return book.withColumn("share", F.when(whole != 0, F.col("total_market_value").cast("double") / whole))


def _hash_index(seed: int, tag: str, modulus: Column | int) -> Column:
    """Deterministic index in [0, modulus) from (seed, request_id, tag)."""
    h = F.xxhash64(F.lit(seed), F.col("request_id"), F.lit(tag))
    return F.pmod(h, F.lit(modulus) if isinstance(modulus, int) else modulus)


def _uniform01(seed: int, tag: str) -> Column:
    """Deterministic uniform draw in [0, 1) from (seed, request_id, tag)."""
    h = F.xxhash64(F.lit(seed), F.col("request_id"), F.lit(tag))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def _indexed_values(df: DataFrame, col: str) -> tuple[DataFrame, int]:
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    indexed = with_dense_id(values, [F.col(col).asc()], id_col="_idx", start=0)
    return indexed, indexed.count()


def generate_requests(
    positions: DataFrame,
    n: int = 100_000,
    seed: int = 42,
    as_of: _dt.date | str = "2026-01-09",
    max_age_days: int = 89,
    window_days: int = 30,
) -> DataFrame:
    """Reproducible lookup requests drawn from the keys present in ``positions``.

    Account and security are uniform over the distinct values; the age is
    uniform over 0..max_age_days.  Values depend only on (seed, request_id),
    never on partitioning.
    """
    spark = positions.sparkSession
    accounts, n_acc = _indexed_values(positions, "account_id")
    secs, n_sec = _indexed_values(positions, "security_id")
    if n_acc == 0 or n_sec == 0:
        raise ValueError("positions has no account or security keys to draw from")
    base = spark.range(1, n + 1).withColumnRenamed("id", "request_id")
    base = base.select(
        "request_id",
        _hash_index(seed, "account", n_acc).alias("_ai"),
        _hash_index(seed, "security", n_sec).alias("_si"),
        _hash_index(seed, "age", max_age_days + 1).cast("int").alias("_age"),
    )
    acc = broadcast_if_small(accounts.withColumnRenamed("_idx", "_ai"))
    sec = broadcast_if_small(secs.withColumnRenamed("_idx", "_si"))
    out = base.join(acc, "_ai").join(sec, "_si")
    day = F.date_sub(date_lit(to_date(as_of)), F.col("_age"))
    return out.select(
        "request_id", "account_id", "security_id",
        day.alias("trade_date"), day.alias("start_date"),
        F.date_add(day, window_days).alias("end_date"),
    )


DEFAULT_MIX: tuple[tuple[str, float], ...] = (("POINT_LOOKUP", 70), ("PORTFOLIO_AGG", 30))


def assign_query_mix(
    requests: DataFrame,
    choices: Sequence[tuple[str, float | None]] | Mapping[str, float] = DEFAULT_MIX,
    seed: int = 42,
) -> DataFrame:
    """Give each request the first choice whose cumulative weight share reaches a draw."""
    items = list(choices.items()) if isinstance(choices, Mapping) else list(choices)
    if not items:
        raise ValueError("assign_query_mix needs at least one choice")
    weights = [1.0 if w is None else float(w) for _, w in items]
    total = sum(weights)
    if total <= 0:
        raise ValueError("choice weights must sum to a positive number")
    u = _uniform01(seed, "mix")
    expr = F.lit(items[-1][0])
    cum = 0.0
    bounds = []
    for (name, _), w in zip(items, weights):
        cum += w
        bounds.append((name, cum / total))
    for name, bound in reversed(bounds[:-1]):
        expr = F.when(F.lit(bound) >= u, F.lit(name)).otherwise(expr)
    return requests.select("request_id", expr.alias("query_type"))


def batch_point_lookup(
    requests: DataFrame, positions: DataFrame, securities: DataFrame, k: int = 200
) -> DataFrame:
    """Answer :func:`point_lookup` for every request of a request table in one job.

    The top ``k`` is computed once per distinct (account, trade_date) key, before
    requests are attached, so repeated keys do not multiply the ranking work.
    """
    # Requests are read for their keys and for the answers; generated ones would be made anew each time.
    requests = cut_lineage(requests.select("request_id", "account_id", "trade_date"))
    keys = requests.select("account_id", "trade_date").distinct()
    cand = positions.join(broadcast_if_small(keys), ["account_id", "trade_date"], "left_semi")
    dim = broadcast_if_small(securities.select("security_id", *SECURITY_ATTRS))
    joined = with_pnl(cand).join(dim, "security_id", "inner")
    w = Window.partitionBy("account_id", "trade_date").orderBy(*_lookup_order())
    top = joined.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    out = requests.join(top, ["account_id", "trade_date"], "inner")
    return out.select("request_id", "rank", *POSITION_COLS, *SECURITY_ATTRS)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, by a union of global counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_bad_positions(positions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine): a NULL or repeated position_id is bad, with all its copies.

    Repeats are found with one aggregation (combined map-side); NULL ids are
    split off before it so they never form one hot group.
    """
    nulls = positions.filter(F.col("position_id").isNull())
    keyed = positions.filter(F.col("position_id").isNotNull())
    repeated = broadcast_if_small(cut_lineage(
        keyed.groupBy("position_id").count().filter(F.col("count") > 1).select("position_id")
    ))
    good = keyed.join(repeated, "position_id", "left_anti").select(*positions.columns)
    bad = keyed.join(repeated, "position_id", "left_semi").select(*positions.columns).unionByName(nulls)
    return good, bad


def clustered(df: DataFrame, keys: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Rows laid out for lookups on ``keys``: range-partitioned and sorted within files.

    End ``keys`` with a unique column, so that the rows of one common key can be split over files.
    """
    cols = [F.col(k).asc_nulls_last() for k in keys]
    ranged = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)
