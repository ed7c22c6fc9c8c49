"""Portfolio jobs over a folder of tables (``positions``, ``securities``).

Each job takes ``(spark, root)`` where ``root`` holds one Parquet file per
table, and returns a DataFrame.  The ``*_SQL`` constants state the same results
in plain SQL over those tables; the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.operators import portfolio as ops
from kiln.session import new_work_path
from kiln.sources.tables import read_table


def _pos_sec(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "positions"), read_table(spark, root, "securities")


def point_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Top 200 positions of account 7 on 2026-01-05 by market value."""
    return ops.point_lookup(*_pos_sec(spark, root), account_id=7, trade_date="2026-01-05", k=200)


POINT_LOOKUP_SQL = """
SELECT row_number() OVER (ORDER BY p.market_value DESC NULLS LAST, p.position_id) AS rank,
       p.position_id, p.account_id, p.security_id, p.trade_date, p.quantity,
       p.market_value, p.cost_basis,
       CAST(p.market_value - p.cost_basis AS DECIMAL(12,2)) AS unrealized_pnl,
       s.cusip, s.security_name, s.asset_class, s.sector
FROM positions p JOIN securities s ON p.security_id = s.security_id
WHERE p.account_id = 7 AND p.trade_date = DATE '2026-01-05'
QUALIFY rank <= 200
"""


def portfolio_agg(spark: SparkSession, root: str) -> DataFrame:
    """Roll-up of account 7 by asset class and sector."""
    return ops.portfolio_agg(*_pos_sec(spark, root), account_id=7)


PORTFOLIO_AGG_SQL = """
WITH g AS (
  SELECT s.asset_class, s.sector, count(*) AS position_count,
         CAST(sum(p.market_value) AS DECIMAL(22,2)) AS total_market_value,
         CAST(sum(CASE WHEN p.market_value IS NOT NULL AND p.cost_basis IS NOT NULL
                       THEN p.market_value - p.cost_basis END) AS DECIMAL(22,2)) AS total_pnl,
         CAST(sum(p.market_value) AS DOUBLE) / CAST(count(p.market_value) AS DOUBLE) AS avg_market_value
  FROM positions p JOIN securities s ON p.security_id = s.security_id
  WHERE p.account_id = 7
  GROUP BY s.asset_class, s.sector)
SELECT row_number() OVER (ORDER BY total_market_value DESC NULLS LAST,
                          asset_class ASC NULLS LAST, sector ASC NULLS LAST) AS rank, *
FROM g
"""


def batch_portfolio_agg(spark: SparkSession, root: str) -> DataFrame:
    """Roll-up for every account at once."""
    return ops.batch_portfolio_agg(*_pos_sec(spark, root))


BATCH_PORTFOLIO_AGG_SQL = """
SELECT p.account_id, s.asset_class, s.sector, count(*) AS position_count,
       CAST(sum(p.market_value) AS DECIMAL(22,2)) AS total_market_value,
       CAST(sum(CASE WHEN p.market_value IS NOT NULL AND p.cost_basis IS NOT NULL
                     THEN p.market_value - p.cost_basis END) AS DECIMAL(22,2)) AS total_pnl,
       CAST(sum(p.market_value) AS DOUBLE) / CAST(count(p.market_value) AS DOUBLE) AS avg_market_value
FROM positions p JOIN securities s ON p.security_id = s.security_id
GROUP BY p.account_id, s.asset_class, s.sector
"""


def stored_portfolio_agg(spark: SparkSession, root: str) -> DataFrame:
    """Roll-up for every account from sums that are stored by day."""
    positions, securities = _pos_sec(spark, root)
    sums = ops.refresh_daily_sums(positions, new_work_path(spark, "daily_sums"))
    return ops.rollup_daily_sums(sums, securities)


def client_book_report(spark: SparkSession, root: str) -> DataFrame:
    """What the accounts of each type and status hold, and what unlisted ones do."""
    return ops.client_book_report(read_table(spark, root, "accounts"), read_table(spark, root, "positions"))


CLIENT_BOOK_REPORT_SQL = """
WITH held AS (
  SELECT account_id, count(*) AS n, sum(market_value) AS mv,
         sum(CASE WHEN market_value IS NOT NULL AND cost_basis IS NOT NULL THEN market_value - cost_basis END) AS pnl
  FROM positions GROUP BY account_id),
book AS (
  SELECT a.account_type, a.status, a.account_id IS NOT NULL AS listed, count(*) AS accounts, count(h.n) AS funded_accounts,
         CAST(coalesce(sum(h.n), 0) AS BIGINT) AS positions, CAST(coalesce(sum(h.mv), 0) AS DECIMAL(22,2)) AS total_market_value,
         CAST(coalesce(sum(h.pnl), 0) AS DECIMAL(22,2)) AS total_pnl
  FROM accounts a FULL JOIN held h ON a.account_id = h.account_id GROUP BY ALL)
SELECT *, CAST(total_market_value AS DOUBLE) / nullif(CAST(sum(total_market_value) OVER () AS DOUBLE), 0) AS share FROM book
"""


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the portfolio tables."""
    positions, securities = _pos_sec(spark, root)
    return ops.table_row_counts({"positions": positions, "securities": securities})


TABLE_ROW_COUNTS_SQL = """
SELECT 'positions' AS table_name, count(*) AS row_count FROM positions
UNION ALL
SELECT 'securities', count(*) FROM securities
"""


def generate_requests(spark: SparkSession, root: str) -> DataFrame:
    """100,000 reproducible lookup requests over the keys of ``positions``."""
    positions = read_table(spark, root, "positions")
    return ops.generate_requests(positions, n=100_000, seed=42, as_of="2026-01-09")


def assign_query_mix(spark: SparkSession, root: str) -> DataFrame:
    """The default 70/30 query mix over the generated requests."""
    positions = read_table(spark, root, "positions")
    requests = ops.generate_requests(positions, n=100_000, seed=42, as_of="2026-01-09")
    return ops.assign_query_mix(requests, seed=42)


def batch_point_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Point lookups for a whole generated request table (k = 200)."""
    positions, securities = _pos_sec(spark, root)
    requests = ops.generate_requests(positions, n=100_000, seed=42, as_of="2026-01-09")
    return ops.batch_point_lookup(requests, positions, securities, k=200)


def build_store(
    spark: SparkSession, positions: DataFrame, securities: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    """Validate, compute P&L and write plain and lookup-clustered copies of both tables.

    Returns the written tables read back, the quarantine and a row-count report.
    """
    from kiln.sources import files

    good, bad = ops.split_bad_positions(positions)
    good = ops.with_pnl(good)
    files.materialize(bad, f"{out_dir}/positions_quarantine")
    plain = files.materialize(good, f"{out_dir}/positions")
    files.materialize(securities, f"{out_dir}/securities")
    files.materialize(
        ops.clustered(plain, ["account_id", "trade_date", "position_id"]), f"{out_dir}/positions_clustered", looked_up=["position_id", "security_id"]
    )
    files.materialize(ops.clustered(spark.read.parquet(f"{out_dir}/securities"), ["security_id"]), f"{out_dir}/securities_clustered")
    names = ["positions", "positions_clustered", "securities", "securities_clustered", "positions_quarantine"]
    tables = {n: spark.read.parquet(f"{out_dir}/{n}") for n in names}
    tables["counts"] = files.materialize(ops.table_row_counts(tables), f"{out_dir}/row_counts")
    return tables


def portfolio_store_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the store from the raw tables; returns the written positions table."""
    positions, securities = _pos_sec(spark, root)
    out = build_store(spark, positions, securities, new_work_path(spark, "portfolio_store"))
    return out["positions"]


PORTFOLIO_STORE_BUILD_SQL = """
SELECT position_id, account_id, security_id, trade_date, quantity, market_value, cost_basis,
       CAST(market_value - cost_basis AS DECIMAL(12,2)) AS unrealized_pnl
FROM positions
WHERE position_id IS NOT NULL
  AND position_id NOT IN (SELECT position_id FROM positions WHERE position_id IS NOT NULL
                          GROUP BY position_id HAVING count(*) > 1)
"""
