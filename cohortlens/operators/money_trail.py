"""Where client money comes from: deposits behind each withdrawal, and accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import is_txn_type
from ..functions.predicates import assets_or_zero, check_flag
from .components import components
from .deposits import DEFAULT_TOLERANCE, once_per_txn

WIDE = "decimal(28,2)"


def _line_up(ends: DataFrame, keys: list[str]) -> DataFrame:
    """Cut a line into the pieces between the ends of deposits and withdrawals, each with the owner on both sides.

    ``ends`` holds ``upto``, where the line starts (``start``), and either ``deposit`` or
    ``withdrawal``. Both kinds cover the line without gaps up to their last end.
    """
    down = Window.partitionBy(*keys).orderBy(F.col("upto").desc())
    running = down.rowsBetween(Window.unboundedPreceding, 0)
    return ends.select(
        *keys, "upto", F.coalesce(F.lead("upto").over(down), "start").alias("since"),
        F.last("deposit", ignorenulls=True).over(running).alias("deposit"),
        F.last("withdrawal", ignorenulls=True).over(running).alias("withdrawal"),
    ).where("upto > since AND deposit IS NOT NULL AND withdrawal IS NOT NULL")


def withdrawal_source_trace(txn: DataFrame) -> DataFrame:
    """The deposits that each withdrawal draws on, oldest first, and how long the money stayed.

    All money deposited to a portfolio forms one line, and withdrawals use it up from its
    start. With D deposited and S withdrawn so far, the line is used up to S, less the
    most by which S ever passed D: what no deposit covered then is never covered later.
    So running sums place every flow, without going through them one by one.

    A portfolio with a large share of the ledger is never in one task. Days are placed
    first, by their sums; then the flows of each pair of days that share money.
    """
    deposit = is_txn_type(F.col("txn_type"), "Deposit") & (F.col("amount") > 0)
    withdrawal = is_txn_type(F.col("txn_type"), "Withdrawal") & (F.col("amount") < 0)
    flows = once_per_txn(txn.where(deposit | withdrawal)).select(
        "portfolio_id", "txn_dt", "txn_id", deposit.alias("is_deposit"), F.abs("amount").cast(WIDE).alias("amount"))
    paid_in, paid_out = (F.when(kind, F.col("amount")).otherwise(0).cast(WIDE) for kind in
                         (F.col("is_deposit"), ~F.col("is_deposit")))

    until = Window.partitionBy("portfolio_id").orderBy("txn_dt").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("portfolio_id").orderBy("txn_dt").rowsBetween(Window.unboundedPreceding, -1)
    days = flows.groupBy("portfolio_id", "txn_dt").agg(F.sum(paid_in).alias("day_in"), F.sum(paid_out).alias("day_out")) \
        .select("*", F.sum("day_in").over(until).cast(WIDE).alias("in"), F.sum("day_out").over(until).cast(WIDE).alias("out"))
    zero = F.lit(0).cast(WIDE)
    days = days.select("*", F.least(zero, F.min(F.col("in") - F.col("out")).over(earlier)).cast(WIDE).alias("short")).select(
        "portfolio_id", "txn_dt", "in", (F.col("in") - F.col("day_in")).cast(WIDE).alias("in_before"),
        (F.col("out") - F.col("day_out")).cast(WIDE).alias("out_before"), "short",
        (F.col("out") + F.least("short", F.col("in") - F.col("out"))).cast(WIDE).alias("used"))
    used_before = F.col("out_before") + F.col("short")

    within = Window.partitionBy("portfolio_id", "txn_dt", "is_deposit").orderBy("txn_id").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = flows.select("*", F.sum("amount").over(within).alias("so_far")).join(days, ["portfolio_id", "txn_dt"])

    def used(out):
        return (out + F.least("short", F.col("in") - out)).cast(WIDE)

    out = F.col("out_before") + F.col("so_far")
    placed = placed.select(
        "portfolio_id", "txn_dt", "txn_id", "is_deposit", "amount",
        F.when(F.col("is_deposit"), F.col("in_before") + F.col("so_far") - F.col("amount")).otherwise(
            used(out - F.col("amount"))).cast(WIDE).alias("since"),
        F.when(F.col("is_deposit"), F.col("in_before") + F.col("so_far")).otherwise(used(out)).cast(WIDE).alias("upto"))

    no_day = F.lit(None).cast("date")
    day_ends = days.where("`in` > in_before").select("portfolio_id", F.col("in").alias("upto"), zero.alias("start"),
                                                     F.col("txn_dt").alias("deposit"), no_day.alias("withdrawal")) \
        .unionByName(days.where(F.col("used") > used_before).select(
            "portfolio_id", F.col("used").alias("upto"), zero.alias("start"), no_day.alias("deposit"),
            F.col("txn_dt").alias("withdrawal")))
    pairs = _line_up(day_ends, ["portfolio_id"]).select(
        "portfolio_id", F.col("deposit").alias("deposit_dt"), F.col("withdrawal").alias("withdrawal_dt"),
        F.col("since").alias("start"), F.col("upto").alias("end"))

    def within_pairs(is_deposit: bool, day: str) -> DataFrame:
        own = F.struct("txn_id", "amount")
        rows = placed.where(F.col("is_deposit") == is_deposit).withColumnRenamed("txn_dt", day)
        none = F.lit(None).cast("struct<txn_id:bigint,amount:decimal(28,2)>")
        return rows.join(pairs, ["portfolio_id", day]).where("since < end AND upto > start AND upto > since").select(
            "portfolio_id", "deposit_dt", "withdrawal_dt", "start", F.least("upto", "end").alias("upto"),
            (own if is_deposit else none).alias("deposit"), (none if is_deposit else own).alias("withdrawal"))

    ends = within_pairs(True, "deposit_dt").unionByName(within_pairs(False, "withdrawal_dt"))
    drawn = _line_up(ends, ["portfolio_id", "deposit_dt", "withdrawal_dt", "start"]).select(
        F.col("withdrawal.txn_id").alias("withdrawal_id"), F.col("deposit.txn_id").alias("deposit_id"), "portfolio_id",
        "withdrawal_dt", "deposit_dt", (F.col("upto") - F.col("since")).cast("decimal(18,2)").alias("amount"),
        F.datediff("withdrawal_dt", "deposit_dt").alias("days_held"))
    rest = F.col("amount") - (F.col("upto") - F.col("since"))
    uncovered = placed.where(~F.col("is_deposit") & (rest > 0)).select(
        F.col("txn_id").alias("withdrawal_id"), F.lit(None).cast("bigint").alias("deposit_id"), "portfolio_id",
        F.col("txn_dt").alias("withdrawal_dt"), no_day.alias("deposit_dt"), rest.cast("decimal(18,2)").alias("amount"),
        F.lit(None).cast("int").alias("days_held"))
    return drawn.unionByName(uncovered)


def connected_client_check(portfolio: DataFrame, txn: DataFrame, crm_account: DataFrame,
                           tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Net deposits against declared assets for each group of connected accounts.

    Accounts are connected if portfolios of theirs share a bank number, also one that only
    the ledger names, or an external id. Each shared value links its accounts to the
    smallest of them, so a value that many share gives one link for each, not all pairs.
    """
    owners = portfolio.select("portfolio_id", "account_id").distinct()
    banks = portfolio.select("portfolio_id", "bank_number").unionByName(txn.select("portfolio_id", "bank_number")).distinct()
    shared = banks.join(owners, "portfolio_id").select("account_id", F.lit("bank").alias("kind"), F.col("bank_number").alias("value")) \
        .unionByName(portfolio.select("account_id", F.lit("external").alias("kind"), F.col("external_id").alias("value")))
    shared = shared.where(F.trim("value") != "").distinct()
    hubs = shared.groupBy("kind", "value").agg(F.min("account_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = components(shared.join(hubs, ["kind", "value"]).select(F.col("account_id").alias("a"), "b"))

    flows = once_per_txn(txn.where(is_txn_type(F.col("txn_type"), "Deposit", "Withdrawal") & F.col("amount").isNotNull()))
    net = flows.groupBy("portfolio_id").agg(F.sum("amount").alias("net"))
    accounts = owners.join(net, "portfolio_id", "left").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("portfolios"), F.sum("net").alias("net"))
    declared = crm_account.select("account_id", assets_or_zero(F.col("declared_assets")).alias("declared"))
    rows = accounts.join(declared, "account_id", "left").join(groups.withColumnRenamed("id", "account_id"), "account_id", "left")

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(WIDE)

    return rows.groupBy(F.coalesce("component", "account_id").alias("group_id")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("portfolios").alias("portfolios"), total("net").alias("net_deposit"),
        total("declared").alias("declared_assets")).select(
        "*", check_flag(F.col("net_deposit"), F.col("declared_assets"), tolerance).alias("check_flag"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) with default parameters.
# ---------------------------------------------------------------------------

WITHDRAWAL_SOURCE_TRACE_SQL = """
WITH f AS (SELECT DISTINCT txn_id, portfolio_id, txn_dt, abs(amount)::DECIMAL(28,2) AS amount, lower(trim(txn_type)) = 'deposit' AS dep
           FROM txn WHERE (lower(trim(txn_type)) = 'deposit' AND amount > 0)
                       OR (lower(trim(txn_type)) = 'withdrawal' AND amount < 0)),
sums AS (SELECT *, sum(CASE WHEN dep THEN amount ELSE 0 END) OVER w AS d, sum(CASE WHEN dep THEN 0 ELSE amount END) OVER w AS s
         FROM f WINDOW w AS (PARTITION BY portfolio_id ORDER BY txn_dt, dep DESC, txn_id ROWS UNBOUNDED PRECEDING)),
used AS (SELECT *, s + least(0, min(d - s) OVER (PARTITION BY portfolio_id ORDER BY txn_dt, dep DESC, txn_id
                                               ROWS UNBOUNDED PRECEDING)) AS u FROM sums),
spans AS (SELECT *, lag(u, 1, 0) OVER (PARTITION BY portfolio_id ORDER BY txn_dt, dep DESC, txn_id) AS u0 FROM used)
SELECT w.txn_id AS withdrawal_id, d.txn_id AS deposit_id, w.portfolio_id, w.txn_dt AS withdrawal_dt,
       d.txn_dt AS deposit_dt, least(w.u, d.d) - greatest(w.u0, d.d - d.amount) AS amount,
       CAST(w.txn_dt - d.txn_dt AS INT) AS days_held
FROM spans w JOIN spans d ON d.portfolio_id = w.portfolio_id AND d.dep AND NOT w.dep
  AND d.d > w.u0 AND d.d - d.amount < w.u
WHERE w.u > w.u0
UNION ALL
SELECT txn_id, NULL, portfolio_id, txn_dt, NULL, amount - (u - u0), NULL FROM spans WHERE NOT dep AND amount > u - u0"""

CONNECTED_CLIENT_CHECK_SQL = """
WITH RECURSIVE owners AS (SELECT DISTINCT portfolio_id, account_id FROM portfolio),
marks AS (SELECT DISTINCT account_id, 'b' || bank_number AS mark FROM portfolio WHERE trim(bank_number) <> ''
          UNION SELECT DISTINCT account_id, 'b' || t.bank_number FROM txn t JOIN owners USING (portfolio_id)
          WHERE trim(t.bank_number) <> ''
          UNION SELECT DISTINCT account_id, 'e' || external_id FROM portfolio WHERE trim(external_id) <> ''),
near AS (SELECT DISTINCT a.account_id AS a, b.account_id AS b FROM marks a JOIN marks b USING (mark)
         WHERE a.account_id <> b.account_id),
reach AS (SELECT DISTINCT account_id AS a, account_id AS b FROM owners
          UNION SELECT r.a, n.b FROM reach r JOIN near n ON n.a = r.b),
groups AS (SELECT a AS account_id, min(b) AS group_id FROM reach GROUP BY 1),
net AS (SELECT portfolio_id, sum(amount) AS net FROM (SELECT DISTINCT txn_id, portfolio_id, amount FROM txn
        WHERE lower(trim(txn_type)) IN ('deposit', 'withdrawal')) GROUP BY 1),
accounts AS (SELECT account_id, count(*) AS portfolios, sum(net) AS net FROM owners LEFT JOIN net USING (portfolio_id) GROUP BY 1)
SELECT group_id, count(*) AS accounts, CAST(sum(portfolios) AS BIGINT) AS portfolios,
       coalesce(sum(net), 0) AS net_deposit, coalesce(sum(declared_assets), 0) AS declared_assets,
       CASE WHEN coalesce(sum(net), 0) > coalesce(sum(declared_assets), 0) + 5000 THEN 0 ELSE 1 END AS check_flag
FROM accounts JOIN groups USING (account_id) LEFT JOIN crm_account USING (account_id) GROUP BY 1"""
