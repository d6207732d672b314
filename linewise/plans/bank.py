"""Bank-ledger reports over the two ledger systems.

Amounts are whole units as the ingestion jobs cut them. Several figures keep
deliberately odd arithmetic: ledger and yearly means truncate toward zero,
the pair mean weighs an account by m x n, and the blended yearly figure is
an unweighted mean of two truncated means.

Every report aggregates before it joins: ledgers are reduced per account or
per year first, so the only join that touches raw rows is
:func:`ledger_pair_join`, whose result is the pairs themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions import text as T
from linewise.functions.numbers import truncating_divide
from linewise.operators.ranking import top_rows
from linewise.plans import inputs
from linewise.sources import ingest as I
from linewise.sources import lines as L
from linewise.sources import storage

DEBIT = "D"


def signed_amount(txn_type, amount):
    """Negate the amount when the type is exactly ``D``; anything else is a credit."""
    return F.when(txn_type == DEBIT, -amount).otherwise(amount)


def signed_ledger(a: DataFrame, b: DataFrame, with_year: bool = False) -> DataFrame:
    """Both ledgers in one signed shape, stacked (UNION ALL), duplicates kept."""

    def conform(df: DataFrame, name: str) -> DataFrame:
        cols = [
            F.lit(name).alias("ledger"),
            "line_no",
            "account_id",
            "txn_type",
            signed_amount(F.col("txn_type"), F.col("amount")).alias("amount"),
        ]
        if with_year:
            cols.append("year")
        return df.select(*cols)

    return conform(a, "a").unionByName(conform(b, "b"))


def _summary(df: DataFrame, name: str) -> DataFrame:
    n, total = F.count(F.lit(1)), F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint")
    return df.agg(n.alias("n_txns"), total.alias("total_amount")).select(
        F.lit(name).alias("ledger"),
        "n_txns",
        "total_amount",
        truncating_divide("total_amount", "n_txns").alias("avg_amount"),
    )


def ledger_summary(a: DataFrame, b: DataFrame) -> DataFrame:
    """Count, unsigned total and truncated mean per ledger; a row even when empty."""
    return _summary(a, "a").unionByName(_summary(b, "b"))


def ledger_pair_join(a: DataFrame, b: DataFrame, pairs_per_part: int = 10_000_000) -> DataFrame:
    """Every same-account pair of an a-row and a b-row, with the two amounts summed.

    An account with m rows in a and n in b gives m x n rows. Its pairs form a grid of parts
    with about ``pairs_per_part`` each: both sides' rows are dealt over the grid's rows and
    columns and repeated along the other way, so a hot account is the work of many tasks,
    however its rows lie in the two ledgers.
    """
    sizes = _per_account(a, "a").join(_per_account(b, "b"), "account_id")
    cells = F.ceil(F.col("n_a") * F.col("n_b") / pairs_per_part)
    rows = F.least("n_a", F.ceil(F.sqrt(cells * F.col("n_a") / F.col("n_b")))).cast("int")
    grid = sizes.where(cells > 1).select("account_id", rows.alias("rows"), F.least("n_b", F.ceil(cells / rows)).cast("int").alias("columns"))

    def side(ledger: DataFrame, name: str, own: str, other: str) -> DataFrame:
        dealt = F.coalesce(F.pmod(F.xxhash64("line_no"), own), F.lit(0)).cast("int")
        along = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))
        return ledger.join(grid, "account_id", "left").select(
            "account_id", F.col("amount").alias(name), dealt.alias(f"in_{own}"), along.alias(f"in_{other}"))

    pairs = side(a, "a_amount", "rows", "columns").join(
        side(b, "b_amount", "columns", "rows"), ["account_id", "in_rows", "in_columns"])
    return pairs.select("account_id", (F.col("a_amount") + F.col("b_amount")).alias("pair_amount"))


def _per_account(df: DataFrame, side: str) -> DataFrame:
    return df.groupBy("account_id").agg(
        F.count(F.lit(1)).alias(f"n_{side}"), F.sum("amount").alias(f"s_{side}")
    )


def ledger_pair_average(a: DataFrame, b: DataFrame) -> DataFrame:
    """Count, total and floating mean over all same-account pairs, without building them.

    Per account with counts na, nb and sums sa, sb the pairs number na*nb and
    sum to sa*nb + sb*na, so both ledgers are reduced per account first.
    """
    joined = _per_account(a, "a").join(_per_account(b, "b"), "account_id")
    n_pairs = F.coalesce(F.sum(F.col("n_a") * F.col("n_b")), F.lit(0)).cast("bigint")
    total = F.coalesce(
        F.sum(F.col("s_a") * F.col("n_b") + F.col("s_b") * F.col("n_a")), F.lit(0)
    ).cast("bigint")
    return joined.agg(n_pairs.alias("n_pairs"), total.alias("total_amount")).select(
        "n_pairs",
        "total_amount",
        F.when(F.col("n_pairs") > 0, F.col("total_amount") / F.col("n_pairs")).alias("avg_amount"),
    )


def _yearly(df: DataFrame) -> DataFrame:
    return df.groupBy("year").agg(
        truncating_divide(F.sum("amount"), F.count(F.lit(1))).alias("avg_amount")
    )


def ledger_yearly_average(a: DataFrame, b: DataFrame) -> DataFrame:
    """Truncated mean unsigned amount per ledger and year text."""
    return (
        _yearly(a).select(F.lit("a").alias("ledger"), "year", "avg_amount")
        .unionByName(_yearly(b).select(F.lit("b").alias("ledger"), "year", "avg_amount"))
    )


def blended_yearly_average(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per year in both ledgers, (mean_a + mean_b) div 2 of the truncated yearly means."""
    ya = _yearly(a).withColumnRenamed("avg_amount", "avg_a")
    yb = _yearly(b).withColumnRenamed("avg_amount", "avg_b")
    return ya.join(yb, "year").select(
        "year", truncating_divide(F.col("avg_a") + F.col("avg_b"), F.lit(2)).alias("avg_amount")
    )


def account_balances(a: DataFrame, b: DataFrame) -> DataFrame:
    """Credits minus debits per account across both ledgers."""
    return (
        signed_ledger(a, b)
        .groupBy("account_id")
        .agg(F.sum("amount").cast("bigint").alias("balance"))
    )


def top_account(a: DataFrame, b: DataFrame) -> DataFrame:
    """The account with the highest balance; ties to the smallest id."""
    return top_rows(account_balances(a, b), [F.desc("balance"), F.asc("account_id")], 1)


def max_by_label_account(a: DataFrame, b: DataFrame) -> DataFrame:
    """The account whose id is greatest as text (``99`` beats ``101``), with its balance."""
    return top_rows(account_balances(a, b), [F.desc("account_id")], 1)


def account_yearly_net(a: DataFrame, b: DataFrame) -> DataFrame:
    """Signed net amount and row count per account and year text."""
    return (
        signed_ledger(a, b, with_year=True)
        .groupBy("account_id", "year")
        .agg(
            F.count(F.lit(1)).alias("n_txns"),
            F.sum("amount").cast("bigint").alias("net_amount"),
        )
    )


def dated_ledger(a_lines: DataFrame, b_lines: DataFrame) -> DataFrame:
    """Valid rows of both ledgers with signed amount and ``txn_date``, null where the text names no real day."""

    def dated(ingested: I.Ingested, date_field: int) -> DataFrame:
        date = T.calendar_date(T.field(T.split_fields(F.col("line")), date_field))
        return ingested.outcomes.where(F.col("outcome") == I.VALID).withColumn("txn_date", date)

    a, b = dated(I.ingest_ledger_a(a_lines), 2), dated(I.ingest_ledger_b(b_lines), 3)
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("ledger"), "line_no", "account_id", "txn_date",
                  signed_amount(F.col("txn_type"), F.col("amount")).alias("amount"))
        for name, df in (("a", a), ("b", b))])


def ledger_monthly_balance(dated: DataFrame) -> DataFrame:
    """Rows, net amount and running balance per account and calendar month, for statements.

    ``dated`` comes from :func:`dated_ledger`; undated rows are left out. Rows are reduced
    per month first, so the running sum holds an account's months, not its transactions.
    """
    monthly = dated.where("txn_date IS NOT NULL").groupBy(
        "account_id", F.trunc("txn_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_txns"), F.sum("amount").cast("bigint").alias("net_amount"))
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("balance", F.sum("net_amount").over(so_far))


def overdraft_periods(dated: DataFrame) -> DataFrame:
    """Every unbroken run of days on which an account's balance over both ledgers is below 0.

    ``dated`` comes from :func:`dated_ledger`. ``end_day`` is null while the account stays
    overdrawn. Amounts are added up per day first, so the order within a day plays no part
    and the running sum holds an account's days, not its transactions.
    """
    days = dated.where("txn_date IS NOT NULL").groupBy("account_id", F.col("txn_date").alias("day")).agg(
        F.sum("amount").alias("net"))
    account = Window.partitionBy("account_id").orderBy("day")
    so_far = account.rowsBetween(Window.unboundedPreceding, 0)
    held = days.select("account_id", "day", F.lead("day").over(account).alias("next_day"), F.sum("net").over(so_far).alias("balance"))
    below = F.col("balance") < 0
    run = F.count_if(~below).over(so_far)  # a day at 0 or above ends a run
    return held.withColumn("run", run).where(below).groupBy("account_id", "run").agg(
        F.min("day").alias("start_day"),
        F.when(F.count("next_day") == F.count("day"), F.date_sub(F.max("next_day"), 1)).alias("end_day"),
        F.min("balance").cast("bigint").alias("lowest_balance"),
    ).drop("run")


def accounts_in_one_ledger(a: DataFrame, b: DataFrame) -> DataFrame:
    """Accounts with valid rows in exactly one ledger, with that ledger's count and total."""
    stacked = a.select(F.lit("a").alias("ledger"), "account_id", "amount").unionByName(
        b.select(F.lit("b").alias("ledger"), "account_id", "amount")
    )
    return (
        stacked.groupBy("account_id")
        .agg(
            F.min("ledger").alias("ledger"),
            F.max("ledger").alias("_last"),
            F.count(F.lit(1)).alias("n_txns"),
            F.sum("amount").cast("bigint").alias("total_amount"),
        )
        .where(F.col("ledger") == F.col("_last"))
        .select("account_id", "ledger", "n_txns", "total_amount")
    )


def approx_distinct_accounts_per_year(a: DataFrame, b: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct active accounts per year (HyperLogLog++), exact row count."""
    return (
        signed_ledger(a, b, with_year=True)
        .groupBy("year")
        .agg(
            F.approx_count_distinct("account_id", rsd).alias("n_accounts_approx"),
            F.count(F.lit(1)).alias("n_txns"),
        )
    )


# Entry points over a dataset folder of line tables.


def signed_ledger_at(spark: SparkSession, folder: str) -> DataFrame:
    return signed_ledger(*inputs.ledgers(spark, folder))


def ledger_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_summary(*inputs.ledgers(spark, folder))


def ledger_pair_join_at(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_pair_join(*inputs.ledgers(spark, folder))


def ledger_pair_average_at(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_pair_average(*inputs.ledgers(spark, folder))


def ledger_yearly_average_at(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_yearly_average(*inputs.ledgers(spark, folder))


def blended_yearly_average_at(spark: SparkSession, folder: str) -> DataFrame:
    return blended_yearly_average(*inputs.ledgers(spark, folder))


def account_balances_at(spark: SparkSession, folder: str) -> DataFrame:
    return account_balances(*inputs.ledgers(spark, folder))


def top_account_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_account(*inputs.ledgers(spark, folder))


def max_by_label_account_at(spark: SparkSession, folder: str) -> DataFrame:
    return max_by_label_account(*inputs.ledgers(spark, folder))


def account_yearly_net_at(spark: SparkSession, folder: str) -> DataFrame:
    return account_yearly_net(*inputs.ledgers(spark, folder))


def ledger_monthly_balance_at(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly balances; rows without a real date go to a quarantine table in a fresh shared folder."""
    dated = dated_ledger(L.read_line_table(spark, folder, L.LEDGER_A), L.read_line_table(spark, folder, L.LEDGER_B))
    undated = dated.where("txn_date IS NULL").select("ledger", "line_no")
    undated.write.parquet(storage.fresh_folder(spark, "undated_ledger_rows"))
    return ledger_monthly_balance(dated)


def accounts_in_one_ledger_at(spark: SparkSession, folder: str) -> DataFrame:
    return accounts_in_one_ledger(*inputs.ledgers(spark, folder))


def approx_distinct_accounts_per_year_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_accounts_per_year(*inputs.ledgers(spark, folder))


def overdraft_periods_at(spark: SparkSession, folder: str) -> DataFrame:
    return overdraft_periods(dated_ledger(L.read_line_table(spark, folder, L.LEDGER_A),
                                          L.read_line_table(spark, folder, L.LEDGER_B)))
