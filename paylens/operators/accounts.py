"""What accounts do over time: bursts, balances, usual amounts, exposure to fraud, activity by period.

All take clean, masked transactions. A bulk payer may send a tenth of them, so
no step gathers the rows of one account in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import short_digest
from paylens.operators.investigation import delivered_once
from paylens.operators.sequence import neighbour, running_max
from paylens.schema import TRANSACTION_COLUMNS
from paylens.workspace import written


def activity_bursts(silver: DataFrame, gap: str = "15 minutes", high_value: float = 10_000) -> DataFrame:
    """Runs of two or more transactions of one sender, each at most ``gap`` after the one before."""
    rows = delivered_once(silver.where("event_time IS NOT NULL")).withColumn("hour", F.date_trunc("hour", "event_time"))
    along = (["nameOrig"], "hour", ["event_time"])
    rows = neighbour(rows, *along, F.col("event_time"), "previous")
    begins = F.col("previous").isNull() | (F.col("event_time") > F.col("previous") + F.expr(f"INTERVAL {gap}"))
    rows = running_max(rows.withColumn("begins", begins), *along, F.when(F.col("begins"), F.col("event_time")), "burst_start")
    return rows.groupBy("nameOrig", "burst_start").agg(
        F.max("event_time").alias("burst_end"),
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("nameDest").alias("recipients"),
        F.count_if(F.col("amount") >= high_value).alias("high_value_count"),
        F.count_if(F.col("isFraud") == 1).alias("fraud_count"),
    ).where("tx_count > 1")


def account_balance_history(silver: DataFrame) -> DataFrame:
    """Periods in which an account's recorded balance stayed the same.

    ``silver`` also has ``to_merchant``; merchants have no balances.
    ``unexplained`` adds up by how much a transaction's balance before differs
    from the balance that the account's previous transaction left.
    """
    once = silver.where("event_time IS NOT NULL").groupBy(*TRANSACTION_COLUMNS, "event_time").agg(
        F.bool_and("to_merchant").alias("to_merchant")
    )

    def entry(account: str, before: str, after: str, role: int) -> Column:
        return F.struct(
            F.col(account).alias("account"), "event_time", F.lit(role).alias("role"),
            F.col(before).alias("before"), F.col(after).alias("balance"),
        )

    sent = entry("nameOrig", "oldbalanceOrg", "newbalanceOrig", 0)
    received = F.when(~F.col("to_merchant"), entry("nameDest", "oldbalanceDest", "newbalanceDest", 1))
    rows = once.select(F.inline(F.array_compact(F.array(sent, received)))).dropna(subset=["before", "balance"])
    rows = rows.withColumn("hour", F.date_trunc("hour", "event_time"))
    along = (["account"], "hour", ["event_time", "role", "before", "balance"])
    rows = neighbour(rows, *along, F.struct(F.col("balance").alias("left")), "previous")
    rows = rows.withColumn("begins", F.col("previous").isNull() | (F.col("previous.left") != F.col("balance")))
    rows = running_max(rows, *along, F.when(F.col("begins"), F.struct(*along[2])), "first")
    # A balance can return within one instant, so a period is also told by how it began.
    periods = rows.groupBy("account", "first").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.coalesce(F.abs(F.col("before") - F.col("previous.left")), F.lit(0.0))).alias("unexplained"),
    ).select("account", "first.*", "entries", "unexplained").withColumn("hour", F.date_trunc("hour", "event_time"))
    periods = neighbour(periods, *along, F.col("event_time"), "valid_to", ahead=True)
    return periods.select("account", "balance", F.col("event_time").alias("valid_from"), "valid_to", "entries", "unexplained")


def unusual_amounts(
    silver: DataFrame, days: int = 7, least_history: int = 20, share: float = 0.95, sketch_size: int = 1024
) -> DataFrame:
    """Per sender and date, the amounts above what was usual on the ``days`` dates before.

    The usual limit is the ``share`` quantile of these dates' amounts. Each
    date has one quantile sketch, and sketches of consecutive dates are merged.
    Only senders with enough history for any date get sketches.
    """
    # Recipients only tell rows apart here.
    rows = delivered_once(silver.where("event_time IS NOT NULL").withColumn("nameDest", short_digest("nameDest"))).select(
        "nameOrig", F.to_date("event_time").alias("transaction_date"), "amount"
    )
    key = ["nameOrig", "transaction_date"]
    later = F.explode(F.expr(f"sequence(date_add(transaction_date, 1), date_add(transaction_date, {days}))"))
    per_day = written(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("transactions")), "daily-activity")
    history = per_day.select("nameOrig", later.alias("transaction_date"), "transactions").groupBy(*key).agg(
        F.sum("transactions").alias("history_count")
    )
    judged = written(per_day.join(history.where(F.col("history_count") >= least_history), key), "judged-dates")
    active = rows.join(judged.select("nameOrig").distinct(), "nameOrig", "left_semi")
    sketches = active.groupBy(*key).agg(F.kll_sketch_agg_double("amount", F.lit(sketch_size)).alias("sketch"))
    merged = sketches.select("nameOrig", later.alias("transaction_date"), "sketch").join(judged.select(*key), key).groupBy(*key).agg(
        F.kll_merge_agg_double("sketch", F.lit(sketch_size)).alias("sketch")
    )
    # Sketches choose at random, so limits are fixed before amounts are compared with them.
    limits = written(merged.select(*key, F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias("usual_high")), "usual-amounts")
    above = active.join(limits, key).where("amount > usual_high").groupBy(*key).agg(F.count(F.lit(1)).alias("unusual"))
    return judged.join(limits, key).join(above, key, "left").select(
        *key, "history_count", "usual_high", "transactions", F.coalesce("unusual", F.lit(0)).cast("long").alias("unusual")
    )


def fraud_exposure(silver: DataFrame, passed_on: float = 0.85, precision: float = 1e-7) -> DataFrame:
    """How much of the money that each account received by transfer stems from fraud.

    A fraudulent transfer is tainted in full, any other by ``passed_on`` times
    its sender's own exposure. Transfers are summed per pair of accounts first,
    and only pairs whose sender has received money itself take part in the
    rounds. Each round shrinks the error by ``passed_on`` at least. Accounts go
    through the rounds by ``key``, a short digest.
    """
    fraud = F.sum(F.when(F.col("isFraud") == 1, F.col("amount")).otherwise(0.0))
    transfers = delivered_once(silver.where("type = 'TRANSFER'").withColumn("nameOrig", short_digest("nameOrig")))
    pairs = transfers.groupBy("nameOrig", short_digest("nameDest").alias("key")).agg(
        F.min("nameDest").alias("account"), F.sum("amount").alias("sent"), fraud.alias("fraud")
    )
    pairs = written(pairs, "transfers")
    accounts = pairs.groupBy("key").agg(F.min("account").alias("account"), F.sum("sent").alias("received"), F.sum("fraud").alias("fraud_received"))
    accounts = written(accounts.withColumn("known", F.col("fraud_received") / F.col("received")), "recipients")
    senders = accounts.select(F.col("key").alias("nameOrig"))
    shares = pairs.join(senders, "nameOrig", "left_semi").join(accounts.select("key", "received"), "key").select(
        "key", "nameOrig", (passed_on * (F.col("sent") - F.col("fraud")) / F.col("received")).alias("share")
    )
    shares = written(shares.where("share > 0"), "transfer-shares")
    exposure = accounts.select("key", F.col("known").alias("fraud_exposure"))
    change = precision + 1
    while change > precision:
        taint = shares.join(exposure.where("fraud_exposure > 0").toDF("nameOrig", "of_sender"), "nameOrig").groupBy("key").agg(
            F.sum(F.col("share") * F.col("of_sender")).alias("taint")
        )
        moved = accounts.select("key", "known").join(taint, "key", "left").join(exposure, "key").select(
            "key", (F.col("known") + F.coalesce("taint", F.lit(0.0))).alias("now"), "fraud_exposure"
        )
        moved = written(moved, "exposure")
        change = moved.agg(F.max(F.abs(F.col("now") - F.col("fraud_exposure")))).first()[0] or 0.0
        exposure = moved.select("key", F.col("now").alias("fraud_exposure"))
    return accounts.join(exposure, "key").select("account", "received", "fraud_received", "fraud_exposure")


def period_report(silver: DataFrame) -> DataFrame:
    """Volumes, fraud and active and new accounts per day, week and month, by type and over all ('ALL').

    Accounts can't be added up over days or types, so each is counted once for
    every period and type in which it sent or received. It is new in a period
    if it appears on no earlier date.
    """
    date, kind = F.to_date("event_time").alias("date"), F.col("type").alias("transaction_type")
    rows = silver.where("event_time IS NOT NULL").select(date, kind, "nameOrig", "nameDest", "amount", "isFraud")
    fraud = F.col("isFraud") == 1
    periods = F.explode(F.array(*[
        F.struct(F.lit(name).alias("period_kind"), F.to_date(F.date_trunc(name, "date")).alias("period_start"))
        for name in ("day", "week", "month")
    ])).alias("period")
    types = F.explode(F.array("transaction_type", F.lit("ALL"))).alias("transaction_type")

    def placed(df: DataFrame, *others: Column | str) -> DataFrame:
        return df.select("*", periods).select("period.*", types, *others)

    key = ["period_kind", "period_start", "transaction_type"]
    per_day = rows.groupBy("date", "transaction_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("volume"),
        F.count_if(fraud).alias("frauds"), F.sum(F.when(fraud, F.col("amount")).otherwise(0.0)).alias("fraud_volume"),
    )
    volumes = placed(per_day, "n", "volume", "frauds", "fraud_volume").groupBy(*key).agg(
        F.sum("n").alias("total_transactions"), F.sum("volume").alias("total_volume"),
        F.sum("frauds").alias("fraud_transactions"), F.sum("fraud_volume").alias("fraud_volume"),
    )
    active = rows.select("date", "transaction_type", F.explode(F.array("nameOrig", "nameDest")).alias("account")).distinct()
    active = written(active, "active-accounts")
    since = active.groupBy("account").agg(F.min("date").alias("since"))
    counted = placed(active.join(since, "account"), "account", "since").distinct().groupBy(*key).agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.count_if(F.col("since") >= F.col("period_start")).alias("new_accounts"),
    )
    return volumes.join(counted, key)
