"""What investigators start from: merchants where cards may have been stolen, and cases of related alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import micros
from ledgerlens.operators.lookups import with_alert_details
from ledgerlens.params import DAY_US, MINUTE_US

MERGE_LOCALLY = "spark.sql.sessionWindow.merge.sessions.in.local.partition"


def compromise_points(txns: DataFrame, window_us: int = 30 * DAY_US) -> DataFrame:
    """Per merchant: how many cards bought there, and how many of them saw fraud within ``window_us`` after a purchase.

    Time is cut into buckets as long as the window. A later fraud of the same card counts if it is the last one
    of the purchase's own bucket, or the first one of the next bucket and still within the
    window. So each purchase needs two times of its card, however many frauds the card has.
    """
    card = ["user_id", "card"]
    t = micros("timestamp")
    bucket = F.floor(t / F.lit(window_us)).alias("_bucket")
    frauds = txns.where("is_fraud").groupBy(*card, bucket).agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
    # Each bucket's frauds answer for its own purchases and for those of the bucket before.
    answers = frauds.select(*card, F.explode(F.array(
        F.struct(F.col("_bucket").alias("b"), F.col("_last").alias("here"), F.lit(None).cast("long").alias("next")),
        F.struct((F.col("_bucket") - 1).alias("b"), F.lit(None).cast("long").alias("here"), F.col("_first").alias("next")),
    )).alias("_a")).groupBy(*card, F.col("_a.b").alias("_bucket")).agg(F.max("_a.here").alias("_here"), F.max("_a.next").alias("_next"))
    purchases = txns.where("not is_fraud and not is_refund").select("merchant_name", *card, t.alias("_t"), bucket)
    hit = (F.col("_here") > F.col("_t")) | (F.col("_next") <= F.col("_t") + F.lit(window_us))
    # One row per merchant and card first, so that a merchant with very many cards is counted in many tasks.
    cards = purchases.join(answers, [*card, "_bucket"], "left").groupBy("merchant_name", *card).agg(
        F.max(F.coalesce(hit, F.lit(False))).alias("_hit"))
    merchants = cards.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("cards"), F.count_if("_hit").alias("hit_cards"))
    return merchants.withColumn("hit_share", F.col("hit_cards") / F.col("cards"))


def alert_cases(predictions: DataFrame, txns: DataFrame, stored_inputs: DataFrame, gap_us: int = 1440 * MINUTE_US) -> DataFrame:
    """Cases of a card's alerts: an alert at most ``gap_us`` after the card's previous one joins its case.

    An id that was predicted several times is one alert with its largest exposure. Alerts without a known user,
    card or time belong to no case. Sessions are merged in every task before the shuffle, so the task that
    finishes a very active card gets its cases, not its alerts.
    """
    predictions.sparkSession.conf.set(MERGE_LOCALLY, "true")
    alerts = predictions.where("is_alert").groupBy("transaction_id").agg(F.max("expected_exposure").alias("exposure"))
    known = with_alert_details(alerts, txns, stored_inputs, ["user_id", "card", "amount", "timestamp"]).where(
        "user_id is not null and card is not null and timestamp is not null")
    # A session ends when nothing follows within its length; one microsecond more lets a gap of exactly that length join.
    case = F.session_window("timestamp", f"{gap_us + 1} microseconds")

    def total(column: str):
        return F.sum(F.coalesce(F.col(column), F.lit(0.0)).cast("decimal(18,2)")).cast("double").alias(f"total_{column}")

    return known.groupBy("user_id", "card", case).agg(
        F.min("timestamp").alias("first_txn"), F.max("timestamp").alias("last_txn"), F.count(F.lit(1)).alias("alerts"),
        total("amount"), total("exposure")).drop("session_window")
