"""Lookups and joins between predictions, transactions and stored request inputs.

Keyed lookups take a table of ids rather than one id at a time. Range
lookups of history (a request's earlier transactions) are equi-joins on the
entity plus a day bucket: each request is expanded to the days its range
touches, so a very active user's history is spread over many join keys
instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.exprs import micros

DAY_US = 86_400_000_000
BROADCAST_ROWS = 100_000
"""Alerts or entities up to which their ids and details, some 100 bytes each, are broadcast."""
DETAIL_COLUMNS = ["user_id", "card", "amount", "merchant_city", "merchant_state", "use_chip"]


def stored_source(transaction_id: Column) -> Column:
    """'user' for ``USER_`` ids, 'demo' for ``DEMO_`` ids, else null (literal prefixes)."""
    return (F.when(transaction_id.startswith("USER_"), F.lit("user"))
            .when(transaction_id.startswith("DEMO_"), F.lit("demo")))


def alert_ids(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.col("is_alert")).select("transaction_id").distinct()


def lookup_transactions(ids: DataFrame, txns: DataFrame) -> DataFrame:
    """Transaction rows whose id is among ``ids`` (a semi join; repeats give one row)."""
    return txns.join(ids, "transaction_id", "left_semi")


def lookup_scored_inputs(ids: DataFrame, stored_inputs: DataFrame) -> DataFrame:
    """Stored inputs of the user and demo ids among ``ids``."""
    wanted = ids.where(stored_source(F.col("transaction_id")).isNotNull())
    return stored_inputs.join(wanted, "transaction_id", "left_semi").select(
        "transaction_id", "user_id", "card", "amount", "merchant_city", "merchant_state",
        "use_chip", "timestamp",
    )


def with_details(alerts: DataFrame, txns: DataFrame, columns: list[str]) -> DataFrame:
    """``alerts`` with ``columns`` of their transactions, null where there is none.

    Up to ``BROADCAST_ROWS`` alerts are sent to the transaction table, which then
    needs no shuffle; more alerts are joined by a shuffle of both sides.
    """
    details = txns.select("transaction_id", *columns)
    if alerts.select("transaction_id").limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        ids = F.broadcast(alerts.select("transaction_id").distinct())
        details = F.broadcast(details.join(ids, "transaction_id", "left_semi"))
    return alerts.join(details, "transaction_id", "left")


def with_alert_details(alerts: DataFrame, txns: DataFrame, stored_inputs: DataFrame, columns: list[str]) -> DataFrame:
    """``alerts`` with ``columns`` of their transactions; user and demo ids take those of their stored inputs, if any.

    Alerts grow with the prediction log, so all three tables are joined by id.
    """
    found = alerts.join(txns.select("transaction_id", *columns), "transaction_id", "left")
    inputs = stored_inputs.where(stored_source(F.col("transaction_id")).isNotNull()).select(
        "transaction_id", F.struct(*columns).alias("_stored"))
    return found.join(inputs, "transaction_id", "left").select(
        *alerts.columns, *[F.when(F.col("_stored").isNotNull(), F.col(f"_stored.{c}")).otherwise(F.col(c)).alias(c) for c in columns])


def recent_alerts(predictions: DataFrame, txns: DataFrame, stored_inputs: DataFrame,
                  n: int = 50) -> DataFrame:
    """The ``n`` latest alerts with transaction details; user/demo ids use stored inputs."""
    if not isinstance(n, int) or isinstance(n, bool) or not 1 <= n <= 500:
        raise ValueError("n must be an integer from 1 to 500")
    order = [F.desc_nulls_last("predicted_at"), F.asc("transaction_id"), F.desc("fraud_probability")]
    top = predictions.where(F.col("is_alert")).orderBy(*order).limit(n)
    # ``top`` holds at most 500 rows, so broadcasting it is bounded.
    top = top.select(
        "transaction_id", "predicted_at", "model_version", "fraud_probability", "risk_tier",
        "expected_exposure",
    )
    details = txns.select("transaction_id", *DETAIL_COLUMNS, F.col("timestamp").alias("txn_timestamp"))
    stored = stored_inputs.select(
        "transaction_id", *[F.col(c).alias(f"_s_{c}") for c in DETAIL_COLUMNS],
        F.col("timestamp").alias("_s_txn_timestamp"), F.lit(True).alias("_stored"),
    )
    # Pick the few matching rows first: a broadcast on the left of a left join would not spare the large tables a shuffle.
    ids = F.broadcast(top.select("transaction_id").distinct())
    joined = (top.join(F.broadcast(details.join(ids, "transaction_id")), "transaction_id", "left")
              .join(F.broadcast(stored.join(ids, "transaction_id")), "transaction_id", "left"))
    use_stored = F.coalesce(F.col("_stored"), F.lit(False)) & stored_source(F.col("transaction_id")).isNotNull()
    cols = [F.when(use_stored, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
            for c in DETAIL_COLUMNS + ["txn_timestamp"]]
    # The rank window runs over at most 500 rows after the top-n limit.
    ranked = joined.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "transaction_id", "predicted_at", "model_version", "fraud_probability", "risk_tier",
        "expected_exposure", *cols,
    )
    return ranked


def card_history(requests: DataFrame, txns: DataFrame, lookback_us: int = 365 * DAY_US,
                 same_card: bool = True, carry: tuple[str, ...] = (), bucket_us: int | None = None) -> DataFrame:
    """Pairs of a request and an earlier transaction of the same card (or user).

    A transaction qualifies when ``t - lookback <= timestamp < t``. The join
    key is (user_id, [card], time bucket): the request is expanded to every
    bucket its range touches, the transaction carries its own bucket. Buckets
    default to a twelfth of the look-back (at least a day), so a request
    expands to about 13 keys while a key holds a bounded stretch of one
    entity's history. ``carry`` names request columns kept on each pair.
    """
    bucket = bucket_us or max(DAY_US, lookback_us // 12)
    keys = ["user_id", "card"] if same_card else ["user_id"]
    req = requests.select(
        F.col("transaction_id").alias("request_id"), *keys, micros("timestamp").alias("_rt"), *carry
    ).where(F.col("_rt").isNotNull())
    for k in keys:
        req = req.where(F.col(k).isNotNull())
    # The requests' time range reaches the scan of the history, which can skip all other files.
    first, last, entities = req.agg(F.min("_rt") - F.lit(lookback_us), F.max("_rt"), F.approx_count_distinct(F.struct(*keys))).first()
    hist = txns.where((F.col("timestamp") >= F.timestamp_micros(F.lit(first).cast("long")))
                      & (F.col("timestamp") < F.timestamp_micros(F.lit(last).cast("long"))))
    if entities <= BROADCAST_ROWS:
        # One old request widens the range for all, but only the requests' own cards or users go on to the shuffle.
        hist = hist.join(F.broadcast(req.select(*keys).distinct()), keys, "left_semi")
    lo_day = F.floor((F.col("_rt") - F.lit(lookback_us)) / F.lit(bucket))
    hi_day = F.floor((F.col("_rt") - F.lit(1)) / F.lit(bucket))
    req = req.withColumn("_day", F.explode(F.sequence(lo_day.cast("long"), hi_day.cast("long"))))
    hist = hist.withColumn("_ht", micros("timestamp")).withColumn(
        "_day", F.floor(F.col("_ht") / F.lit(bucket)).cast("long")
    )
    joined = req.join(hist, [*keys, "_day"]).where(
        (F.col("_ht") >= F.col("_rt") - F.lit(lookback_us)) & (F.col("_ht") < F.col("_rt"))
    )
    return joined


def card_history_rows(requests: DataFrame, txns: DataFrame) -> DataFrame:
    """Each stored request with the same card's transactions of the previous 365 days."""
    return card_history(requests, txns).select(
        "request_id", "transaction_id", "timestamp", "amount", "merchant_name", "merchant_city",
        "merchant_state", "mcc", "use_chip",
    )


def user_recent_history(requests: DataFrame, txns: DataFrame, lookback_us: int = 1440 * 60_000_000) -> DataFrame:
    """Each stored request with the user's transactions (any card) of the previous 1440 minutes."""
    return card_history(requests, txns, lookback_us, same_card=False).select(
        "request_id", "transaction_id", "card", "timestamp"
    )


def insert_if_absent(existing: DataFrame, batch: DataFrame, key: str = "transaction_id",
                     order: str = "msg_offset") -> DataFrame:
    """``existing`` plus the batch rows whose key is absent; the earliest batch row wins."""
    first = batch.groupBy(key).agg(F.min_by(F.struct(*[c for c in batch.columns if c != key]),
                                            F.col(order)).alias("_r"))
    first = first.select(key, "_r.*")
    new = first.join(existing.select(key), key, "left_anti")
    return existing.unionByName(new.select(*existing.columns))


def distinct_states(txns: DataFrame) -> DataFrame:
    rows = txns.where(F.col("merchant_state").isNotNull() & (F.col("merchant_state") != "ONLINE"))
    return rows.select("merchant_state").distinct().orderBy("merchant_state")


def cities_by_state(txns: DataFrame) -> DataFrame:
    rows = txns.where(F.col("merchant_state").isNotNull() & (F.col("merchant_state") != "ONLINE"))
    city = F.when(F.col("merchant_city").isNotNull() & (F.col("merchant_city") != "ONLINE"),
                  F.col("merchant_city"))
    pairs = rows.select("merchant_state", city.alias("c")).distinct()
    return pairs.groupBy("merchant_state").agg(
        F.sort_array(F.collect_list("c")).alias("cities")
    ).orderBy("merchant_state")
