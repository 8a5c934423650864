"""Alert feed: each alert of the prediction log as it arrives, with transaction details.

Each micro-batch looks up its own few alerts in the transaction table and
writes them to a folder of its own; a batch that is repeated after a restart
replaces that folder, so every alert is emitted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.lookups import with_details
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_table, read_table_stream

FEED_COLUMNS = ["transaction_id", "predicted_at", "model_version", "fraud_probability", "risk_tier",
                "expected_exposure", "user_id", "card", "amount", "merchant_city", "merchant_state"]


def alert_feed(predictions: DataFrame, txns: DataFrame) -> DataFrame:
    alerts = predictions.where(F.col("is_alert")).select(
        "transaction_id", "predicted_at", "model_version", "fraud_probability", "risk_tier", "expected_exposure"
    )
    return with_details(alerts, txns, ["user_id", "card", "amount", "merchant_city", "merchant_state"]).select(*FEED_COLUMNS)


def run_alert_stream(spark: SparkSession, folder: str, out_path: str, checkpoint: str) -> None:
    txns = read_table(spark, folder, "card_txns")

    def emit(batch: DataFrame, batch_id: int) -> None:
        alert_feed(batch, txns).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    query = (read_table_stream(spark, folder, "predictions").writeStream.foreachBatch(emit)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts emitted by the stream once it has consumed the prediction log."""
    work = new_work_dir(spark, "alert_feed")
    run_alert_stream(spark, folder, f"{work}/alerts", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/alerts").select(*FEED_COLUMNS)


STREAM_ALERT_FEED_SQL = """
SELECT p.transaction_id, p.predicted_at, p.model_version, p.fraud_probability, p.risk_tier, p.expected_exposure,
  t.user_id, t.card, t.amount, t.merchant_city, t.merchant_state
FROM predictions p LEFT JOIN card_txns t USING (transaction_id)
WHERE p.is_alert
"""
