"""Streaming KPI state: predictions and alerts per half month and risk tier.

The prediction log is read as a stream; the running counts are a
complete-mode aggregation (its state is one row per half month and tier,
tiny and bounded by time, so no watermark is needed). Each micro-batch
replaces the KPI table with the current totals, and the checkpoint makes a
restart resume without counting any prediction twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.scoring import kpi_counts
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_table_stream


def run_kpi_stream(spark: SparkSession, folder: str, table_path: str, checkpoint: str) -> None:
    """Process every prediction available now into the KPI table, then stop."""
    counts = kpi_counts(read_table_stream(spark, folder, "predictions"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    query = (counts.writeStream.outputMode("complete")
             .foreachBatch(publish)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def stream_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Final KPI table after the stream has consumed the prediction log."""
    work = new_work_dir(spark, "stream_kpis")
    run_kpi_stream(spark, folder, f"{work}/kpis", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/kpis").select("period", "risk_tier", "predictions", "alerts")


STREAM_KPIS_SQL = """
SELECT CASE WHEN day(predicted_at) < 15 THEN date_trunc('month', predicted_at)::DATE
            ELSE date_trunc('month', predicted_at)::DATE + 14 END AS period,
  risk_tier, count(*) AS predictions, count_if(is_alert) AS alerts
FROM predictions GROUP BY 1, 2
"""
