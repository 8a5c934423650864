"""Session helpers: UTC time zone, the shared checkpoint folder and per-run work folders."""

from __future__ import annotations

from ledgerlens.session import checkpoint_root, ensure_utc, new_work_dir


def test_utc_and_work_folders(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    ensure_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    root = checkpoint_root(spark)
    assert root and checkpoint_root(spark) == root
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
