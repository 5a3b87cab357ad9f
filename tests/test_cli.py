"""The command-line entry lists jobs and writes a job's result."""

from __future__ import annotations

from retail_marts.__main__ import available_jobs, main


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "customer_metrics" in out and "warehouse_refresh" in out
    assert "customer_metrics" in available_jobs()


def test_run_writes_parquet(spark, small_dir, tmp_path):
    target = str(tmp_path / "out")
    assert main(["store_metrics", small_dir, "--out", target]) == 0
    written = spark.read.parquet(target)
    assert written.count() == spark.read.parquet(f"{small_dir}/raw_stores.parquet").where("is_current").count()
