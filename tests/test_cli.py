"""The command-line entry runs a job and writes its rows."""

from __future__ import annotations

from roadpulse.__main__ import available_jobs, main


def test_cli_writes_a_job_result(spark, data_root, scratch):
    assert "window_features_batch" in available_jobs()
    main(["frc_summary", f"{data_root}/sf0.001", "--output", f"{scratch}/frc"])
    out = spark.read.parquet(f"{scratch}/frc")
    assert out.columns[:2] == ["frc", "readings"] and out.count() > 0
