"""Launcher settings, and a detector started from the command-line path over landed files."""

import os

import pytest

from botsieve.cli import parse_args, start
from botsieve.config import StreamSettings


def test_settings_file(scratch):
    path = os.path.join(scratch, "detector.ini")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("topic=adlog.actions\nservers=broker:9093\ncheckpointDir=/ck\nttl=60\ntableName=/alerts\n")
    job, settings, _ = parse_args(["stream-combined", path])
    assert job == "stream-combined"
    assert settings == StreamSettings("adlog.actions", "broker:9093", "/ck", 60, "/alerts", "latest")
    _, settings, _ = parse_args(["stream-combined", path, "--ttl", "600"])
    assert settings.ttl_seconds == 600


def test_required_targets():
    with pytest.raises(SystemExit):
        parse_args(["stream-combined", "--topic", "t", "--servers", "s", "--alerts", "/a"])
    with pytest.raises(SystemExit):
        parse_args(["stream-combined", "--topic", "t", "--servers", "s", "--checkpoint", "/c"])


def test_report_writes_result(spark, data_dir, scratch):
    from botsieve.cli import run_report

    out = os.path.join(scratch, "weekly")
    run_report(["weekly_combined_alerts", "--tables", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 13
