"""The command-line runner finds every job and writes results."""

from __future__ import annotations

from vidlake import cli
from vidlake.session import run_folder


def test_run_writes_parquet(spark, sf0001):
    out = f"{run_folder(spark, 'test_cli')}/result"
    cli.main(["avg_views", sf0001, "--out", out])
    assert spark.read.parquet(out).columns == ["channelname", "avg_views_per_video"]
    assert spark.read.parquet(out).count() > 0
