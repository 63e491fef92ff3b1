"""The command line lists every named query and runs one."""

from __future__ import annotations

from pitflow import jobs
from pitflow.__main__ import main, named_queries


def test_every_query_is_listed(capsys):
    main(["--list"])
    listed = set(capsys.readouterr().out.split())
    assert listed == set(named_queries())
    assert {"gold_truck_performance", "silver_full_refresh", "cdc_land_hourly"} <= listed
    assert "silver_frame" not in listed and all(callable(getattr(jobs, n)) for n in listed)


def test_runs_one_query(spark, data_root, capsys):
    main(["shift_daily_summary", f"{data_root}/sf0.001"])
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) > 0
