import re

import pytest
from meterflow.plans import prepare as P


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_meter_scan_is_pruned_and_filtered(spark, sf0001, capsys):
    plan = _plan(P.daily_energy_per_household(spark, sf0001), capsys)
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "energy_mean" not in scan and "block_id" not in scan
    # The validity check runs as a filter straight after the scan, before any shuffle
    # (formatted plans number operators from the scan up).
    filters = [int(n) for n in re.findall(r"^\((\d+)\) Filter", plan, re.M)]
    exchanges = [int(n) for n in re.findall(r"^\((\d+)\) Exchange", plan, re.M)]
    assert "RLIKE(day" in plan and min(filters) < min(exchanges)


def test_meter_aggregates_combine_before_the_shuffle(spark, sf0001, capsys):
    plan = _plan(P.daily_energy_per_household(spark, sf0001), capsys)
    assert plan.count("HashAggregate") >= 4
    assert "partial_sum" in plan


def test_weather_join_is_broadcast(spark, sf0001, capsys):
    plan = _plan(P.household_daily_features(spark, sf0001), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_package_ships_to_workers_from_any_folder(tmp_path):
    import os
    import subprocess
    import sys
    import textwrap
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from meterflow.session import local_session
        from meterflow.plans import observations
        spark = local_session(cores=2, shuffle_partitions=2)
        print(observations.history_metrics(spark, {os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")!r}).count())
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
                         timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert int(out.stdout.strip().splitlines()[-1]) > 0
