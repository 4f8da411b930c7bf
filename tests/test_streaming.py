import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterflow.plans import observations as O
from meterflow.plans import prepare as P
from meterflow.streaming import common, meters, replay, sensors
from meterflow.streaming.common import latest_per_key, run_available
from tests.oracle import assert_same


def _split_copy(spark, src_dir, name, order_cols, parts):
    """Copy one table into ``parts`` files in arrival order, to land as several micro-batches."""
    land = tempfile.mkdtemp(prefix="landing-")
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    from pyspark.sql import Window
    w = Window.orderBy(*order_cols)
    df = df.withColumn("_part", F.ntile(parts).over(w))
    for p in range(1, parts + 1):
        df.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{land}/part{p:03d}")
    return land


def test_replay_stream_equals_batch(spark, sf001):
    out = replay.replay_scoring_stream(spark, sf001)
    assert_same(out, sf001, O.REPLAY_SCORED_SQL)


def test_replay_stream_across_micro_batches_and_restart(spark, sf001, tmp_path):
    land = _split_copy(spark, sf001, "observations", ["timestamp", "index"], 4)
    folder = str(tmp_path / "run")
    q = replay.start_replay_scoring(spark, f"{land}/part00[12]", folder, max_files_per_trigger=1)
    run_available([q])
    q = replay.start_replay_scoring(spark, f"{land}/part*", folder, max_files_per_trigger=1)
    run_available([q])
    h = spark.read.parquet(f"{folder}/history").filter("kind = 'scored'")
    assert_same(h.select("series_id", "date", "actual", "predicted", "error"), sf001, O.REPLAY_SCORED_SQL)
    run_available([replay.start_running_metrics(spark, folder)])
    m = replay.finish_metrics(latest_per_key(spark, f"{folder}/metrics", ["series_id"]))
    assert_same(m.drop("cumulative_error"), sf001, O.HISTORY_METRICS_SQL, rel=1e-6)


def test_running_metrics_stream(spark, sf001):
    out = replay.running_metrics_stream(spark, sf001)
    sql = f"""SELECT h.*, c.cumulative_error FROM ({O.HISTORY_METRICS_SQL}) h JOIN
              (SELECT series_id, sum(error) AS cumulative_error FROM ({O.REPLAY_SCORED_SQL}) s GROUP BY 1) c
              USING (series_id)"""
    assert_same(out.select("series_id", "count", "mae", "rmse", "mape", "r2", "cumulative_error"), sf001, sql)


def sensor_lines(spark, numbers):
    """Made-up lines of two devices, each line twice; above number 70 a device sends only lines that can't be read."""
    packet = '{"temp":21.0,"humidity":50,"light":1,"water":0,"weather":1,"holiday":0}'
    start = dt.datetime(2024, 5, 1)
    rows = [(d, n, start + dt.timedelta(minutes=n // 2), packet if n <= 70 else "cut off {")
            for d, first in (("busy", 0), ("new", 60)) for n in numbers if n >= first]
    return spark.createDataFrame(rows * 2, "device_id string, seq bigint, ts timestamp, line string")


def test_recent_readings_count_copies_once_and_pass_over_invalid_lines(spark, tmp_path):
    keep = sensors.recent_batch_writer(f"{tmp_path}/recent")
    for batch_id, numbers in enumerate([range(40, 140), range(0, 65)]):  # older lines arrive late, some of them again
        keep(sensor_lines(spark, numbers), batch_id)
    got = {(r.device_id, r["rank"]): r.seq for r in sensors.recent_readings(spark, str(tmp_path)).collect()}
    assert got == {("busy", k): 71 - k for k in range(1, 51)} | {("new", k): 71 - k for k in range(1, 12)}


def test_recent_readings_are_parsed_once_and_cut_before_they_are_shuffled(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(sensors, "batch_writer", lambda *_: lambda rows, batch_id: written.append(rows))
    sensors.recent_batch_writer(f"{tmp_path}/recent")(sensor_lines(spark, range(3)), 0)
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan[plan.index("Exchange hashpartitioning"):]  # plans are printed from the last step


def test_daily_energy_stream_equals_batch(spark, sf001, tmp_path):
    land = _split_copy(spark, sf001, "meter_readings", ["block_id"], 3)
    folder = str(tmp_path / "daily")
    run_available(meters.start_daily_energy(spark, land + "/part*", folder, max_files_per_trigger=1))
    assert_same(meters.daily_table(spark, folder), sf001, P.DAILY_ENERGY_PER_HOUSEHOLD_SQL)
    assert_same(meters.daily_energy_stream(spark, sf001), sf001, P.DAILY_ENERGY_PER_HOUSEHOLD_SQL)


def test_streamed_household_counts_are_exact_for_any_id(spark, tmp_path):
    ids = ["MAC0000000", "MAC0000001", "MAC0032768", "MAC0032769", "MAC0065537", "MAC9999999", "MAC1", "mac0000001", "x", "MAC00000011"]
    for part, some in enumerate((ids[:6] * 3, ids)):
        rows = [(i, "2013-05-01", "1.5", part) for i in some]
        spark.createDataFrame(rows, "LCLid string, day string, energy_sum string, block_id bigint").write.parquet(
            str(tmp_path / f"part{part}"))
    run_available(meters.start_daily_energy(spark, f"{tmp_path}/part*", str(tmp_path / "run"), max_files_per_trigger=1))
    row = meters.daily_table(spark, str(tmp_path / "run")).first()
    assert (row.energy_sum, row.households) == (42.0, len(ids))


def test_daily_energy_stream_restart(spark, sf001, tmp_path):
    land = _split_copy(spark, sf001, "meter_readings", ["block_id"], 4)
    folder = str(tmp_path / "daily")
    run_available(meters.start_daily_energy(spark, f"{land}/part00[13]", folder, max_files_per_trigger=1))
    run_available(meters.start_daily_energy(spark, f"{land}/part*", folder, max_files_per_trigger=1))
    assert_same(meters.daily_table(spark, folder), sf001, P.DAILY_ENERGY_PER_HOUSEHOLD_SQL)
    rejects = spark.read.parquet(f"{folder}/quarantine")
    assert rejects.filter(F.col("reject_reason") == "header line").count() > 0


def test_sensor_batch_that_stopped_halfway_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    """Lines five days late and copies of old lines come in later batches; the second batch stops before its commit."""
    line = '{"temp":20.5,"humidity":50,"light":1,"water":1,"weather":1,"holiday":0}'
    at = lambda day, *seqs: [("sn-1", s, dt.datetime(2014, 1, day, 12), line if s % 5 else "OK") for s in seqs]
    batches = [at(10, 1, 2, 5), at(10, 1, 2, 5) + at(5, 3, 3) + at(11, 4), at(5, 3) + at(11, 4, 6) + at(10, 10)]
    rows = [spark.createDataFrame(b, "device_id string, seq bigint, ts timestamp, line string") for b in batches]
    folder = str(tmp_path / "run")
    commit = common.Commits.commit

    def stop(*_):
        raise OSError("made up for the test: stopped before the commit")

    def run(number):
        sensors.sensor_batch_writer(folder, sensors.sn.score_readings)(rows[number], number)
        return sorted(r.seq for r in sensors.sensor_log(spark, folder).collect())

    assert run(0) == [1, 2]
    monkeypatch.setattr(common.Commits, "commit", stop)
    with pytest.raises(OSError):
        run(1)
    assert sensors.sensor_log(spark, folder).count() == 2
    monkeypatch.setattr(common.Commits, "commit", commit)
    assert run(1) == run(1) == [1, 2, 3, 4]
    assert run(2) == [1, 2, 3, 4, 6]
    assert sorted(r.seq for r in sensors.quarantined(spark, folder).collect()) == [5, 10]
    assert sensors.reply_commands(spark, folder).count() == 5


def test_a_device_gets_few_command_files_however_many_tasks_write(spark, tmp_path):
    """Ten devices, one of them busy, in eight tasks."""
    line = '{"temp":20.5,"humidity":50,"light":1,"water":1,"weather":1,"holiday":0}'
    rows = spark.range(0, 2000, 1, 8).select(
        F.concat(F.lit("sn-"), F.greatest(F.lit(0), F.col("id") % 20 - 10)).alias("device_id"), F.col("id").alias("seq"),
        F.timestamp_seconds(1388534400 + F.col("id") % 10 * 86400).alias("ts"), F.lit(line).alias("line"))
    folder = tmp_path / "run"
    sensors.sensor_batch_writer(str(folder), sensors.sn.score_readings)(rows, 0)
    assert sensors.reply_commands(spark, str(folder)).count() == 2000
    assert len(list(folder.glob("commands/*/device_id=*/part-*"))) < 10 + 8
