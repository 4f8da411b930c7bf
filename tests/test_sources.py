import pytest
from pyspark.sql import functions as F

from meterflow.operators import presets
from meterflow.operators import readings as rd
from meterflow.sources import tables


def test_csv_blocks_read_by_header_and_clean(spark, tmp_path):
    # Made-up export blocks: columns in different orders, a header repeated inside a block,
    # a quoted thousands separator, unparsable energy and a bad date.
    (tmp_path / "block_0.csv").write_text(
        "LCLid,day,energy_sum,block_id\nMAC0000001,2012-01-01, 7.5 ,0\nLCLid,day,energy_sum,block_id\n"
        "MAC0000001,2012-01-02,n/a,0\nMAC0000001,2012-01-03,\"1,234\",0\n")
    (tmp_path / "block_1.csv").write_text(
        "day,energy_mean,LCLid,energy_sum,block_id\n2012-01-01,0.1,MAC0000002,1.25,1\n2012-02-30,0.1,MAC0000002,3,1\n")
    raw = tables.read_csv_blocks(spark, str(tmp_path / "block_*.csv"))
    clean = rd.clean_readings(raw)
    got = sorted((r["household_id"], str(r["day"]), r["energy_sum"]) for r in clean.collect())
    assert got == [("MAC0000001", "2012-01-01", 7.5), ("MAC0000001", "2012-01-02", None),
                   ("MAC0000001", "2012-01-03", None), ("MAC0000002", "2012-01-01", 1.25)]
    assert {r["block_id"] for r in clean.collect()} == {0, 1}


def test_daily_series_takes_day_then_date_else_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,avg_energy\n2012-01-02,2\n2012-01-01,1\n")
    df = tables.read_daily_series(spark, str(tmp_path / "a.csv"))
    assert [str(r["day"]) for r in df.collect()] == ["2012-01-01", "2012-01-02"]
    (tmp_path / "b.csv").write_text("when,avg_energy\n2012-01-01,1\n")
    with pytest.raises(ValueError):
        tables.read_daily_series(spark, str(tmp_path / "b.csv"))


def test_weather_and_holiday_csv(spark, tmp_path):
    head = ",".join(["time", *tables.WEATHER_MEASURES, "icon", "precipType", "summary"])
    row = ",".join(["2012-01-01 00:00:00", *["1.5"] * 17, "rain", "rain", "wet"])
    (tmp_path / "w.csv").write_text(head + "\n" + row + "\n")
    w = tables.read_weather_csv(spark, str(tmp_path / "w.csv")).first()
    assert w["temperatureMax"] == 1.5 and w["time"] is not None
    (tmp_path / "h.csv").write_text("Bank holidays,Type\n2012-12-25,Christmas Day\n")
    h = tables.read_holidays_csv(spark, str(tmp_path / "h.csv")).first()
    assert str(h["bank_holiday"]) == "2012-12-25" and h["holiday_type"] == "Christmas Day"


def test_select_features_presets(spark, sf0001):
    m = presets.select_features(tables.meter_readings(spark, sf0001), "meter")
    assert m.columns == ["household_id", "day", "energy_sum"]
    w = presets.select_features(tables.weather_days(spark, sf0001), "weather")
    assert len(w.columns) == 18


def test_combine_blocks_aligns_by_name(spark):
    a = spark.createDataFrame([("x", 1)], "LCLid string, block_id long")
    b = spark.createDataFrame([(2, "y", "2012-01-01")], "block_id long, LCLid string, day string")
    out = rd.combine_blocks(a, b, a)
    assert out.count() == 3 and out.filter(F.col("day").isNull()).count() == 2


def test_csv_blocks_with_an_unnamed_index_and_many_columns(spark, tmp_path):
    extra = ",".join(f"x{i}" for i in range(40))
    (tmp_path / "a.csv").write_text(f",LCLid,day,energy_sum\n0,MAC0000001,2012-01-01,7.5\n")
    (tmp_path / "b.csv").write_text(f"{extra},LCLid,day,energy_sum\n{extra},MAC0000002,2012-01-02,1\n")
    rows = tables.read_csv_blocks(spark, str(tmp_path / "*.csv")).collect()
    assert sorted((r.LCLid, r.day, r.energy_sum, r.block_id) for r in rows) == [
        ("MAC0000001", "2012-01-01", "7.5", None), ("MAC0000002", "2012-01-02", "1", None)]
    (tmp_path / "c.csv").write_text("MAC0000003,2012-01-01,7.5\n")
    with pytest.raises(Exception, match="no header line"):
        tables.read_csv_blocks(spark, str(tmp_path / "*.csv")).collect()
    with pytest.raises(ValueError):
        tables.read_csv_blocks(spark, str(tmp_path / "c.csv"))


def test_weather_csv_in_another_order_with_extra_columns(spark, tmp_path):
    (tmp_path / "w.csv").write_text("note,humidity,time,temperatureMax\nx,0.5,2012-01-01 00:00:00,9\n")
    w = tables.read_weather_csv(spark, str(tmp_path / "w.csv")).first()
    assert (w.humidity, w.temperatureMax, w.pressure, str(w.time)) == (0.5, 9.0, None, "2012-01-01 00:00:00")
