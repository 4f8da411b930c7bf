import pytest

from meterflow.plans import merge as MG
from meterflow.plans import persistence as PS
from meterflow.plans import prepare as P
from meterflow.session import job_folder
from meterflow.sources import tables
from tests.oracle import assert_same


def test_merge_in_any_grouping_equals_full_table(spark, sf001):
    assert_same(MG.daily_energy_merge(spark, sf001), sf001, P.DAILY_ENERGY_PER_HOUSEHOLD_SQL)
    raw = tables.meter_readings(spark, sf001)
    blocks = sorted(r["block_id"] for r in raw.select("block_id").distinct().collect())
    store = job_folder(spark, "merge_test")
    for group in (blocks[::-1][:1], blocks[1::2], blocks, blocks[:3]):
        out = MG.merge_blocks(spark, raw, store, group)
    assert_same(out, sf001, P.DAILY_ENERGY_PER_HOUSEHOLD_SQL)


def test_reloaded_models_score_identically(spark, sf0001):
    rows = PS.model_save_reload(spark, sf0001).collect()
    assert {r["artifact"] for r in rows} == {"scaler_ranges", "kmeans_centres", "linear_regression",
                                             "sarimax_parameters"}
    assert all(r["identical"] for r in rows), rows


def test_merge_reads_only_new_blocks_and_ignores_a_run_that_stopped(spark, sf0001, monkeypatch):
    raw = spark.read.parquet(f"{sf0001}/meter_readings.parquet")
    blocks = sorted(r.block_id for r in raw.select("block_id").distinct().collect())
    store, half = job_folder(spark, "merge_stop_test"), len(blocks) // 2
    MG.merge_blocks(spark, raw.filter(raw.block_id.isin(blocks[:half])), store, blocks[:half])
    write = MG.sinks.write_snapshot

    def stop_at_register(df, table, **options):
        if table.endswith("merged_blocks"):
            raise InterruptedError
        return write(df, table, **options)

    rest = raw.filter(raw.block_id.isin(blocks[half:]))  # the first blocks' raw rows are gone by now
    monkeypatch.setattr(MG.sinks, "write_snapshot", stop_at_register)
    with pytest.raises(InterruptedError):
        MG.merge_blocks(spark, rest, store, blocks[half:])
    monkeypatch.undo()
    MG.merge_blocks(spark, rest, store, blocks[half:])
    assert_same(MG.merge_blocks(spark, rest, store, blocks), sf0001, P.DAILY_ENERGY_PER_HOUSEHOLD_SQL)
