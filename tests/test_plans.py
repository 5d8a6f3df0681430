"""Plan shape: no Python in the hot path, pushed-down scans, one window
operator for the cycle, and a map-side group limit for the latest row."""

from __future__ import annotations

from forecourt import jobs
from forecourt.plans import marts
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_have_no_python_and_push_filters(spark):
    for job in (jobs.latest_price_by_station, jobs.daily_price_by_suburb,
                jobs.price_cycle_by_suburb):
        plan = _plan(job(spark, tables_dir()))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "PushedFilters: [IsNotNull(stationcode)" in plan


def test_latest_uses_a_partial_group_limit(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.latest_price_by_station(spark, tables_dir()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cycle_windows_share_one_window_operator(spark):
    daily = jobs.daily_price_by_suburb(spark, tables_dir())
    daily_plan = _plan(daily)
    cycle_plan = _plan(marts.price_cycle(daily))
    # lag and both frames are evaluated by a single Window node on top of the mart.
    assert cycle_plan.count("Window [") - daily_plan.count("Window [") == 1


def test_scan_reads_only_needed_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(jobs.closing_price_by_station_day(spark, tables_dir()))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "ReadSchema: struct<stationcode:bigint,fueltype:string,price:string," \
           "lastupdated:string,polled_at:timestamp,pos:int>" in plan
    assert "state:string" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_views_answer_sql(spark):
    jobs.register_views(spark, tables_dir())
    n = spark.sql("SELECT count(*) FROM price_cycle_by_suburb WHERE fueltype = 'U91'").first()[0]
    assert n == jobs.price_cycle_by_suburb(spark, tables_dir()).where("fueltype = 'U91'").count()


def test_planning_a_key_resolution_runs_no_job(spark):
    spark.sparkContext.setJobGroup("planning", "")
    _plan(jobs.upsert_price_log(spark, tables_dir()))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")


def test_price_changes_need_no_join_cache_or_python(spark):
    plan = _plan(jobs.price_change_events(spark, tables_dir()))
    assert "Union" in plan
    for node in ("Join", "InMemoryTableScan", "EvalPython"):
        assert node not in plan.replace("InMemoryFileIndex", "")


def test_time_weighted_prices_need_no_stored_copy(spark):
    files = jobs.time_weighted_price_by_suburb(spark, tables_dir()).inputFiles()
    assert {f.rsplit("/", 1)[1] for f in files} == {"fuel_prices.parquet", "fuel_stations.parquet"}


def test_nearest_cheaper_station_resolves_prices_once(spark):
    files = jobs.nearest_cheaper_station(spark, tables_dir()).inputFiles()
    assert files and not any("fuel_prices.parquet" in f for f in files)


def test_station_premiums_sort_a_suburb_once(spark):
    closing = jobs.closing_price_by_station_day(spark, tables_dir())
    premium = jobs.station_premium_vs_suburb(spark, tables_dir())
    stations = jobs.stage_stations(spark, tables_dir())
    assert _plan(premium).count("Window [") - _plan(closing).count("Window [") - _plan(stations).count("Window [") == 1
