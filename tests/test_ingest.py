"""Landed responses: validation, poll modes, streaming ingest with restarts
and replays, checked against a brute-force Python resolution."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from forecourt.sources.tables import read_landed, read_prices, read_responses, read_stations
from forecourt.streaming import ingest, live
from tests.conftest import tables_dir

UTC = dt.timezone.utc
LANDED = pa.schema([("response_id", pa.int64()), ("feed", pa.string()),
                    ("polled_at", pa.timestamp("us", tz="UTC")), ("status", pa.int32()),
                    ("body", pa.string())])


def _landing_files(rows: list[dict], parts: int) -> tuple[str, list[str]]:
    """Write landed responses into ``parts`` files, in landing order."""
    folder = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    rows = sorted(rows, key=lambda r: (r["polled_at"], r["response_id"]))
    size = -(-len(rows) // parts)
    staged = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        path = os.path.join(folder, f"_pending-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(chunk, LANDED), path)
        staged.append(path)
    return folder, staged


def _land(staged: str, name: str) -> None:
    os.rename(staged, os.path.join(os.path.dirname(staged), name))


def t(day: int, hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2026, 8, day, hour, minute, tzinfo=UTC)


def _landed_rows(scale: str = "sf0.001") -> list[dict]:
    table = pq.read_table(os.path.join(tables_dir(scale), "landed_responses.parquet"))
    return table.to_pylist()


def _brute_force_prices(base_rows: list[dict], landed: list[dict]) -> dict:
    """Apply every write in write order with plain Python dictionaries."""
    table = {}
    for r in sorted(base_rows, key=lambda r: (r["polled_at"], r["pos"])):
        table[(r["stationcode"], r["fueltype"], r["lastupdated"])] = (r["state"], r["price"])
    for resp in sorted(landed, key=lambda r: (r["polled_at"], r["response_id"])):
        if resp["status"] != 200 or resp["feed"] != "prices":
            continue
        try:
            body = json.loads(resp["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("prices"), list):
            continue
        for e in body["prices"]:
            code = e.get("stationcode")
            if isinstance(code, bool) or not (isinstance(code, int) or
                                              (isinstance(code, str) and code.lstrip("-").isdigit())):
                code = None
            else:
                code = int(code)
            price = e.get("price")
            price = None if price is None else (price if isinstance(price, str) else json.dumps(price))
            table[(code, e.get("fueltype"), e.get("lastupdated"))] = (e.get("state"), price)
    return table


def _as_dict(df) -> dict:
    return {(r.stationcode, r.fueltype, r.lastupdated): (r.state, r.price) for r in df.collect()}


@pytest.fixture(scope="module")
def landed_rows():
    return _landed_rows()


def test_poll_replays_resolve_like_the_connector(spark):
    # Made-up poll bodies: A, B and C are distinct price keys.
    def body(*prices):
        return json.dumps({"stations": [], "prices": [
            {"stationcode": 1, "state": "NSW", "fueltype": f, "price": p, "lastupdated": u}
            for f, p, u in prices]})
    a, b, c = ("U91", "28/08/2026 00:00:00"), ("E10", "28/08/2026 06:00:00"), ("E85", "29/08/2025 00:00:00")
    rows = [dict(response_id=1, feed="prices", polled_at=t(28, 0, 10), status=200,
                 body=body((a[0], 180.0, a[1]))),
            dict(response_id=2, feed="prices", polled_at=t(28, 6, 10), status=200,
                 body=body((b[0], 185.0, b[1]))),
            dict(response_id=3, feed="prices", polled_at=t(28, 23, 59), status=200,
                 body=body((b[0], 186.0, b[1]), (b[0], 187.0, b[1]))),
            dict(response_id=4, feed="prices", polled_at=t(29, 0, 5), status=200,
                 body=body((b[0], 187.0, b[1]), (c[0], 475.0, c[1]))),
            dict(response_id=5, feed="prices", polled_at=t(29, 6, 5), status=200, body=body())]
    folder, staged = _landing_files(rows, parts=5)
    for i, path in enumerate(staged):
        _land(path, f"landed-{i:03d}.parquet")
    work = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    ingest.run_ingest(spark, folder, f"{work}/logs", f"{work}/ckpt", max_files_per_trigger=1)
    empty = read_prices(spark, tables_dir()).limit(0)
    got = {(r.fueltype, r.price) for r in ingest.price_table(spark, empty, f"{work}/logs").collect()}
    assert got == {("U91", "180.0"), ("E10", "187.0"), ("E85", "475.0")}


def test_ingest_matches_brute_force_across_restart_and_replay(spark, landed_rows):
    folder, staged = _landing_files(landed_rows, parts=4)
    work = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    logs, ckpt = f"{work}/logs", f"{work}/ckpt"
    base = read_prices(spark, tables_dir())
    # First run sees two landed files; the stream then stops.
    _land(staged[0], "landed-000.parquet")
    _land(staged[1], "landed-001.parquet")
    ingest.run_ingest(spark, folder, logs, ckpt, max_files_per_trigger=1)
    # Restart from the checkpoint after the rest has landed.
    _land(staged[2], "landed-002.parquet")
    _land(staged[3], "landed-003.parquet")
    ingest.run_ingest(spark, folder, logs, ckpt, max_files_per_trigger=1)
    base_rows = [r.asDict() for r in base.collect()]
    expected = _brute_force_prices(base_rows, landed_rows)
    got = _as_dict(ingest.price_table(spark, base, logs))
    assert got == expected
    # The same responses landed again under a new file name change nothing.
    copy = os.path.join(folder, "landed-004.parquet")
    pq.write_table(pq.read_table(os.path.join(folder, "landed-000.parquet")), copy)
    ingest.run_ingest(spark, folder, logs, ckpt)
    assert _as_dict(ingest.price_table(spark, base, logs)) == expected
    quarantined = ingest.read_quarantine(spark, logs)
    assert quarantined.count() == quarantined.select("response_id").distinct().count()


def test_station_ingest_latest_write_wins(spark, landed_rows):
    folder, staged = _landing_files(landed_rows, parts=2)
    for i, path in enumerate(staged):
        _land(path, f"landed-{i:03d}.parquet")
    work = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    ingest.run_ingest(spark, folder, f"{work}/logs", f"{work}/ckpt")
    base = read_stations(spark, tables_dir())
    table = {r.code: r for r in ingest.station_table(spark, base, f"{work}/logs").collect()}
    expected = {}
    for r in sorted(base.collect(), key=lambda r: (r.polled_at, r.pos)):
        if r.code is not None:
            expected[r.code] = (r.name, r.address)
    for resp in sorted(landed_rows, key=lambda r: (r["polled_at"], r["response_id"])):
        if resp["status"] != 200 or resp["feed"] != "stations":
            continue
        try:
            items = json.loads(resp["body"])["stations"]["items"]
        except (ValueError, KeyError, TypeError):
            continue
        for item in items:
            if item.get("code") is not None:
                expected[str(item["code"])] = (item.get("name"), item.get("address"))
    assert {k: (v.name, v.address) for k, v in table.items()} == expected


def test_stream_latest_price_matches_batch_resolution(spark, landed_rows):
    folder, staged = _landing_files(landed_rows, parts=3)
    work = tempfile.mkdtemp(prefix="run-latest-", dir="/tmp")
    _land(staged[0], "landed-000.parquet")
    live.run_latest_price_stream(spark, folder, f"{work}/out", f"{work}/ckpt")
    _land(staged[1], "landed-001.parquet")
    _land(staged[2], "landed-002.parquet")
    live.run_latest_price_stream(spark, folder, f"{work}/out", f"{work}/ckpt",
                                 max_files_per_trigger=1)
    got = {(r.stationcode, r.fueltype): (r.price_cents_per_litre, r.last_updated_at)
           for r in live.current_latest_prices(spark, f"{work}/out").collect()}
    elements = live.keyed_price_elements(read_responses(spark, tables_dir()))
    per_key = {}
    for r in sorted(elements.collect(), key=lambda r: (r.polled_at, r.response_id, r.pos)):
        per_key[(r.stationcode, r.fueltype, r.lastupdated)] = r
    best = {}
    for (code, fuel, _), r in per_key.items():
        if r.last_updated_at is None:
            continue
        rank = (r.last_updated_at, r.price_cents_per_litre is not None,
                r.price_cents_per_litre or 0)
        if (code, fuel) not in best or rank > best[(code, fuel)][0]:
            best[(code, fuel)] = (rank, (r.price_cents_per_litre, r.last_updated_at))
    assert got == {k: v[1] for k, v in best.items()}


def test_a_batch_applied_twice_changes_nothing(spark):
    # A crash after the writes but before the checkpoint commit replays the batch.
    responses = read_responses(spark, tables_dir())
    base = read_prices(spark, tables_dir())
    once = tempfile.mkdtemp(prefix="run-once-", dir="/tmp")
    twice = tempfile.mkdtemp(prefix="run-twice-", dir="/tmp")
    ingest.apply_landed_batch(responses, once)
    ingest.apply_landed_batch(responses, twice)
    ingest.apply_landed_batch(responses, twice)
    assert _as_dict(ingest.price_table(spark, base, once)) == \
        _as_dict(ingest.price_table(spark, base, twice))
    assert ingest.read_quarantine(spark, twice).count() == ingest.read_quarantine(spark, once).count()


def test_json_lines_landing_gives_the_same_tables(spark):
    responses = read_responses(spark, tables_dir())
    landing = os.path.join(tempfile.mkdtemp(prefix="run-jsonl-", dir="/tmp"), "landing")
    responses.write.json(landing)
    work = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    ingest.run_ingest(spark, landing, f"{work}/json", f"{work}/ckpt-json", fmt="json")
    ingest.run_ingest(spark, f"{tables_dir()}/landed_responses*.parquet", f"{work}/pq",
                      f"{work}/ckpt-pq")
    base = read_prices(spark, tables_dir())
    assert _as_dict(ingest.price_table(spark, base, f"{work}/json")) == \
        _as_dict(ingest.price_table(spark, base, f"{work}/pq"))
    assert read_landed(spark, landing, "json").count() == responses.count()


def test_compacted_log_resolves_like_the_full_log(spark, landed_rows):
    folder, staged = _landing_files(landed_rows, parts=3)
    work = tempfile.mkdtemp(prefix="run-compact-log-", dir="/tmp")
    logs, ckpt = f"{work}/logs", f"{work}/ckpt"
    base = read_prices(spark, tables_dir())
    _land(staged[0], "landed-000.parquet")
    _land(staged[1], "landed-001.parquet")
    ingest.run_ingest(spark, folder, logs, ckpt, max_files_per_trigger=1)
    folded = ingest.compact_price_log(spark, base, logs)
    assert folded == 1
    _land(staged[2], "landed-002.parquet")
    ingest.run_ingest(spark, folder, logs, ckpt, max_files_per_trigger=1)
    expected = _brute_force_prices([r.asDict() for r in base.collect()], landed_rows)
    assert _as_dict(ingest.price_table(spark, base, logs)) == expected
    assert ingest.compact_price_log(spark, base, logs) == 2
    assert _as_dict(ingest.price_table(spark, base, logs)) == expected


def test_responses_of_one_file_are_parsed_by_several_tasks(spark, landed_rows):
    folder, staged = _landing_files(landed_rows, 1)
    _land(staged[0], "day-000.parquet")
    found = []

    def held(batch, _):
        found.extend(batch.groupBy(F.spark_partition_id()).count().collect())

    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # else so few bytes are put together again
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        (ingest.landed_stream(spark, folder).writeStream.foreachBatch(held)
         .option("checkpointLocation", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set(coalesce, before)
    assert sum(row["count"] for row in found) == len(landed_rows)
    assert len(found) > 1
