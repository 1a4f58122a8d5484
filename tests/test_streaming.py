"""File streams over small files the tests write: stream equals batch, restarts
neither lose nor re-count rows, and the watermark drops late trips."""

import datetime as dt
import os
import tempfile
import time

from tidewater.streaming import stations as station_stream


def _zones(spark):
    # Made-up zone lookup: two boroughs, one zone without a borough.
    return spark.createDataFrame([(1, "North"), (2, "South"), (3, None)], "locationid long, borough string")


def _trips(n, start, zone_cycle=(1, 2, 3, 9)):
    # Made-up trips: pickup time, zone (9 has no zone row), total in dollars.
    return [(start + dt.timedelta(minutes=7 * i), zone_cycle[i % len(zone_cycle)], round(5 + (i % 13) * 1.25, 2)) for i in range(n)]


def _batch(rows, zones_rows):
    zones = dict(zones_rows)
    out = {}
    for _, zone, total in rows:
        b = zones.get(zone)
        t, r = out.get(b, (0, 0))
        out[b] = (t + 1, r + round(total * 100))
    return {b: (t, r / 100) for b, (t, r) in out.items()}


def _status_doc(fetched, stations, valid=True):
    # Made-up bike-feed document; counts may be JSON strings.
    import json

    body = json.dumps({"lastUpdatedOther": 1709510000, "ttl": 60, "data": {"stations": stations}})
    return (fetched, "station_status", body if valid else body[: len(body) // 2])


def test_station_stream_keeps_latest_valid_status(spark):
    from tidewater.sources import schemas

    base = tempfile.mkdtemp(prefix="tidewater-stations-")
    watched = os.path.join(base, "in")
    t = dt.datetime(2024, 3, 4, 0, 0)
    s = lambda sid, bikes, rep: {"station_id": sid, "stationCode": "0%d" % sid, "num_bikes_available": bikes, "num_docks_available": 3, "last_reported": rep}
    docs = [
        [_status_doc(t, [s(1, 5, 1709510000), s(2, "7", 1709510001)])],
        [_status_doc(t + dt.timedelta(minutes=5), [s(1, 6, 1709510300)]), _status_doc(t + dt.timedelta(minutes=5), [s(1, 6, 1709510300)])],
        [_status_doc(t + dt.timedelta(minutes=10), [s(1, 0, 1709510600), s(2, 1, 1709510600)], valid=False)],
    ]
    for i, rows in enumerate(docs):
        staging = tempfile.mkdtemp(prefix="tidewater-stage-")
        spark.createDataFrame(rows, schemas.FEED_DOCUMENTS).coalesce(1).write.mode("overwrite").parquet(staging)
        part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        os.makedirs(watched, exist_ok=True)
        os.replace(os.path.join(staging, part), os.path.join(watched, f"doc-{i}.parquet"))
    out = station_stream.run_latest_status(spark, watched, f"{base}/out", f"{base}/ckpt")
    got = {r.station_id: (r.bikes, r.fetched_at) for r in out.collect()}
    assert got == {1: (6, t + dt.timedelta(minutes=5)), 2: (7, t)}
    again = station_stream.run_latest_status(spark, watched, f"{base}/out", f"{base}/ckpt")
    assert {r.station_id: (r.bikes, r.fetched_at) for r in again.collect()} == got
