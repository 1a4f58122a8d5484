"""Reference SQL (DuckDB dialect) for the bike-station reports, over views named
``station_status`` and ``station_info``."""

from __future__ import annotations


def _int(path: str) -> str:
    return f"TRY_CAST(json_extract_string(e, '{path}') AS INT)"


def _keyed(key: str) -> str:
    return (
        "list_filter(list_transform(json_extract(e, '$.num_bikes_available_types[*]'), "
        f"lambda t: TRY_CAST(json_extract_string(t, '$.{key}') AS INT)), lambda x: x IS NOT NULL)[1]"
    )


# One typed row per valid status document and station entry.
STATUS_ENTRIES_CTE = f"""status_docs AS (SELECT DISTINCT * FROM station_status WHERE json_valid(body)),
status_raw AS (SELECT fetched_at, body, unnest(json_extract(body, '$.data.stations[*]')) AS e FROM status_docs),
status_entries AS (
    SELECT fetched_at,
           make_timestamp(TRY_CAST(json_extract_string(body, '$.lastUpdatedOther') AS BIGINT) * 1000000) AS last_updated,
           TRY_CAST(json_extract_string(e, '$.station_id') AS BIGINT) AS station_id,
           json_extract_string(e, '$.stationCode') AS station_code,
           {_int('$.num_bikes_available')} AS bikes,
           {_keyed('mechanical')} AS mechanical,
           {_keyed('ebike')} AS ebike,
           {_int('$.num_docks_available')} AS docks,
           {_int('$.is_installed')} AS is_installed,
           {_int('$.is_renting')} AS is_renting,
           make_timestamp(TRY_CAST(json_extract_string(e, '$.last_reported') AS BIGINT) * 1000000) AS last_reported
    FROM status_raw
)"""

INFO_ENTRIES_CTE = """info_raw AS (SELECT fetched_at, unnest(json_extract(body, '$.data.stations[*]')) AS e FROM station_info WHERE json_valid(body)),
info_entries AS (
    SELECT fetched_at,
           TRY_CAST(json_extract_string(e, '$.station_id') AS BIGINT) AS station_id,
           json_extract_string(e, '$.stationCode') AS station_code,
           json_extract_string(e, '$.name') AS name,
           TRY_CAST(json_extract_string(e, '$.lat') AS DOUBLE) AS lat,
           TRY_CAST(json_extract_string(e, '$.lon') AS DOUBLE) AS lon,
           TRY_CAST(json_extract_string(e, '$.capacity') AS INT) AS capacity,
           CAST(json_extract(e, '$.rental_methods') AS VARCHAR[]) AS rental_methods
    FROM info_raw
)"""

# Valid status documents flattened to one row per station entry.
STATION_FLATTEN_SQL = f"WITH {STATUS_ENTRIES_CTE} SELECT * FROM status_entries"

# Typed fields of every description entry.
STATION_INFO_FIELDS_SQL = f"WITH {INFO_ENTRIES_CTE} SELECT * FROM info_entries"

LATEST_CTE = f"""{STATUS_ENTRIES_CTE},
latest AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY fetched_at DESC) AS rn FROM status_entries)
    WHERE rn = 1
)"""

# Latest status of every station with its latest description.
STATION_AVAILABILITY_SQL = f"""
WITH {LATEST_CTE}, {INFO_ENTRIES_CTE},
latest_info AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY fetched_at DESC) AS rn FROM info_entries)
    WHERE rn = 1
)
SELECT l.station_id, l.station_code, i.name, i.capacity, l.bikes, l.ebike, l.docks, l.last_reported, l.fetched_at
FROM latest l LEFT JOIN latest_info i ON i.station_id = l.station_id
"""

# Latest status columns per station (the stream's final table).
STATION_LATEST_STATUS_SQL = f"""
WITH {LATEST_CTE}
SELECT station_id, bikes, docks, last_reported, fetched_at FROM latest
"""

# Per station and day: snapshots, mean bikes and percent of snapshots with no bike.
STATION_DAILY_EMPTY_SQL = f"""
WITH {STATUS_ENTRIES_CTE}
SELECT station_id, CAST(fetched_at AS DATE) AS day, COUNT(*) AS snapshots,
       CAST(ROUND(CAST(AVG(bikes) AS DECIMAL(30, 8)), 2) AS DOUBLE) AS mean_bikes,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE bikes = 0) * 100.0::DOUBLE / NULLIF(COUNT(bikes), 0) AS DECIMAL(30, 8)), 2) AS DOUBLE) AS empty_pct
FROM status_entries GROUP BY 1, 2
"""

# Runs of readings without bikes: a run has one difference between its places among all and among empty readings.
STATION_EMPTY_SPELLS_SQL = f"""
WITH {STATUS_ENTRIES_CTE}, {INFO_ENTRIES_CTE},
placed AS (
    SELECT station_id, fetched_at, bikes,
           ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY fetched_at, bikes)
           - ROW_NUMBER() OVER (PARTITION BY station_id, bikes = 0 ORDER BY fetched_at, bikes) AS run
    FROM status_entries WHERE bikes IS NOT NULL
),
spells AS (
    SELECT station_id, MIN(fetched_at) AS started_at, MAX(fetched_at) AS last_at, COUNT(*) AS readings
    FROM placed WHERE bikes = 0 GROUP BY station_id, run
),
ended AS (
    SELECT *, (SELECT MIN(p.fetched_at) FROM placed p WHERE p.station_id = s.station_id AND p.bikes <> 0 AND p.fetched_at >= s.last_at) AS ended_at
    FROM spells s
),
names AS (SELECT station_id, arg_max(name, fetched_at) AS name FROM info_entries GROUP BY station_id)
SELECT e.station_id, n.name, started_at, ended_at, readings,
       CAST(ROUND(CAST(date_diff('microsecond', started_at, ended_at) / 60e6::DOUBLE AS DECIMAL(30, 8)), 1) AS DOUBLE) AS minutes
FROM ended e LEFT JOIN names n ON n.station_id = e.station_id
"""

# Every reading with the latest description of its station that isn't later.
STATION_FILL_HISTORY_SQL = f"""
WITH {STATUS_ENTRIES_CTE}, {INFO_ENTRIES_CTE},
described AS (
    SELECT station_id, fetched_at, max({{'name': name, 'capacity': capacity}}) AS d
    FROM info_entries WHERE station_id IS NOT NULL GROUP BY station_id, fetched_at
)
SELECT s.station_id, s.fetched_at, i.fetched_at AS described_at, i.d.name AS name, i.d.capacity AS capacity, s.bikes,
       CASE WHEN i.d.capacity > 0
            THEN CAST(ROUND(CAST(s.bikes * 100.0::DOUBLE / i.d.capacity AS DECIMAL(30, 8)), 1) AS DOUBLE) END AS fill_pct
FROM status_entries s ASOF LEFT JOIN described i ON s.station_id = i.station_id AND s.fetched_at >= i.fetched_at
"""

# Spells without bikes that lasted three hours, as far as the feed has got.
STATION_EMPTY_ALERTS_SQL = f"""
WITH {STATUS_ENTRIES_CTE},
readings AS (SELECT station_id, fetched_at, bikes FROM status_entries WHERE bikes IS NOT NULL AND station_id IS NOT NULL),
starts AS (
    SELECT station_id, fetched_at AS empty_since, fetched_at + INTERVAL 180 MINUTE AS alert_at
    FROM (SELECT *, LAG(bikes) OVER (PARTITION BY station_id ORDER BY fetched_at, bikes) AS before FROM readings)
    WHERE bikes = 0 AND (before IS NULL OR before > 0)
)
SELECT station_id, empty_since, alert_at FROM starts s
WHERE alert_at <= (SELECT MAX(fetched_at) FROM status_docs)
  AND NOT EXISTS (
      SELECT 1 FROM readings r
      WHERE r.station_id = s.station_id AND r.bikes > 0 AND r.fetched_at >= s.empty_since AND r.fetched_at < s.alert_at
  )
"""

# Readings with more bikes and docks than the description of that time allows.
STATION_CAPACITY_CONFLICTS_SQL = f"""
WITH {STATUS_ENTRIES_CTE}, {INFO_ENTRIES_CTE},
described AS (SELECT station_id, fetched_at, MAX(capacity) AS capacity FROM info_entries GROUP BY station_id, fetched_at)
SELECT s.station_id, s.fetched_at, s.bikes, s.docks, i.capacity, i.fetched_at AS described_at
FROM status_entries s ASOF JOIN described i ON s.station_id = i.station_id AND s.fetched_at >= i.fetched_at
WHERE s.bikes + s.docks > i.capacity
"""
