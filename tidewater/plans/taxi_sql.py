"""Reference SQL (DuckDB dialect) for the taxi reports.

Each constant computes, over views named after the tables (``taxi_trips``,
``taxi_zones``), exactly the rows of the report it is named after.  The
tests run them in DuckDB and compare with the Spark jobs; they are an
independent statement of each report, written without Spark.
"""

from __future__ import annotations


def half(x: str, places: int) -> str:
    """Round half away from zero after rounding to 8 dp, as a double."""
    return f"CAST(ROUND(CAST(({x}) AS DECIMAL(30, 8)), {places}) AS DOUBLE)"


def cents(x: str) -> str:
    """Exact sum of an amount, rounded to cents, as a double."""
    return f"CAST(ROUND(SUM(CAST({x} AS DECIMAL(18, 2))), 2) AS DOUBLE)"


_SECONDS = "date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime))"

# Every trip with duration, kilometres, fare per kilometre and distance band.
ENRICHED_CTE = f"""
e0 AS (
    SELECT *,
           {half(_SECONDS + " / 60.0::DOUBLE", 1)} AS duration_min,
           {half("trip_distance * 1.60934::DOUBLE", 2)} AS distance_km
    FROM taxi_trips
),
enriched AS (
    SELECT *,
           CASE WHEN distance_km > 0 THEN {half("fare_amount / distance_km", 2)} END AS fare_per_km,
           CASE WHEN distance_km IS NULL THEN NULL
                WHEN distance_km < 2 THEN 'short'
                WHEN distance_km < 8 THEN 'medium'
                ELSE 'long' END AS distance_band
    FROM e0
),
clean AS (
    SELECT * FROM enriched
    WHERE duration_min > 0 AND duration_min < 180 AND distance_km > 0 AND fare_amount >= 0
)"""

MONTH_CTE = """
month_trips AS (
    SELECT * FROM taxi_trips
    WHERE total_amount > 0 AND trip_distance > 0
      AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
)"""

ENRICHED_TRIPS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, trip_distance, fare_amount,
       duration_min, distance_km, fare_per_km, distance_band
FROM enriched
"""

ZONE_TABLE_CTE = f"""{ENRICHED_CTE},
per_zone AS (
    SELECT pulocationid, COUNT(*) AS trips, {cents("total_amount")} AS revenue,
           {half("AVG(tip_amount)", 2)} AS mean_tip, {half("AVG(duration_min)", 1)} AS mean_minutes
    FROM clean GROUP BY pulocationid
),
zone_table AS (
    SELECT p.pulocationid, z.borough, z.zone, p.trips, p.revenue, p.mean_tip, p.mean_minutes
    FROM per_zone p LEFT JOIN taxi_zones z ON z.locationid = p.pulocationid
)"""

# Clean-trip zone table, top 10 zones by revenue.
ZONE_REVENUE_TOP10_SQL = f"""
WITH {ZONE_TABLE_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, pulocationid) AS INT) AS position, *
FROM zone_table ORDER BY revenue DESC, pulocationid LIMIT 10
"""

# The whole clean-trip zone table (no cut).
ZONE_TABLE_SQL = f"""
WITH {ZONE_TABLE_CTE}
SELECT * FROM zone_table
"""

# Zones with at least 1000 clean trips, top 10 by mean tip.
ZONE_TIPS_TOP10_SQL = f"""
WITH {ZONE_TABLE_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY mean_tip DESC, pulocationid) AS INT) AS position, *
FROM zone_table WHERE trips >= 1000 ORDER BY mean_tip DESC, pulocationid LIMIT 10
"""

# Valid-fare zone revenues (rounded), inner-joined to zones, summed per borough.
BOROUGH_REVENUE_SQL = f"""
WITH per_zone AS (
    SELECT pulocationid, COUNT(*) AS trips, ROUND(SUM(CAST(total_amount AS DECIMAL(18, 2))), 2) AS zone_revenue
    FROM taxi_trips
    WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0
    GROUP BY pulocationid
)
SELECT z.borough, CAST(SUM(p.zone_revenue) AS DOUBLE) AS revenue, CAST(SUM(p.trips) AS BIGINT) AS trips
FROM per_zone p JOIN taxi_zones z ON z.locationid = p.pulocationid
GROUP BY z.borough
"""

# Every trip left-joined to its zone; trips and revenue per borough.
BOROUGH_COUNTS_SQL = f"""
SELECT z.borough, COUNT(*) AS trips, {cents("t.total_amount")} AS revenue
FROM taxi_trips t LEFT JOIN taxi_zones z ON z.locationid = t.pulocationid
GROUP BY z.borough
"""

# Card-paid trips per pickup hour.
HOURLY_CARD_TIPS_SQL = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS hour, COUNT(*) AS trips, {half("AVG(tip_amount)", 2)} AS mean_tip
FROM taxi_trips WHERE payment_type = 1
GROUP BY hour(tpep_pickup_datetime)
"""

DAILY_CTE = f"""{MONTH_CTE},
daily AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS day, COUNT(*) AS trips, {cents("total_amount")} AS revenue
    FROM month_trips GROUP BY CAST(tpep_pickup_datetime AS DATE)
)"""

# Daily month trips, revenue, change on the previous row and 7-row mean.
DAILY_TREND_SQL = f"""
WITH {DAILY_CTE},
lagged AS (
    SELECT *, LAG(revenue) OVER (ORDER BY day) AS prev_revenue,
           AVG(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg7
    FROM daily
)
SELECT day, trips, revenue, prev_revenue,
       CASE WHEN prev_revenue > 0 THEN {half("(revenue - prev_revenue) * 100.0::DOUBLE / prev_revenue", 1)} END AS change_pct,
       {half("avg7", 2)} AS revenue_avg_7
FROM lagged
"""

# Daily month revenue and the next day row's revenue.
DAILY_NEXT_SQL = f"""
WITH {DAILY_CTE}
SELECT day, revenue, LEAD(revenue, 1) OVER (ORDER BY day) AS next_revenue FROM daily
"""

ZONE_DAILY_CTE = f"""{MONTH_CTE},
zone_daily AS (
    SELECT pulocationid, CAST(tpep_pickup_datetime AS DATE) AS day,
           SUM(CAST(total_amount AS DECIMAL(18, 2))) AS cents
    FROM month_trips GROUP BY pulocationid, CAST(tpep_pickup_datetime AS DATE)
)"""

# Per zone and day: revenue and its mean over the last 7 calendar days.
DAILY_MOVING_WEEK_SQL = f"""
WITH {ZONE_DAILY_CTE},
r AS (SELECT pulocationid, day, CAST(ROUND(cents, 2) AS DOUBLE) AS revenue FROM zone_daily)
SELECT a.pulocationid, a.day, a.revenue, CAST(COUNT(*) AS INT) AS days_in_window, {half("AVG(b.revenue)", 2)} AS revenue_avg_7d
FROM r a JOIN r b ON a.pulocationid = b.pulocationid AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.pulocationid, a.day, a.revenue
"""

# Cumulative month revenue per zone, day by day.
RUNNING_REVENUE_SQL = f"""
WITH {ZONE_DAILY_CTE}
SELECT pulocationid, day, CAST(ROUND(cents, 2) AS DOUBLE) AS revenue,
       CAST(ROUND(SUM(cents) OVER (PARTITION BY pulocationid ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS running_revenue
FROM zone_daily
"""

# The three dearest month trips per zone and their share of the zone's revenue.
TOP_SHARE_SQL = f"""
WITH {MONTH_CTE},
ranked AS (
    SELECT pulocationid, total_amount,
           ROW_NUMBER() OVER (PARTITION BY pulocationid ORDER BY total_amount DESC) AS position,
           SUM(CAST(total_amount AS DECIMAL(18, 2))) OVER (PARTITION BY pulocationid) AS zone_cents
    FROM month_trips
)
SELECT r.pulocationid, z.borough, z.zone, CAST(r.position AS INT) AS position, r.total_amount,
       CAST(r.zone_cents AS DOUBLE) AS zone_revenue,
       {half("r.total_amount * 100.0::DOUBLE / CAST(r.zone_cents AS DOUBLE)", 3)} AS share_pct
FROM ranked r LEFT JOIN taxi_zones z ON z.locationid = r.pulocationid
WHERE r.position <= 3
"""

# Clean trips per weekday (1 = Sunday) and pickup hour.
TIME_PROFILE_SQL = f"""
WITH {ENRICHED_CTE}
SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INT) AS weekday, CAST(hour(tpep_pickup_datetime) AS INT) AS hour,
       COUNT(*) AS trips, {cents("total_amount")} AS revenue, {half("AVG(duration_min)", 1)} AS mean_minutes
FROM clean GROUP BY 1, 2
"""

# The ten busiest clean pickup to drop-off pairs with both zone names.
TOP_ROUTES_SQL = f"""
WITH {ENRICHED_CTE},
pairs AS (SELECT pulocationid, dolocationid, COUNT(*) AS trips FROM clean GROUP BY 1, 2),
best AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY trips DESC, pulocationid, dolocationid) AS INT) AS position, *
    FROM pairs ORDER BY trips DESC, pulocationid, dolocationid LIMIT 10
)
SELECT b.position, b.pulocationid, p.zone AS pickup_zone, b.dolocationid, d.zone AS dropoff_zone, b.trips
FROM best b LEFT JOIN taxi_zones p ON p.locationid = b.pulocationid LEFT JOIN taxi_zones d ON d.locationid = b.dolocationid
"""

# Clean trips outside their band's 1.5 x IQR fences of fare per km.
FARE_ANOMALIES_SQL = f"""
WITH {ENRICHED_CTE},
fences AS (
    SELECT distance_band,
           quantile_cont(fare_per_km, 0.25) AS q1, quantile_cont(fare_per_km, 0.75) AS q3
    FROM clean GROUP BY distance_band
)
SELECT c.tpep_pickup_datetime, c.pulocationid, c.distance_km, c.fare_amount, c.fare_per_km, c.distance_band,
       f.q1 - 1.5::DOUBLE * (f.q3 - f.q1) AS low_fence, f.q3 + 1.5::DOUBLE * (f.q3 - f.q1) AS high_fence
FROM clean c JOIN fences f ON f.distance_band = c.distance_band
WHERE c.fare_per_km < f.q1 - 1.5::DOUBLE * (f.q3 - f.q1) OR c.fare_per_km > f.q3 + 1.5::DOUBLE * (f.q3 - f.q1)
"""

# Count, mean minutes and mean rounded fare per km of positive trips.
POSITIVE_SUMMARY_SQL = f"""
SELECT COUNT(*) AS trips,
       AVG({_SECONDS} / 60.0::DOUBLE) AS mean_minutes,
       AVG({half("fare_amount / (trip_distance * 1.60934::DOUBLE)", 2)}) AS mean_fare_per_km
FROM taxi_trips WHERE trip_distance > 0 AND total_amount > 0
"""

# Every trip with its pickup borough and zone name.
TRIPS_WITH_ZONE_NAMES_SQL = """
SELECT t.vendorid, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.pulocationid, t.dolocationid,
       t.trip_distance, t.total_amount, z.borough, z.zone
FROM taxi_trips t LEFT JOIN taxi_zones z ON z.locationid = t.pulocationid
"""

# Full join of trip counts in the first six hours of 2024 with the zone list.
ZONE_COVERAGE_SQL = """
WITH counts AS (
    SELECT pulocationid, COUNT(*) AS trips FROM taxi_trips
    WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2024-01-01 06:00:00'
    GROUP BY pulocationid
)
SELECT CAST(COALESCE(z.locationid, c.pulocationid) AS BIGINT) AS locationid, z.borough, z.zone,
       CAST(COALESCE(c.trips, 0) AS BIGINT) AS trips
FROM counts c FULL OUTER JOIN taxi_zones z ON z.locationid = c.pulocationid
"""

# The five heaviest pickup zones with share and ratio to the mean.
KEY_SKEW_SQL = f"""
WITH counts AS (SELECT pulocationid, COUNT(*) AS trips FROM taxi_trips GROUP BY pulocationid),
tot AS (SELECT SUM(trips) AS n, COUNT(*) AS z FROM counts)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY trips DESC, pulocationid) AS INT) AS position, pulocationid, trips,
       {half("trips * 100.0::DOUBLE / n", 2)} AS share_pct, {half("trips * z::DOUBLE / n", 2)} AS ratio_to_mean
FROM counts, tot ORDER BY trips DESC, pulocationid LIMIT 5
"""

_PROFILE = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]

# Count, mean, sample stddev, min and max of the five numeric columns.
DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}::DOUBLE) AS mean, STDDEV_SAMP({c}::DOUBLE) AS stddev, "
    f"MIN({c})::DOUBLE AS min, MAX({c})::DOUBLE AS max FROM taxi_trips"
    for c in _PROFILE
)

# Global count, revenue, mean and longest distance, dearest total, total of the longest trip.
LONGEST_SQL = f"""
SELECT COUNT(*) AS trips, {cents("total_amount")} AS revenue, AVG(trip_distance) AS mean_distance,
       MAX(trip_distance) AS max_distance, MAX(total_amount) AS max_total,
       (SELECT MAX(total_amount) FROM taxi_trips WHERE trip_distance = (SELECT MAX(trip_distance) FROM taxi_trips)) AS total_of_longest
FROM taxi_trips
"""

# Trips per known passenger count, numbered by the count.
PASSENGER_COUNTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY passenger_count) AS INT) AS position, passenger_count, COUNT(*) AS trips
FROM taxi_trips WHERE passenger_count IS NOT NULL GROUP BY passenger_count
"""

# Distinct drop-off zones per pickup zone.
DISTINCT_DROPOFFS_SQL = """
SELECT pulocationid, COUNT(*) AS trips, COUNT(DISTINCT dolocationid) AS dropoff_zones
FROM taxi_trips GROUP BY pulocationid
"""

# Month trips numbered, ranked and densely ranked by total within each zone.
TOTAL_RANKS_SQL = f"""
WITH {MONTH_CTE}
SELECT pulocationid, total_amount,
       CAST(ROW_NUMBER() OVER w AS INT) AS row_num, CAST(RANK() OVER w AS INT) AS rnk, CAST(DENSE_RANK() OVER w AS INT) AS dense_rnk
FROM month_trips
WINDOW w AS (PARTITION BY pulocationid ORDER BY total_amount DESC)
"""

# The ten dearest trips (ties broken by pickup time, zones and distance).
TOP_FARES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_amount DESC, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount) AS INT) AS position,
       total_amount, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount
FROM (SELECT * FROM taxi_trips
      ORDER BY total_amount DESC, tpep_pickup_datetime NULLS FIRST, pulocationid NULLS FIRST, dolocationid NULLS FIRST,
               trip_distance NULLS FIRST, fare_amount NULLS FIRST
      LIMIT 10)
"""

# Every trip numbered in the order zone, total descending, pickup time.
SORTED_TRIPS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY pulocationid NULLS FIRST, total_amount DESC NULLS LAST, tpep_pickup_datetime NULLS FIRST,
                                   dolocationid NULLS FIRST, trip_distance NULLS FIRST) AS position,
       pulocationid, total_amount, tpep_pickup_datetime, dolocationid, trip_distance
FROM taxi_trips
"""

# Card-paid trips with a positive total, all columns.
CARD_PAYMENTS_SQL = "SELECT * FROM taxi_trips WHERE payment_type = 1 AND total_amount > 0"

# Per-zone trips, revenue and mean fare, named and numbered by revenue.
ZONE_SUMMARY_SQL = f"""
WITH s AS (
    SELECT pulocationid, COUNT(*) AS trips, {cents("total_amount")} AS revenue, {half("AVG(fare_amount)", 2)} AS mean_fare
    FROM taxi_trips GROUP BY pulocationid
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.revenue DESC, s.pulocationid) AS INT) AS position,
       s.pulocationid, z.borough, z.zone, s.trips, s.revenue, s.mean_fare
FROM s LEFT JOIN taxi_zones z ON z.locationid = s.pulocationid
"""

# The two registered views with their row counts.
TABLE_LISTING_SQL = """
SELECT 'trips' AS name, TRUE AS is_temporary, (SELECT COUNT(*) FROM taxi_trips) AS rows
UNION ALL
SELECT 'zones', TRUE, (SELECT COUNT(*) FROM taxi_zones)
"""

# Zone names upper-cased.
ZONE_NAMES_UPPER_SQL = "SELECT locationid, zone, upper(zone) AS zone_upper FROM taxi_zones"

# Selected columns of every trip; months before 2024-01 have no airport fee.
MONTHS_MERGED_SQL = """
SELECT tpep_pickup_datetime, pulocationid, total_amount,
       CASE WHEN strftime(tpep_pickup_datetime, '%Y-%m') < '2024-01' THEN NULL ELSE airport_fee END AS airport_fee,
       passenger_count, fare_amount
FROM taxi_trips
"""

# The zone table as read back from CSV (integer ids) and from a database.
ZONES_CSV_SQL = "SELECT CAST(locationid AS INT) AS locationid, borough, zone, service_zone FROM taxi_zones"
ZONES_TABLE_SQL = "SELECT locationid, borough, zone, service_zone FROM taxi_zones"

# Trips with a positive fare left-joined to zones, per borough (the stream's final table).
STREAM_BOROUGH_TOTALS_SQL = f"""
SELECT z.borough, COUNT(*) AS trips, {cents("t.total_amount")} AS revenue
FROM taxi_trips t LEFT JOIN taxi_zones z ON z.locationid = t.pulocationid
WHERE t.fare_amount > 0
GROUP BY z.borough
"""

# Per payment type: trips, revenue, mean tip and tips as a percent of positive fares.
PAYMENT_MIX_SQL = f"""
SELECT payment_type, COUNT(*) AS trips, {cents("total_amount")} AS revenue, {half("AVG(tip_amount)", 2)} AS mean_tip,
       {half(
           "CAST(SUM(CAST(CASE WHEN fare_amount > 0 THEN tip_amount END AS DECIMAL(18, 2))) AS DOUBLE) * 100.0::DOUBLE"
           " / NULLIF(CAST(SUM(CAST(CASE WHEN fare_amount > 0 THEN fare_amount END AS DECIMAL(18, 2))) AS DOUBLE), 0)", 2)} AS tip_pct_of_fare
FROM taxi_trips GROUP BY payment_type
"""

# Valid-fare trips, means and revenue of every zone, also without trips.
ZONE_PROFILE_SQL = f"""
SELECT CAST(z.locationid AS BIGINT) AS locationid, z.borough, z.zone, COUNT(t.pulocationid) AS trips,
       {half("AVG(t.trip_distance)", 2)} AS mean_distance, {half("AVG(t.fare_amount)", 2)} AS mean_fare,
       {half("AVG(t.tip_amount)", 2)} AS mean_tip, COALESCE({cents("t.total_amount")}, 0) AS revenue
FROM (SELECT *, ROW_NUMBER() OVER () AS n FROM taxi_zones) z
LEFT JOIN (SELECT * FROM taxi_trips WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0) t
  ON t.pulocationid = z.locationid
GROUP BY z.n, z.locationid, z.borough, z.zone
"""

# Trips and revenue per pickup date, which no change of the files may alter.
DAILY_TRIPS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips,
       CAST(SUM(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM taxi_trips GROUP BY 1
"""

# Per date: clean trips started, the most under way at once, and when that was first reached.
UNDER_WAY_SQL = f"""
WITH {ENRICHED_CTE},
parts AS (
    SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d,
           unnest(generate_series(date_trunc('day', p)::TIMESTAMP, date_trunc('day', d)::TIMESTAMP, INTERVAL 1 DAY)) AS day
    FROM clean
),
changes AS (
    SELECT day, greatest(p, day) AS moment, 1 AS change, CAST(p >= day AS INT) AS started FROM parts
    UNION ALL
    SELECT day, d, -1, 0 FROM parts WHERE d < day + INTERVAL 1 DAY
),
moments AS (SELECT day, moment, SUM(change) AS change, SUM(started) AS started FROM changes GROUP BY ALL),
levels AS (SELECT *, SUM(change) OVER (PARTITION BY day ORDER BY moment) AS level FROM moments),
days AS (SELECT day, MAX(level) AS peak, SUM(started) AS started FROM levels GROUP BY day)
SELECT CAST(d.day AS DATE) AS trip_date, CAST(d.started AS BIGINT) AS started, CAST(d.peak AS BIGINT) AS peak,
       (SELECT MIN(moment) FROM levels l WHERE l.day = d.day AND l.level = d.peak) AS peak_at
FROM days d WHERE d.peak > 0
"""
