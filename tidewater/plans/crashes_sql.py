"""Reference SQL (DuckDB dialect) for the road-crash reports, over views named
after the tables (``road_crashes``, ``crash_places``, ``crash_vehicles``,
``crash_people``)."""

from __future__ import annotations

from tidewater.plans.taxi_sql import half

PEOPLE_CTE = "people AS (SELECT DISTINCT * FROM crash_people)"

ROAD_CATEGORY_CTE = """road_category AS (
    SELECT num_acc, CASE WHEN COUNT(*) = 1 THEN MIN(catr) END AS catr
    FROM (SELECT DISTINCT * FROM crash_places) GROUP BY num_acc
)"""

# One row per distinct person with vehicle category, crash and road attributes.
CRASH_FACTS_SQL = f"""
WITH {PEOPLE_CTE}, {ROAD_CATEGORY_CTE},
vehicles AS (SELECT num_acc, id_vehicule, MIN(catv) AS catv FROM crash_vehicles GROUP BY num_acc, id_vehicule)
SELECT p.id_usager, p.num_acc, p.id_vehicule, p.catu, p.grav, p.an_nais, v.catv, c.an, c.dep, c.atm, r.catr
FROM people p
LEFT JOIN vehicles v ON v.num_acc = p.num_acc AND v.id_vehicule = p.id_vehicule
LEFT JOIN road_crashes c ON c.num_acc = p.num_acc
LEFT JOIN road_category r ON r.num_acc = p.num_acc
"""

# Crash rows with typed timestamp and coordinates.
CRASH_TYPED_SQL = """
WITH t AS (
    SELECT *,
           CASE WHEN regexp_matches(hrmn, '^[0-9]{1,2}:[0-9]{2}$') THEN TRY_CAST(regexp_extract(hrmn, '^([0-9]{1,2}):([0-9]{2})$', 1) AS INT)
                WHEN regexp_matches(hrmn, '^[0-9]{3,4}$') THEN TRY_CAST(regexp_extract(hrmn, '^([0-9]{1,2})([0-9]{2})$', 1) AS INT) END AS h,
           CASE WHEN regexp_matches(hrmn, '^[0-9]{1,2}:[0-9]{2}$') THEN TRY_CAST(regexp_extract(hrmn, '^([0-9]{1,2}):([0-9]{2})$', 2) AS INT)
                WHEN regexp_matches(hrmn, '^[0-9]{3,4}$') THEN TRY_CAST(regexp_extract(hrmn, '^([0-9]{1,2})([0-9]{2})$', 2) AS INT) END AS m,
           TRY_CAST(replace(lat, ',', '.') AS DOUBLE) AS lat_d,
           TRY_CAST(replace(lon, ',', '.') AS DOUBLE) AS lon_d
    FROM road_crashes
)
SELECT num_acc,
       CASE WHEN h BETWEEN 0 AND 23 AND m BETWEEN 0 AND 59 THEN make_timestamp(an, mois, jour, h, m, 0) END AS occurred_at,
       trim(dep) AS dep, com,
       CASE WHEN lat_d <> 0 THEN lat_d END AS lat,
       CASE WHEN lon_d <> 0 THEN lon_d END AS lon,
       CASE WHEN atm <> -1 THEN atm END AS atm, lum
FROM t
"""

# People per weather and severity with each cell's share of its weather total.
CRASH_SEVERITY_WEATHER_SQL = f"""
WITH {PEOPLE_CTE},
cells AS (
    SELECT c.atm, p.grav, COUNT(*) AS people
    FROM people p LEFT JOIN road_crashes c ON c.num_acc = p.num_acc
    GROUP BY c.atm, p.grav
)
SELECT atm, grav, people, {half("people * 100.0::DOUBLE / SUM(people) OVER (PARTITION BY atm)", 2)} AS share_pct
FROM cells
"""

# Crashes per weekday (1 = Sunday) and readable hour.
CRASH_TIME_PROFILE_SQL = """
WITH t AS (
    SELECT CAST(dayofweek(make_date(an, mois, jour)) + 1 AS INT) AS weekday,
           CASE WHEN contains(hrmn, ':') THEN split_part(hrmn, ':', 1)
                WHEN regexp_matches(hrmn, '^[0-9]{3,}$') THEN left(hrmn, length(hrmn) - 2) END AS h_text
    FROM road_crashes
),
h AS (SELECT weekday, CASE WHEN regexp_matches(h_text, '^[0-9]+$') THEN TRY_CAST(h_text AS INT) END AS hour FROM t)
SELECT weekday, hour, COUNT(*) AS crashes FROM h WHERE hour BETWEEN 0 AND 23 GROUP BY weekday, hour
"""

# Crashes and people killed per year with the change on the previous calendar year.
CRASH_YEARLY_CHANGE_SQL = f"""
WITH {PEOPLE_CTE},
y AS (SELECT an, COUNT(*) AS crashes FROM road_crashes GROUP BY an),
k AS (
    SELECT c.an, COUNT(*) AS killed FROM people p JOIN road_crashes c ON c.num_acc = p.num_acc
    WHERE p.grav = 2 GROUP BY c.an
)
SELECT y.an, y.crashes, CAST(COALESCE(k.killed, 0) AS BIGINT) AS killed,
       CAST(y.crashes - prev.crashes AS BIGINT) AS change,
       {half("(y.crashes - prev.crashes) * 100.0::DOUBLE / prev.crashes", 1)} AS change_pct
FROM y LEFT JOIN k ON k.an = y.an LEFT JOIN y prev ON prev.an = y.an - 1
"""

# Departments ranked by crashes, with their share of all crashes.
CRASH_DEPARTMENT_RANK_SQL = f"""
WITH d AS (SELECT dep, COUNT(*) AS crashes FROM road_crashes GROUP BY dep)
SELECT dep, crashes, CAST(RANK() OVER (ORDER BY crashes DESC) AS INT) AS rnk,
       {half("crashes * 100.0::DOUBLE / SUM(crashes) OVER ()", 2)} AS share_pct
FROM d
"""

# People and the share seriously hurt per user category and age band.
CRASH_USER_PROFILES_SQL = f"""
WITH {PEOPLE_CTE},
a AS (
    SELECT p.catu, p.grav, c.an - CASE WHEN p.an_nais <> 1900 THEN p.an_nais END AS age
    FROM people p LEFT JOIN road_crashes c ON c.num_acc = p.num_acc
),
b AS (
    SELECT catu, grav,
           CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age <= 17 THEN '0-17' WHEN age <= 24 THEN '18-24'
                WHEN age <= 44 THEN '25-44' WHEN age <= 64 THEN '45-64' ELSE '65+' END AS age_band
    FROM a
)
SELECT catu, age_band, COUNT(*) AS people,
       {half("COUNT(*) FILTER (WHERE grav IN (2, 3)) * 100.0::DOUBLE / COUNT(*)", 2)} AS severe_pct
FROM b GROUP BY catu, age_band
"""

# People per road category and severity.
CRASH_CROSSTAB_SQL = f"""
WITH {PEOPLE_CTE}, {ROAD_CATEGORY_CTE},
j AS (SELECT r.catr, p.grav FROM people p LEFT JOIN road_category r ON r.num_acc = p.num_acc)
SELECT catr,
       COUNT(*) FILTER (WHERE grav = 1) AS unhurt,
       COUNT(*) FILTER (WHERE grav = 2) AS killed,
       COUNT(*) FILTER (WHERE grav = 3) AS hospitalised,
       COUNT(*) FILTER (WHERE grav = 4) AS light,
       COUNT(*) FILTER (WHERE grav IS NULL OR grav NOT IN (1, 2, 3, 4)) AS unknown
FROM j GROUP BY catr
"""

# Distinct people whose vehicle is missing from their crash's vehicle rows.
CRASH_PEOPLE_ORPHANS_SQL = f"""
WITH {PEOPLE_CTE}
SELECT id_usager, num_acc, id_vehicule FROM people p
WHERE NOT EXISTS (SELECT 1 FROM crash_vehicles v WHERE v.num_acc = p.num_acc AND v.id_vehicule = p.id_vehicule)
"""

# Per crash year: crashes, linked vehicles, distinct linked people and people killed.
CRASH_YEARLY_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT * FROM road_crashes),
v AS (SELECT DISTINCT * FROM crash_vehicles),
p AS (SELECT DISTINCT * FROM crash_people),
cy AS (SELECT an, COUNT(*) AS crashes FROM c GROUP BY an),
vy AS (SELECT c.an, COUNT(*) AS vehicles FROM v JOIN c ON c.num_acc = v.num_acc GROUP BY c.an),
py AS (SELECT c.an, COUNT(*) AS people, COUNT(*) FILTER (WHERE p.grav = 2) AS killed FROM p JOIN c ON c.num_acc = p.num_acc GROUP BY c.an)
SELECT cy.an, cy.crashes, CAST(COALESCE(vy.vehicles, 0) AS BIGINT) AS vehicles,
       CAST(COALESCE(py.people, 0) AS BIGINT) AS people, CAST(COALESCE(py.killed, 0) AS BIGINT) AS killed
FROM cy LEFT JOIN vy ON vy.an = cy.an LEFT JOIN py ON py.an = cy.an
"""

# People per vehicle category with killed, hospitalised and the percent seriously hurt.
CRASH_VEHICLE_SEVERITY_SQL = f"""
WITH f AS ({CRASH_FACTS_SQL})
SELECT catv, COUNT(*) AS people, COUNT(*) FILTER (WHERE grav = 2) AS killed, COUNT(*) FILTER (WHERE grav = 3) AS hospitalised,
       {half("COUNT(*) FILTER (WHERE grav IN (2, 3)) * 100.0::DOUBLE / COUNT(*)", 2)} AS severe_pct
FROM f GROUP BY catv
"""


def _cell(c: str) -> str:
    number = f"CAST(replace(trim({c}), ',', '.') AS DECIMAL(38, 20))"
    return f"CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+(,[0-9]+)?') THEN CAST(floor(NULLIF({number}, 0) * 10) AS INT) END"


# Crashes and people killed or hospitalised per department and 0.1-degree cell.
CRASH_DEPARTMENT_MAP_SQL = f"""
WITH cells AS (SELECT num_acc, dep, {_cell("lat")} AS y, {_cell("lon")} AS x FROM road_crashes),
placed AS (
    SELECT num_acc, dep, CASE WHEN x IS NOT NULL THEN y END AS lat_cell, CASE WHEN y IS NOT NULL THEN x END AS lon_cell, COUNT(*) AS n
    FROM cells GROUP BY ALL
),
{PEOPLE_CTE},
hurt AS (SELECT num_acc, COUNT(*) FILTER (grav = 2) AS killed, COUNT(*) FILTER (grav = 3) AS hospitalised FROM people GROUP BY num_acc)
SELECT dep, lat_cell, lon_cell, CAST(SUM(n) AS BIGINT) AS crashes,
       CAST(COALESCE(SUM(killed), 0) AS BIGINT) AS killed, CAST(COALESCE(SUM(hospitalised), 0) AS BIGINT) AS hospitalised
FROM placed LEFT JOIN hurt USING (num_acc) GROUP BY dep, lat_cell, lon_cell
"""
