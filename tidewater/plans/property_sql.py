"""Reference SQL (DuckDB dialect) for the property reports, over a view named
``property_mutations``."""

from __future__ import annotations

from tidewater.plans.taxi_sql import half

KEPT = (
    "date_mutation, valeur_fonciere, code_postal, nom_commune, code_departement, type_local, "
    "surface_reelle_bati, nombre_pieces_principales, longitude, latitude"
)

# Lab preset: complete, distinct, valid, 1000 <= price per m² <= 50000.
LAB_CTE = f"""lab_complete AS (
    SELECT {KEPT} FROM property_mutations
    WHERE valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL AND type_local IS NOT NULL
),
lab_priced AS (
    SELECT *, {half("valeur_fonciere / surface_reelle_bati", 0)} AS price_m2
    FROM (SELECT DISTINCT * FROM lab_complete)
    WHERE valeur_fonciere > 0 AND surface_reelle_bati > 0 AND type_local IN ('Appartement', 'Maison')
),
lab AS (SELECT * FROM lab_priced WHERE price_m2 >= 1000 AND price_m2 <= 50000)"""

# Demo preset: house or flat, price > 0, area > 9, distinct, 500 < price per m² < 50000.
DEMO_CTE = f"""demo_priced AS (
    SELECT *, {half("valeur_fonciere / surface_reelle_bati", 0)} AS price_m2
    FROM (SELECT DISTINCT {KEPT} FROM property_mutations
          WHERE type_local IN ('Appartement', 'Maison') AND valeur_fonciere > 0 AND surface_reelle_bati > 9)
),
demo AS (SELECT * FROM demo_priced WHERE price_m2 > 500 AND price_m2 < 50000)"""

# Lab-clean rows (ten columns and the price per m²).
PROPERTY_LAB_ROWS_SQL = f"WITH {LAB_CTE} SELECT * FROM lab"

# Sales and mean price per m² per type of the lab-clean rows.
PROPERTY_MEAN_PRICE_SQL = f"""
WITH {LAB_CTE}
SELECT type_local, COUNT(*) AS sales, {half("AVG(price_m2)", 0)} AS mean_price_m2 FROM lab GROUP BY type_local
"""

# Sales and lower median price per m² per type of the demo-clean rows.
PROPERTY_MEDIAN_PRICE_SQL = f"""
WITH {DEMO_CTE}
SELECT type_local, COUNT(*) AS sales, CAST(quantile_disc(price_m2, 0.5) AS DOUBLE) AS median_price_m2
FROM demo GROUP BY type_local
"""

# Demo-clean rows of department 75.
PROPERTY_DEPARTMENT_75_SQL = f"WITH {DEMO_CTE} SELECT * FROM demo WHERE code_departement = '75'"

# Rows kept and percent dropped at each lab cleaning step.
PROPERTY_CLEANING_FUNNEL_SQL = f"""
WITH {LAB_CTE},
steps AS (
    SELECT 1 AS step_no, 'raw' AS step, (SELECT COUNT(*) FROM property_mutations) AS rows
    UNION ALL SELECT 2, 'complete', (SELECT COUNT(*) FROM lab_complete)
    UNION ALL SELECT 3, 'distinct', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM lab_complete))
    UNION ALL SELECT 4, 'valid', (SELECT COUNT(*) FROM lab_priced)
    UNION ALL SELECT 5, 'plausible', (SELECT COUNT(*) FROM lab)
),
lagged AS (SELECT *, LAG(rows) OVER (ORDER BY step_no) AS prev FROM steps)
SELECT CAST(step_no AS INT) AS step_no, step, CAST(rows AS BIGINT) AS rows,
       CASE WHEN prev IS NOT NULL AND prev <> 0 THEN {half("(prev - rows) * 100.0::DOUBLE / prev", 2)} END AS dropped_pct
FROM lagged
"""

# Lower median price per m² per department and year with the change on the previous year.
PROPERTY_PRICE_TREND_SQL = f"""
WITH {LAB_CTE},
y AS (
    SELECT code_departement, CAST(year(date_mutation) AS INT) AS year, COUNT(*) AS sales,
           CAST(quantile_disc(price_m2, 0.5) AS DOUBLE) AS median_price_m2
    FROM lab GROUP BY 1, 2
)
SELECT a.code_departement, a.year, a.sales, a.median_price_m2,
       {half("(a.median_price_m2 - b.median_price_m2) * 100.0::DOUBLE / b.median_price_m2", 1)} AS change_pct
FROM y a LEFT JOIN y b ON b.code_departement = a.code_departement AND b.year = a.year - 1
"""

# One line per transfer: its largest built line, then smallest parcel and type.
PROPERTY_ONE_PER_MUTATION_SQL = """
SELECT id_mutation, date_mutation, valeur_fonciere, id_parcelle, type_local, surface_reelle_bati, code_departement, lines
FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY id_mutation) AS lines,
           ROW_NUMBER() OVER (PARTITION BY id_mutation ORDER BY surface_reelle_bati DESC NULLS LAST, id_parcelle ASC NULLS LAST,
                              type_local ASC NULLS LAST, date_mutation NULLS FIRST, valeur_fonciere NULLS FIRST,
                              code_departement NULLS FIRST) AS rn
    FROM property_mutations
) WHERE rn = 1
"""

# Missing values of four columns replaced with their defaults.
PROPERTY_FILL_DEFAULTS_SQL = """
SELECT id_mutation, date_mutation, type_local, COALESCE(adresse_suffixe, '') AS adresse_suffixe,
       COALESCE(nombre_lots, 0) AS nombre_lots, COALESCE(nombre_pieces_principales, 0) AS nombre_pieces_principales,
       COALESCE(surface_terrain, 0.0::DOUBLE) AS surface_terrain, valeur_fonciere
FROM property_mutations
"""

# What each save mode leaves on one path.
PROPERTY_SAVE_MODES_SQL = f"""
WITH {LAB_CTE}, n AS (SELECT COUNT(*) AS c FROM lab)
SELECT CAST(s.step_no AS INT) AS step_no, s.mode, s.succeeded, CAST(s.k * n.c AS BIGINT) AS rows
FROM (VALUES (1, 'error', TRUE, 1), (2, 'ignore', TRUE, 1), (3, 'append', TRUE, 2), (4, 'overwrite', TRUE, 1), (5, 'error', FALSE, 1))
     AS s(step_no, mode, succeeded, k), n
"""

# Lower median price per m² per department, commune (trimmed, upper-cased) and
# year, with the change on the previous year.
PROPERTY_COMMUNE_TREND_SQL = f"""
WITH {LAB_CTE},
y AS (
    SELECT code_departement, upper(trim(nom_commune)) AS commune, CAST(year(date_mutation) AS INT) AS year, COUNT(*) AS sales,
           CAST(quantile_disc(price_m2, 0.5) AS DOUBLE) AS median_price_m2
    FROM lab GROUP BY 1, 2, 3
)
SELECT a.code_departement, a.commune, a.year, a.sales, a.median_price_m2,
       {half("(a.median_price_m2 - b.median_price_m2) * 100.0::DOUBLE / b.median_price_m2", 1)} AS change_pct
FROM y a LEFT JOIN y b ON b.code_departement = a.code_departement AND b.commune = a.commune AND b.year = a.year - 1
"""

# Homes sold with those of their type sold within 1 km in the 365 days before.
PROPERTY_COMPARABLES_SQL = f"""
WITH {LAB_CTE},
homes AS (SELECT *, row_number() OVER () AS home, radians(latitude) AS lat, radians(longitude) AS lon FROM lab),
medians AS (
    SELECT h.home, COUNT(*) AS comparables, CAST(quantile_disc(o.price_m2, 0.5) AS DOUBLE) AS median_price_m2
    FROM homes h JOIN homes o ON o.type_local = h.type_local AND h.date_mutation - o.date_mutation BETWEEN 1 AND 365
    WHERE 2 * 6371 * asin(sqrt(sin((h.lat - o.lat) / 2) ** 2 + cos(h.lat) * cos(o.lat) * sin((h.lon - o.lon) / 2) ** 2)) <= 1
    GROUP BY h.home
)
SELECT date_mutation, code_departement, type_local, valeur_fonciere, surface_reelle_bati, longitude, latitude, price_m2,
       COALESCE(comparables, 0) AS comparables, median_price_m2,
       {half("100 * (price_m2 - median_price_m2) / median_price_m2", 1)} AS gap_pct
FROM homes LEFT JOIN medians USING (home)
"""
