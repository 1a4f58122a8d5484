"""Property-transfer analyses: typed CSV ingestion, the two cleaning presets,
funnels, medians per type and per department-year, partitioned layouts,
ORC round trips, save modes, one line per transfer and keyed upserts.

A transfer (``id_mutation``) spans one to eight lines; its price is repeated
on each line.  Both cleaning presets work on a ten-column projection that
leaves out the transfer id, so distinct transfers that look alike there
collapse into one row, as the presets intend.
"""

from __future__ import annotations

from urllib.parse import unquote

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidewater.functions.numeric import half_up
from tidewater.operators.aggregate import exact_quantiles
from tidewater.operators.clean import Order, Step, dedup, fill_missing, funnel, keep, keep_first
from tidewater.operators.layout import cached
from tidewater.operators.relational import lookup
from tidewater.sources import schemas
from tidewater.sources.io import load_table, read_csv, read_orc, read_parquet, write_table
from tidewater.workspace import checkpoint_root, fresh_dir, path_exists

KEPT = schemas.PROPERTY_KEPT

# Property types the sales analyses keep.
HOUSE_AND_FLAT = ["Appartement", "Maison"]

# Plausible price per square metre, in euros.
LAB_PRICE_M2 = (1000, 50000)
DEMO_PRICE_M2 = (500, 50000)

# Default constants for :func:`fill_defaults`.
FILL_DEFAULTS = {"nombre_pieces_principales": 0, "surface_terrain": 0.0, "nombre_lots": 0, "adresse_suffixe": ""}

# The clean rows: the ten kept columns plus the rounded price per square metre.
CLEAN_SCHEMA = StructType(
    [f for f in schemas.PROPERTY_MUTATIONS.fields if f.name in KEPT] + [StructField("price_m2", DoubleType(), True)]
)


def mutations(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "property_mutations")


def price_m2() -> F.Column:
    """Price per square metre rounded half up to whole euros."""
    return half_up(F.try_divide(F.col("valeur_fonciere"), F.col("surface_reelle_bati")), 0)


def lab_clean(df: DataFrame) -> DataFrame:
    """Lab preset: complete rows, distinct over the ten columns, valid values,
    1000 <= price per m² <= 50000 (rounded).  Adds ``price_m2``."""
    kept = df.select(*KEPT).na.drop(subset=["valeur_fonciere", "surface_reelle_bati", "type_local"])
    valid = keep(
        dedup(kept),
        F.col("valeur_fonciere") > 0,
        F.col("surface_reelle_bati") > 0,
        F.col("type_local").isin(HOUSE_AND_FLAT),
    ).withColumn("price_m2", price_m2())
    low, high = LAB_PRICE_M2
    return valid.where((F.col("price_m2") >= low) & (F.col("price_m2") <= high))


def demo_clean(df: DataFrame) -> DataFrame:
    """Demo preset: house or flat, price > 0, area > 9, distinct over the ten
    columns, 500 < price per m² < 50000 (rounded).  Adds ``price_m2``."""
    kept = keep(
        df.select(*KEPT),
        F.col("type_local").isin(HOUSE_AND_FLAT),
        F.col("valeur_fonciere") > 0,
        F.col("surface_reelle_bati") > 9,
    )
    low, high = DEMO_PRICE_M2
    priced = dedup(kept).withColumn("price_m2", price_m2())
    return priced.where((F.col("price_m2") > low) & (F.col("price_m2") < high))


def lab_funnel(df: DataFrame) -> DataFrame:
    """Rows kept and % dropped at each step of the lab preset, in one pass."""
    low, high = LAB_PRICE_M2
    pm2 = price_m2()
    steps = [
        Step("raw"),
        Step("complete", F.col("valeur_fonciere").isNotNull() & F.col("surface_reelle_bati").isNotNull() & F.col("type_local").isNotNull()),
        Step("distinct", distinct=True),
        Step("valid", (F.col("valeur_fonciere") > 0) & (F.col("surface_reelle_bati") > 0) & F.col("type_local").isin(HOUSE_AND_FLAT)),
        Step("plausible", (pm2 >= low) & (pm2 <= high)),
    ]
    out = funnel(df.select(*KEPT), steps)
    return out.select(F.col("step_no").cast("int"), "step", "rows", "dropped_pct")


def per_type_mean(clean_rows: DataFrame) -> DataFrame:
    """Sales and mean price per m² (whole euros) per property type."""
    return clean_rows.groupBy("type_local").agg(
        F.count(F.lit(1)).alias("sales"), half_up(F.avg("price_m2"), 0).alias("mean_price_m2")
    )


def per_type_median(clean_rows: DataFrame) -> DataFrame:
    """Sales and exact lower median price per m² per property type."""
    return lower_medians(clean_rows, ["type_local"])


def lower_medians(clean_rows: DataFrame, keys: list) -> DataFrame:
    """Sales and exact lower median price per m² per key group.

    The median comes from per-price counts, so a group holding most sales is
    never gathered in one task.
    """
    medians = exact_quantiles(clean_rows, keys, "price_m2", {"median_price_m2": 0.5}, method="lower", count_name="sales")
    return medians.withColumn("median_price_m2", F.col("median_price_m2").cast("double"))


def price_trend(df: DataFrame, area: str | list = "code_departement") -> DataFrame:
    """Lower median price per m² per area and year, with the % change on the
    same area's previous calendar year.

    ``area`` is one column (the department by default) or several, such as
    the department and a commune name.
    """
    keys = [area] if isinstance(area, str) else list(area)
    return _trend(lab_clean(df), keys)


def _trend(rows: DataFrame, keys: list) -> DataFrame:
    yearly = lower_medians(rows.withColumn("year", F.year("date_mutation")), keys + ["year"])
    prior = yearly.select(
        *[F.col(k).alias(f"_a{i}") for i, k in enumerate(keys)],
        (F.col("year") + 1).alias("_next"),
        F.col("median_price_m2").alias("_prev"),
    )
    out = lookup(yearly, prior, keys + ["year"], [f"_a{i}" for i in range(len(keys))] + ["_next"], how="left", null_safe=True)
    change = F.try_divide((F.col("median_price_m2") - F.col("_prev")) * F.lit(100.0), F.col("_prev"))
    return out.select(*keys, "year", "sales", "median_price_m2", half_up(change, 1).alias("change_pct"))


def commune_trend(df: DataFrame) -> DataFrame:
    """The price trend per commune: department code and the commune name
    trimmed and upper-cased, since the same commune is spelt with padding or
    in capitals."""
    rows = lab_clean(df).withColumn("commune", F.upper(F.trim(F.col("nom_commune"))))
    return _trend(rows, ["code_departement", "commune"])


def one_per_mutation(df: DataFrame) -> DataFrame:
    """One line per transfer: its largest built line (NULL areas last), ties by
    smallest parcel id, then smallest type (NULL last); ``lines`` counts its rows."""
    cols = ["id_mutation", "date_mutation", "valeur_fonciere", "id_parcelle", "type_local", "surface_reelle_bati", "code_departement"]
    order = [Order("surface_reelle_bati", descending=True), Order("id_parcelle"), Order("type_local")]
    return keep_first(df.select(*cols), ["id_mutation"], order, {"lines": F.count(F.lit(1))})


def fill_defaults(df: DataFrame, values: Mapping[str, object] | None = None) -> DataFrame:
    """Replace NULL in the listed columns with constants; everything else unchanged."""
    cols = ["id_mutation", "date_mutation", "type_local", "adresse_suffixe", "nombre_lots", "nombre_pieces_principales", "surface_terrain", "valeur_fonciere"]
    return fill_missing(df, dict(values or FILL_DEFAULTS)).select(*cols)


# --------------------------------------------------------------------------
# Layouts: ingestion, partitioned copies, ORC, save modes, upserts
# --------------------------------------------------------------------------


def ingest(spark: SparkSession, csv_path: str, dst: str) -> DataFrame:
    """Typed gzip CSV -> ten columns -> lab preset -> Parquet by month -> re-read.

    ``dst`` must not exist yet (as for every layer this module writes).

    The CSV is read with the full 40-column schema and codes as text.  After
    the write, the per-month counts read back must equal those written.
    Returns sales and mean price per m² per type from the re-read copy.
    """
    raw = read_csv(spark, csv_path, schemas.PROPERTY_MUTATIONS, date_format="yyyy-MM-dd", keep=KEPT)
    cleaned = lab_clean(raw).withColumn("month", F.date_format("date_mutation", "yyyy-MM"))
    with cached(cleaned) as rows:
        written = {r["month"]: r["n"] for r in rows.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
        write_table(rows, dst, "parquet", partition_by=["month"])
    back = read_parquet(spark, dst, StructType(CLEAN_SCHEMA.fields + [StructField("month", StringType(), True)]))
    reread = {r["month"]: r["n"] for r in back.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    if reread != written:
        raise RuntimeError("re-read month counts differ from the written counts")
    return per_type_mean(back)


def median_by_type(spark: SparkSession, df: DataFrame, dst: str) -> DataFrame:
    """Demo preset written by department, re-read with codes as text, medians per type."""
    write_table(demo_clean(df), dst, "parquet", partition_by=["code_departement"])
    return per_type_median(read_department_layout(spark, dst))


def read_department_layout(spark: SparkSession, path: str) -> DataFrame:
    """A department-partitioned clean layer with its declared schema (codes stay text)."""
    return read_parquet(spark, path, CLEAN_SCHEMA).select(*CLEAN_SCHEMA.names)


def read_department(spark: SparkSession, path: str, department: str = "75") -> DataFrame:
    """Only the rows of one department; only its partition folder is listed and read."""
    rows = read_department_layout(spark, path).where(F.col("code_departement") == F.lit(department))
    return rows.select(*CLEAN_SCHEMA.names)


def orc_roundtrip(spark: SparkSession, df: DataFrame, dst: str) -> DataFrame:
    """The lab-clean rows written as ORC and read back with the same schema."""
    write_table(lab_clean(df), dst, "orc")
    return read_orc(spark, dst, CLEAN_SCHEMA)


# The save modes exercised in turn, and whether each should succeed.
SAVE_MODE_STEPS = [("error", "errorifexists"), ("ignore", "ignore"), ("append", "append"), ("overwrite", "overwrite"), ("error", "errorifexists")]


def save_modes(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write the lab-clean ten columns to one fresh path under each save mode.

    Reports per step whether the write succeeded and the rows read back after.
    """
    checkpoint_root(spark)
    # Cleaned once; each write below reads the same rows.
    rows = lab_clean(df).select(*KEPT).checkpoint(eager=True)
    schema = StructType([f for f in CLEAN_SCHEMA.fields if f.name in KEPT])
    report = []
    for i, (label, mode) in enumerate(SAVE_MODE_STEPS, start=1):
        try:
            write_table(rows, path, "parquet", mode=mode)
            ok = True
        except Exception as err:
            if "already exists" not in str(err).lower() and "PATH_ALREADY_EXISTS" not in str(err):
                raise
            ok = False
        count = read_parquet(spark, path, schema).count() if path_exists(spark, path) else 0
        report.append((i, label, ok, count))
    return spark.createDataFrame(report, "step_no int, mode string, succeeded boolean, rows long")


def upsert(spark: SparkSession, path: str, changes: DataFrame, keys: list[str], partition_by: str, staging: str) -> DataFrame:
    """Apply keyed changes to a partitioned Parquet layer, rewriting only touched partitions.

    A partition is touched when a change lands in it or when a changed key
    currently lives in it (a key may move between partitions); NULL is a
    partition like any other.  The merged contents of the touched partitions
    (current rows minus changed keys, plus the changes) are first written to
    ``staging``, a new folder, and then swapped in with a dynamic partition
    overwrite; a touched partition left with no rows is overwritten by an empty
    file set.  The swap is not atomic.  Two changes for one key are an error.
    The layer is read with the schema of ``changes``, so partition values such
    as "01" stay text.  Returns the layer read back.
    """
    schema = changes.schema
    if not changes.groupBy(*keys).count().where("count > 1").isEmpty():
        raise ValueError(f"several changes for one key ({', '.join(keys)})")
    current = read_parquet(spark, path, schema)
    change_keys = changes.select(*keys)
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    moved_from = current.select(*keys, partition_by, folder.alias("_folder")).join(change_keys, keys, "left_semi")
    # One row per partition: bounded by the layer's partition count.
    left = {r[0]: unquote(r[1]) for r in moved_from.select(partition_by, "_folder").distinct().collect()}
    touched = changes.select(partition_by).union(moved_from.select(partition_by)).distinct().withColumnRenamed(partition_by, "_touched")
    rest = current.join(touched, F.col(partition_by).eqNullSafe(F.col("_touched")), "left_semi").join(change_keys, keys, "left_anti")
    merged = rest.select(*schema.names).unionByName(changes.select(*schema.names))
    write_table(merged, staging, "parquet", mode="errorifexists", partition_by=[partition_by])
    staged = read_parquet(spark, staging, schema)
    present = {r[0] for r in staged.select(partition_by).distinct().collect()}
    swap = staged.hint("rebalance", partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    swap.partitionBy(partition_by).parquet(path)
    data_schema = StructType([f for f in schema.fields if f.name != partition_by])
    for value in left.keys() - present:
        write_table(spark.createDataFrame([], data_schema), left[value], "parquet", mode="overwrite")
    return read_parquet(spark, path, schema).select(*schema.names)


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------


def run_cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    return lab_funnel(mutations(spark, root))


def run_median_price(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    return median_by_type(spark, mutations(spark, root), dst or fresh_dir(spark, "property-by-department"))


def run_price_trend(spark: SparkSession, root: str) -> DataFrame:
    return price_trend(mutations(spark, root))


def run_commune_trend(spark: SparkSession, root: str) -> DataFrame:
    return commune_trend(mutations(spark, root))


def run_one_per_mutation(spark: SparkSession, root: str) -> DataFrame:
    return one_per_mutation(mutations(spark, root))


def run_fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    return fill_defaults(mutations(spark, root))


def run_orc_roundtrip(spark: SparkSession, root: str, dst: str | None = None) -> DataFrame:
    return orc_roundtrip(spark, mutations(spark, root), dst or fresh_dir(spark, "property-orc"))


def run_save_modes(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    return save_modes(spark, mutations(spark, root), path or fresh_dir(spark, "property-save-modes"))
