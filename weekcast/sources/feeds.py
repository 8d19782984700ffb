"""The eleven raw feeds, their declared schemas and a checked loader.

Each feed is read from ``{base_dir}/{name}.parquet`` and checked against its
declared schema: a missing column or a column of another type fails the
load instead of silently turning into nulls. Only the declared columns are
selected, so Parquet column pruning and filter pushdown still apply to every
query built on top.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _L, _F = T.StringType(), T.DoubleType(), T.LongType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_AUDIT_KEYS = (("fecha", _F), ("nombre_marca", _S), ("codtienda", _S))

FEED_SCHEMAS: dict[str, T.StructType] = {
    "sell_out": _schema(
        ("fecha", _F), ("cadena", _S), ("nombre_pdv", _S), ("codigo_pdv_b2b", _S),
        ("categoria1", _S), ("cluster_pdv", _S), ("categoria4", _S),
        ("vtas_unidades", _D), ("precio", _D), ("cargado_en", T.TimestampNTZType()),
    ),
    "market_sell_out": _schema(
        ("semana_dia", _F), ("marca", _S), ("retail", _S), ("sucursal", _S), ("codtienda", _S),
        ("familia", _S), ("sub_familia", _S), ("unidades", _D), ("venta", _D),
        ("cargado_en", T.TimestampNTZType()),
    ),
    "price_survey": _schema(
        ("fecha", _F), ("marca", _S), ("cadena", _S), ("nombre_pdv", _S), ("codigo_pdv", _S),
        ("categoria2", _S), ("categoria", _S), ("modelo", _S), ("precio_final", _D),
    ),
    "staff_planning": _schema(("fecha", _F), ("codtienda", _S)),
    "furniture_audit": _schema(
        *_AUDIT_KEYS, ("mobiliario_notebook", _L), ("mobiliario_tablet", _L),
        ("mobiliario_gaming", _L), ("mobiliario_multicategoria", _L),
    ),
    "branding_audit": _schema(
        *_AUDIT_KEYS, ("cubre_sensores", _L), ("wall", _L), ("cajas_luz", _L),
        ("intervenciones", _L), ("columnas_branding_exhibicion", _L),
        ("columnas_branding", _L), ("glorificadores_marca", _L),
    ),
    "shelf_audit": _schema(
        *_AUDIT_KEYS, ("bandeira", _S), ("tablets_exhibicion", _L),
        ("notebooks_exhibicion", _L), ("desktops_exhibicion", _L),
    ),
    "gaming_shelf_audit": _schema(*_AUDIT_KEYS, ("bandeira", _S), ("exhibiciones", _L)),
    "display_audit": _schema(*_AUDIT_KEYS, ("tienda", _S), ("familia", _S), ("cantidad", _L)),
    "fx_daily": _schema(("date", _F), ("price", _D)),
    "campaign_calendar": _schema(("start_date", _F), ("campana", _S)),
}

# Hand-kept lookup tables beside the feeds: not landed with them.
LOOKUP_SCHEMAS: dict[str, T.StructType] = {"chain_directory": _schema(("cadena", _S), ("tipo_cadena", _S))}


class FeedSchemaError(ValueError):
    """A feed lacks a declared column or delivers it with another type."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of feed or lookup table ``name`` or raise FeedSchemaError."""
    declared = (FEED_SCHEMAS | LOOKUP_SCHEMAS)[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name} is {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise FeedSchemaError(f"feed {name}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw feed from Parquet and check it against its declared schema."""
    return check_schema(spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet"), name)


class Feeds:
    """Lazily loaded, schema-checked raw feeds under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def get(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.base_dir, name)

    @cached_property
    def sell_out(self) -> DataFrame:
        return self.get("sell_out")

    @cached_property
    def market_sell_out(self) -> DataFrame:
        return self.get("market_sell_out")

    @cached_property
    def price_survey(self) -> DataFrame:
        return self.get("price_survey")

    @cached_property
    def staff_planning(self) -> DataFrame:
        return self.get("staff_planning")

    @cached_property
    def furniture_audit(self) -> DataFrame:
        return self.get("furniture_audit")

    @cached_property
    def branding_audit(self) -> DataFrame:
        return self.get("branding_audit")

    @cached_property
    def shelf_audit(self) -> DataFrame:
        return self.get("shelf_audit")

    @cached_property
    def gaming_shelf_audit(self) -> DataFrame:
        return self.get("gaming_shelf_audit")

    @cached_property
    def display_audit(self) -> DataFrame:
        return self.get("display_audit")

    @cached_property
    def fx_daily(self) -> DataFrame:
        return self.get("fx_daily")

    @cached_property
    def campaign_calendar(self) -> DataFrame:
        return self.get("campaign_calendar")

    @cached_property
    def chain_directory(self) -> DataFrame:
        return self.get("chain_directory")


def feed_profile(df: DataFrame, name: str) -> DataFrame:
    """One row: feed name, row count and number of null cells, in one scan."""
    nulls = [F.sum(F.col(c).isNull().cast("long")) for c in df.columns]
    total = nulls[0]
    for n in nulls[1:]:
        total = total + n
    return df.agg(F.count(F.lit(1)).alias("rows"), total.alias("null_cells")).select(
        F.lit(name).alias("table_name"),
        F.col("rows").cast("long"),
        F.coalesce(F.col("null_cells"), F.lit(0)).cast("long").alias("null_cells"),
    )


def feed_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and null-cell counts of every feed, each read with its declared schema."""
    feeds = Feeds(spark, base_dir)
    out = None
    for name in FEED_SCHEMAS:
        part = feed_profile(feeds.get(name), name)
        out = part if out is None else out.unionByName(part)
    return out


def land_feeds(spark: SparkSession, base_dir: str, target_dir: str) -> DataFrame:
    """Write every checked feed as a Parquet table under target_dir; return the report.

    The eleven writes are independent jobs and are submitted from parallel
    threads, so small feeds do not wait for the large ones.
    """
    feeds = Feeds(spark, base_dir)
    checked = {name: feeds.get(name) for name in FEED_SCHEMAS}

    def land(name: str) -> None:
        checked[name].write.mode("overwrite").parquet(f"{target_dir.rstrip('/')}/{name}.parquet")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(land, checked))
    return feed_load_report(spark, target_dir)
