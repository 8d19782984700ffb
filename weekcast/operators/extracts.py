"""Source extracts: filter and aggregate each raw feed to its natural grain.

These are the first step of every job. Each one filters on the date window
and brand spelling first, so the predicates reach the Parquet scan, and then
aggregates with a partial (map-side) aggregation before any shuffle. Group
keys are taken exactly as delivered and null keys form their own groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.config import NOT_RIVAL_SPELLINGS, OWN_BRAND_SPELLINGS, Bounds
from weekcast.functions.dates import week_floor

FURNITURE_COUNTERS = (
    "mobiliario_notebook", "mobiliario_tablet", "mobiliario_gaming", "mobiliario_multicategoria",
)
BRANDING_COUNTERS = (
    "cubre_sensores", "wall", "cajas_luz", "intervenciones",
    "columnas_branding_exhibicion", "columnas_branding", "glorificadores_marca",
)
SHELF_COLUMNS = ("gaming", "tablets", "notebooks", "desktops")
# Display-audit family -> exhibition column it feeds.
DISPLAY_FAMILY_COLUMN = {"NOTEBOOK": "notebooks", "TABLET": "tablets", "AIO": "desktops"}

_B = Bounds()


def null_safe_total(cols: Sequence[str]) -> Column:
    """Row total with null counted as 0."""
    total = F.coalesce(F.col(cols[0]), F.lit(0))
    for c in cols[1:]:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total


def own_brand(c: str) -> Column:
    """The own brand: exactly one of its accepted spellings."""
    return F.col(c).isin(*OWN_BRAND_SPELLINGS)


def rival_brand(c: str) -> Column:
    """Any non-null brand other than the own brand's spellings (and its trailing-space variant)."""
    return F.col(c).isNotNull() & ~F.col(c).isin(*NOT_RIVAL_SPELLINGS)


def own_sales_extract(sell_out: DataFrame, bounds: Bounds = _B) -> DataFrame:
    """Daily own sales per chain, store, raw family, subfamily and model."""
    return (
        sell_out.where(F.col("fecha") >= F.lit(bounds.date_from))
        .groupBy("fecha", "cadena", "nombre_pdv", "codigo_pdv_b2b", "categoria1", "cluster_pdv", "categoria4")
        .agg(F.sum(F.abs("vtas_unidades")).alias("units"), F.avg(F.abs("precio")).alias("avg_b2b_price"))
        .select(
            F.col("fecha").alias("date"), F.col("cadena").alias("chain"),
            F.col("nombre_pdv").alias("store_name"), F.col("codigo_pdv_b2b").alias("store_id"),
            F.col("categoria1").alias("family"), F.col("cluster_pdv").alias("subfamily"),
            F.col("categoria4").alias("product_model"), "units", "avg_b2b_price",
        )
    )


def own_sales_rows(sell_out: DataFrame, bounds: Bounds = _B) -> DataFrame:
    """The rows behind own_sales_extract under its column names, not grouped.

    For jobs that group by keys of their own: adding up daily totals first
    would shuffle nearly every row for nothing.
    """
    return sell_out.where(F.col("fecha") >= F.lit(bounds.date_from)).select(
        F.col("fecha").alias("date"), F.col("cadena").alias("chain"),
        F.col("nombre_pdv").alias("store_name"), F.col("codigo_pdv_b2b").alias("store_id"),
        F.col("categoria1").alias("family"), F.col("cluster_pdv").alias("subfamily"),
        F.col("categoria4").alias("product_model"),
        F.abs("vtas_unidades").alias("units"), F.abs("precio").alias("avg_b2b_price"),
    )


OWN_SALES_EXTRACT_SQL = """
SELECT fecha AS date, cadena AS chain, nombre_pdv AS store_name, codigo_pdv_b2b AS store_id,
       categoria1 AS family, cluster_pdv AS subfamily, categoria4 AS product_model,
       CAST(SUM(ABS(vtas_unidades)) AS DOUBLE) AS units,
       CAST(AVG(ABS(precio)) AS DOUBLE) AS avg_b2b_price
FROM sell_out WHERE fecha >= DATE '2019-01-07'
GROUP BY ALL
"""


def store_master(sell_out: DataFrame) -> DataFrame:
    """Distinct (chain, store name, store code) combinations of own sales."""
    return sell_out.select(
        F.col("cadena").alias("chain"), F.col("nombre_pdv").alias("store_name"),
        F.col("codigo_pdv_b2b").alias("store_id"),
    ).distinct()


STORE_MASTER_SQL = """
SELECT DISTINCT cadena AS chain, nombre_pdv AS store_name, codigo_pdv_b2b AS store_id FROM sell_out
"""


def own_prices_extract(price_survey: DataFrame, bounds: Bounds = _B) -> DataFrame:
    """Daily mean surveyed own-brand price per chain, store, raw family, subfamily and model."""
    return (
        price_survey.where(own_brand("marca") & (F.col("fecha") >= F.lit(bounds.date_from)))
        .groupBy("fecha", "cadena", "nombre_pdv", "codigo_pdv", "categoria2", "categoria", "modelo")
        .agg(F.avg("precio_final").alias("avg_price"))
        .select(
            F.col("fecha").alias("date"), F.col("cadena").alias("chain"),
            F.col("nombre_pdv").alias("store_name"), F.col("codigo_pdv").alias("store_id"),
            F.col("categoria2").alias("family"), F.col("categoria").alias("subfamily"),
            F.col("modelo").alias("product_model"), "avg_price",
        )
    )


OWN_PRICES_EXTRACT_SQL = """
SELECT fecha AS date, cadena AS chain, nombre_pdv AS store_name, codigo_pdv AS store_id,
       categoria2 AS family, categoria AS subfamily, modelo AS product_model,
       CAST(AVG(precio_final) AS DOUBLE) AS avg_price
FROM price_survey WHERE marca IN ('NORVIK', 'Norvik') AND fecha >= DATE '2019-01-07'
GROUP BY ALL
"""


def weekly_fx(fx_daily: DataFrame, bounds: Bounds = _B) -> DataFrame:
    """Mean exchange rate per Monday-start week, from the lower bound on."""
    return (
        fx_daily.select(week_floor("date").alias("week"), "price")
        .where(F.col("week") >= F.lit(bounds.date_from))
        .groupBy("week")
        .agg(F.avg("price").alias("fx_rate"))
    )


WEEKLY_FX_SQL = """
SELECT CAST(date_trunc('week', date) AS DATE) AS week, CAST(AVG(price) AS DOUBLE) AS fx_rate
FROM fx_daily WHERE CAST(date_trunc('week', date) AS DATE) >= DATE '2019-01-07'
GROUP BY 1
"""


def daily_staffing(staff_planning: DataFrame, bounds: Bounds = _B) -> DataFrame:
    """Planned promoter shifts per day and store code."""
    return (
        staff_planning.where(
            (F.col("fecha") >= F.lit(bounds.date_from)) & (F.col("fecha") < F.lit(bounds.date_until))
        )
        .groupBy("fecha", "codtienda")
        .agg(F.count(F.lit(1)).alias("staff_count"))
        .select(F.col("fecha").alias("date"), F.col("codtienda").alias("store_id"), "staff_count")
    )


DAILY_STAFFING_SQL = """
SELECT fecha AS date, codtienda AS store_id, CAST(COUNT(*) AS BIGINT) AS staff_count
FROM staff_planning WHERE fecha >= DATE '2019-01-07' AND fecha < DATE '2024-08-05'
GROUP BY ALL
"""


def _audit_extract(
    audit: DataFrame, counters: Sequence[str], out: str, own: bool, bounds: Bounds
) -> DataFrame:
    if own:
        cond = own_brand("nombre_marca") & (F.col("fecha") >= F.lit(bounds.date_from))
        keys = ["fecha", "codtienda"]
    else:
        cond = rival_brand("nombre_marca")
        keys = ["fecha", "nombre_marca", "codtienda"]
    cond = cond & (F.col("fecha") < F.lit(bounds.date_until))
    renames = {"fecha": "date", "nombre_marca": "brand", "codtienda": "store_id"}
    return (
        audit.where(cond)
        .groupBy(*keys)
        .agg(F.sum(null_safe_total(counters)).cast("long").alias(out))
        .select(*[F.col(k).alias(renames[k]) for k in keys], out)
    )


def own_furniture_extract(furniture_audit: DataFrame, bounds: Bounds = _B) -> DataFrame:
    """Own furniture pieces per audit day and store code."""
    return _audit_extract(furniture_audit, FURNITURE_COUNTERS, "furniture_count", True, bounds)


def own_branding_extract(branding_audit: DataFrame, bounds: Bounds = _B) -> DataFrame:
    """Own branding elements per audit day and store code."""
    return _audit_extract(branding_audit, BRANDING_COUNTERS, "branding_count", True, bounds)


def rival_furniture_extract(furniture_audit: DataFrame, bounds: Bounds = _B) -> DataFrame:
    """Furniture pieces per audit day, rival brand and store code."""
    return _audit_extract(furniture_audit, FURNITURE_COUNTERS, "furniture_count", False, bounds)


def rival_branding_extract(branding_audit: DataFrame, bounds: Bounds = _B) -> DataFrame:
    """Branding elements per audit day, rival brand and store code."""
    return _audit_extract(branding_audit, BRANDING_COUNTERS, "branding_count", False, bounds)


def _sum_expr(cols: Sequence[str]) -> str:
    return " + ".join(f"COALESCE({c}, 0)" for c in cols)


OWN_FURNITURE_EXTRACT_SQL = f"""
SELECT fecha AS date, codtienda AS store_id, CAST(SUM({_sum_expr(FURNITURE_COUNTERS)}) AS BIGINT) AS furniture_count
FROM furniture_audit
WHERE nombre_marca IN ('NORVIK', 'Norvik') AND fecha >= DATE '2019-01-07' AND fecha < DATE '2024-08-05'
GROUP BY ALL
"""

OWN_BRANDING_EXTRACT_SQL = f"""
SELECT fecha AS date, codtienda AS store_id, CAST(SUM({_sum_expr(BRANDING_COUNTERS)}) AS BIGINT) AS branding_count
FROM branding_audit
WHERE nombre_marca IN ('NORVIK', 'Norvik') AND fecha >= DATE '2019-01-07' AND fecha < DATE '2024-08-05'
GROUP BY ALL
"""

RIVAL_FURNITURE_EXTRACT_SQL = f"""
SELECT fecha AS date, nombre_marca AS brand, codtienda AS store_id,
       CAST(SUM({_sum_expr(FURNITURE_COUNTERS)}) AS BIGINT) AS furniture_count
FROM furniture_audit
WHERE nombre_marca IS NOT NULL AND nombre_marca NOT IN ('NORVIK', 'Norvik', 'NORVIK ')
  AND fecha < DATE '2024-08-05'
GROUP BY ALL
"""

RIVAL_BRANDING_EXTRACT_SQL = f"""
SELECT fecha AS date, nombre_marca AS brand, codtienda AS store_id,
       CAST(SUM({_sum_expr(BRANDING_COUNTERS)}) AS BIGINT) AS branding_count
FROM branding_audit
WHERE nombre_marca IS NOT NULL AND nombre_marca NOT IN ('NORVIK', 'Norvik', 'NORVIK ')
  AND fecha < DATE '2024-08-05'
GROUP BY ALL
"""


def _shelf_subtotals(
    shelf_audit: DataFrame,
    gaming_shelf_audit: DataFrame,
    display_audit: DataFrame,
    own: bool,
    bounds: Bounds,
) -> DataFrame:
    """Five zero-padded exhibition subtotals, distinct over their union.

    The rival side groups by an extra label (banner or typed store name) that
    is not selected, so equal subtotals of different labels collapse in the
    distinct. The display audit is scanned once and grouped by family.
    """
    if own:
        brand_cond = own_brand("nombre_marca") & (F.col("fecha") >= F.lit(bounds.date_from))
        base_keys = ["fecha", "codtienda"]
    else:
        brand_cond = rival_brand("nombre_marca")
        base_keys = ["fecha", "nombre_marca", "codtienda"]
    cond = brand_cond & (F.col("fecha") < F.lit(bounds.date_until))

    def padded(df: DataFrame, values: dict[str, Column]) -> DataFrame:
        return df.select(
            *base_keys, *[(values.get(c, F.lit(0).cast("long"))).cast("long").alias(c) for c in SHELF_COLUMNS]
        )

    def total(c: str) -> Column:
        return F.sum(F.coalesce(F.col(c), F.lit(0)))

    shelf_keys = base_keys if own else base_keys + ["bandeira"]
    shelf = shelf_audit.where(cond).groupBy(*shelf_keys).agg(
        total("tablets_exhibicion").alias("t"), total("notebooks_exhibicion").alias("n"),
        total("desktops_exhibicion").alias("d"),
    )
    shelf = padded(shelf, {"tablets": F.col("t"), "notebooks": F.col("n"), "desktops": F.col("d")})
    gaming = gaming_shelf_audit.where(cond).groupBy(*shelf_keys).agg(total("exhibiciones").alias("g"))
    gaming = padded(gaming, {"gaming": F.col("g")})
    display_keys = base_keys if own else base_keys + ["tienda"]
    display = (
        display_audit.where(cond & F.col("familia").isin(*DISPLAY_FAMILY_COLUMN))
        .groupBy(*display_keys, "familia")
        .agg(total("cantidad").alias("q"))
    )
    display = padded(
        display,
        {col: F.when(F.col("familia") == fam, F.col("q")).otherwise(F.lit(0)) for fam, col in DISPLAY_FAMILY_COLUMN.items()},
    )
    renames = {"fecha": "date", "nombre_marca": "brand", "codtienda": "store_id"}
    return (
        shelf.unionByName(gaming)
        .unionByName(display)
        .distinct()
        .select(*[F.col(k).alias(renames[k]) for k in base_keys], *SHELF_COLUMNS)
    )


def own_shelf_extract(
    shelf_audit: DataFrame, gaming_shelf_audit: DataFrame, display_audit: DataFrame, bounds: Bounds = _B
) -> DataFrame:
    """Own exhibition subtotals per day and store code."""
    return _shelf_subtotals(shelf_audit, gaming_shelf_audit, display_audit, True, bounds)


def rival_shelf_extract(
    shelf_audit: DataFrame, gaming_shelf_audit: DataFrame, display_audit: DataFrame, bounds: Bounds = _B
) -> DataFrame:
    """Rival exhibition subtotals per day, brand and store code."""
    return _shelf_subtotals(shelf_audit, gaming_shelf_audit, display_audit, False, bounds)


def _shelf_sql(own: bool) -> str:
    if own:
        where = "nombre_marca IN ('NORVIK', 'Norvik') AND fecha >= DATE '2019-01-07' AND fecha < DATE '2024-08-05'"
        keys, sel = "fecha, codtienda", "fecha AS date, codtienda AS store_id"
        lab_s, lab_d = "", ""
    else:
        where = "nombre_marca IS NOT NULL AND nombre_marca NOT IN ('NORVIK', 'Norvik', 'NORVIK ') AND fecha < DATE '2024-08-05'"
        keys, sel = "fecha, nombre_marca, codtienda", "fecha AS date, nombre_marca AS brand, codtienda AS store_id"
        lab_s, lab_d = ", bandeira", ", tienda"
    z = "CAST(0 AS BIGINT)"

    def s(c: str) -> str:
        return f"CAST(SUM(COALESCE({c}, 0)) AS BIGINT)"

    disp = []
    for fam, col in DISPLAY_FAMILY_COLUMN.items():
        vals = {c: (s("cantidad") if c == col else z) for c in SHELF_COLUMNS}
        disp.append(
            f"SELECT {sel}, {', '.join(f'{v} AS {c}' for c, v in vals.items())} FROM display_audit "
            f"WHERE {where} AND familia = '{fam}' GROUP BY {keys}{lab_d}"
        )
    parts = [
        f"SELECT {sel}, {z} AS gaming, {s('tablets_exhibicion')} AS tablets, {s('notebooks_exhibicion')} AS notebooks, "
        f"{s('desktops_exhibicion')} AS desktops FROM shelf_audit WHERE {where} GROUP BY {keys}{lab_s}",
        f"SELECT {sel}, {s('exhibiciones')} AS gaming, {z} AS tablets, {z} AS notebooks, {z} AS desktops "
        f"FROM gaming_shelf_audit WHERE {where} GROUP BY {keys}{lab_s}",
        *disp,
    ]
    return "\nUNION\n".join(parts)


OWN_SHELF_EXTRACT_SQL = _shelf_sql(True)
RIVAL_SHELF_EXTRACT_SQL = _shelf_sql(False)


def campaign_starts(campaign_calendar: DataFrame, bounds: Bounds = _B) -> DataFrame:
    """Campaign start days from the lower bound, repeats kept."""
    return campaign_calendar.where(F.col("start_date") >= F.lit(bounds.date_from)).select(
        "start_date", F.col("campana").alias("campaign")
    )


CAMPAIGN_STARTS_SQL = """
SELECT start_date, campana AS campaign FROM campaign_calendar WHERE start_date >= DATE '2019-01-07'
"""


def rival_sales_extract(market_sell_out: DataFrame, bounds: Bounds = _B) -> DataFrame:
    """Market sales of every non-own brand: units and mean per-row unit price."""
    return (
        market_sell_out.where((F.col("semana_dia") < F.lit(bounds.date_until)) & rival_brand("marca"))
        .groupBy("semana_dia", "marca", "retail", "sucursal", "codtienda", "familia", "sub_familia")
        .agg(
            F.sum(F.abs("unidades")).alias("units"),
            F.avg(F.try_divide(F.abs("venta"), F.abs("unidades"))).alias("avg_price"),
        )
        .select(
            F.col("semana_dia").alias("date"), F.col("marca").alias("brand"), F.col("retail").alias("chain"),
            F.col("sucursal").alias("store_name"), F.col("codtienda").alias("store_id"),
            F.col("familia").alias("family"), F.col("sub_familia").alias("subfamily"), "units", "avg_price",
        )
    )


RIVAL_SALES_EXTRACT_SQL = """
SELECT semana_dia AS date, marca AS brand, retail AS chain, sucursal AS store_name, codtienda AS store_id,
       familia AS family, sub_familia AS subfamily,
       CAST(SUM(ABS(unidades)) AS DOUBLE) AS units,
       CAST(AVG(ABS(venta) / NULLIF(ABS(unidades), 0)) AS DOUBLE) AS avg_price
FROM market_sell_out
WHERE semana_dia < DATE '2024-08-05' AND marca IS NOT NULL AND marca NOT IN ('NORVIK', 'Norvik', 'NORVIK ')
GROUP BY ALL
"""
