"""Raw categories and brands that no recode table knows.

Recoding is exact, so a new spelling turns into null and its rows drop out of
the panel and the forecasts without an error. This report lists such values
with the rows and units behind them, and the canonical value that was
probably meant.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.config import OWN_BRAND_SPELLINGS
from weekcast.functions.recode import BRAND_MAP, FAMILY_MAP, SUBFAMILY_MAP, recode, sql_recode

KNOWN_BRANDS = BRAND_MAP | {b: OWN_BRAND_SPELLINGS[0] for b in OWN_BRAND_SPELLINGS}

#: Per feed: its recoded columns with their recode tables, and its column of units, if any.
RECODED: dict[str, tuple[dict[str, Mapping[str, str]], str | None]] = {
    "sell_out": ({"categoria1": FAMILY_MAP, "cluster_pdv": SUBFAMILY_MAP}, "vtas_unidades"),
    "price_survey": ({"categoria2": FAMILY_MAP, "categoria": SUBFAMILY_MAP, "marca": KNOWN_BRANDS}, None),
    "market_sell_out": ({"familia": FAMILY_MAP, "sub_familia": SUBFAMILY_MAP, "marca": KNOWN_BRANDS}, "unidades"),
} | {
    audit: ({"nombre_marca": KNOWN_BRANDS}, None)
    for audit in ("furniture_audit", "branding_audit", "shelf_audit", "gaming_shelf_audit", "display_audit")
}


def _folded(mapping: Mapping[str, str]) -> dict[str, str]:
    return {raw.strip(" ").lower(): value for raw, value in mapping.items()}


def recode_gaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per feed, column and unknown raw value: its rows, its absolute units and the likely value.

    feeds maps names in RECODED to their raw tables. Each is scanned once.
    """
    parts = []
    for name, feed in feeds.items():
        columns, units = RECODED[name]
        values = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.when(recode(c, known).isNull(), F.col(c)).alias("raw_value"),
                    recode(F.lower(F.trim(F.col(c))), _folded(known)).alias("suggestion"),
                )
                for c, known in columns.items()
            ]
        )
        parts.append(
            feed.select(F.abs(F.col(units) if units else F.lit(None)).cast("double").alias("units"), F.explode(values).alias("v"))
            .where("v.raw_value is not null")
            .groupBy(F.lit(name).alias("table_name"), "v.column_name", "v.raw_value", "v.suggestion")
            .agg(F.count("*").alias("rows"), F.sum("units").alias("units"))
        )
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "raw_value", "rows", "units", "suggestion")


# Reference SQL (DuckDB): the same report, one query per recoded column.
RECODE_GAPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, '{c}' AS column_name, {c} AS raw_value, COUNT(*) AS rows,
       CAST({f'SUM(ABS({units}))' if units else 'NULL'} AS DOUBLE) AS units,
       {sql_recode(f"lower(trim({c}, ' '))", _folded(known))} AS suggestion
FROM {name} WHERE {c} IS NOT NULL AND {sql_recode(c, known)} IS NULL GROUP BY {c}"""
    for name, (columns, units) in RECODED.items()
    for c, known in columns.items()
)
