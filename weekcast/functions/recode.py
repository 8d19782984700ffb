"""Exact-match recode tables for families, subfamilies and brands.

Values are compared exactly: no trimming and no case folding, so stray
spellings such as 'Notebook' or 'NOTEBOOK ' map to null. Tables are small
literal maps, evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekcast.config import TRACKED_RIVALS

# Raw family -> canonical family.
FAMILY_MAP: dict[str, str] = {
    "NOTEBOOK": "NOTEBOOK",
    "TABLET": "TABLET",
    "DT - AIO": "DT - AIO",
    "AIO": "DT - AIO",
    "ACCESORIO": "OTROS",
    "GAMING CONSOLE": "OTROS",
    "WORKSTATION": "OTROS",
    "DT - TOWER": "OTROS",
    "Liquidación": "OTROS",
}

# Raw subfamily (after placeholder repair) -> canonical subfamily.
SUBFAMILY_MAP: dict[str, str] = {
    "Portafolio NB": "PORTAFOLIO NB",
    "Portafolio TB": "PORTAFOLIO TB",
    "Gaming": "GAMING",
    "2 en 1": "2_en_1",
    "2 EN 1": "2_en_1",
    "PHABLET": "PHABLET",
    "AIO": "AIO",
    "PRO SERIES": "PRO SERIES",
    "SLIM": "SLIM",
    "TAB PLUS": "TAB PLUS",
    "-": "OTROS",
    "0": "OTROS",
    "WORKSTATION PRO": "OTROS",
    "Liquidación": "OTROS",
    "ACCESORIO": "OTROS",
    "OTROS": "OTROS",
}

# Rival brand spellings -> canonical brand; only the exact upper-case names.
BRAND_MAP: dict[str, str] = {b: b for b in TRACKED_RIVALS}

# Subfamily placeholder repair: (placeholder, raw family) -> raw subfamily.
PLACEHOLDER_RULES: tuple[tuple[str, str, str], ...] = (
    ("-", "NOTEBOOK", "Portafolio NB"),
    ("-", "TABLET", "Portafolio TB"),
    ("-", "DT - TOWER", "OTROS"),
    ("-", "ACCESORIO", "OTROS"),
    ("0", "NOTEBOOK", "Portafolio NB"),
    ("0", "TABLET", "Portafolio TB"),
    ("0", "DT - AIO", "AIO"),
    ("0", "ACCESORIO", "OTROS"),
)

# Campaign name -> ordinal used by the demand-driver correlation.
CAMPAIGN_ORDINAL: dict[str, int] = {
    "Regular": 1,
    "Back To School": 2,
    "Cyber Week": 3,
    "Cyber Wow": 4,
    "Cyber Days": 5,
    "Black Week": 6,
    "Fiestas Navideñas": 7,
}


def recode(c: Column | str, mapping: Mapping[str, object]) -> Column:
    """Exact-match lookup; unmapped values and null give null."""
    c = F.col(c) if isinstance(c, str) else c
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def repair_placeholder(
    sub: Column | str,
    family: Column | str,
    rules: Sequence[tuple[str, str, str]] = PLACEHOLDER_RULES,
) -> Column:
    """Replace a placeholder subfamily by a default chosen by the raw family."""
    sub = F.col(sub) if isinstance(sub, str) else sub
    family = F.col(family) if isinstance(family, str) else family
    out = None
    for placeholder, fam, value in rules:
        cond = (sub == F.lit(placeholder)) & (family == F.lit(fam))
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return sub if out is None else out.otherwise(sub)


def campaign_flag(c: Column | str) -> Column:
    """0 for no campaign or 'Regular', else 1."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | (c == "Regular"), F.lit(0)).otherwise(F.lit(1)).cast("int")


def _sql_text(v: object) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


def sql_recode(expr: str, mapping: Mapping[str, object]) -> str:
    """The SQL CASE form of ``recode``, for reference queries."""
    whens = " ".join(f"WHEN {expr} = {_sql_text(k)} THEN {_sql_text(v)}" for k, v in mapping.items())
    return f"(CASE {whens} ELSE NULL END)"


def sql_repair_placeholder(sub: str, family: str, rules: Sequence[tuple[str, str, str]] = PLACEHOLDER_RULES) -> str:
    """The SQL CASE form of ``repair_placeholder``."""
    whens = " ".join(
        f"WHEN {sub} = {_sql_text(p)} AND {family} = {_sql_text(f)} THEN {_sql_text(v)}" for p, f, v in rules
    )
    return f"(CASE {whens} ELSE {sub} END)"
