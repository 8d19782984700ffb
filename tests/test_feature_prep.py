"""The modelling table and the forecast panel against pandas rebuilds from the same retail panel."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from weekcast.config import EXCLUDED_CHAINS
from weekcast.plans import feeds, prep
from weekcast.session import ensure_checkpoint_dir, stage
from weekcast.sources.sinks import output_root

KEYS = ["week", "chain", "store_name", "product_model", "series_key"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def panel(request, spark, data_root):
    """(folder, retail panel)"""
    folder = f"{data_root}/{request.param}"
    return folder, stage(feeds.retail_panel(spark, folder))


def rebuilt(panel, types):
    p = panel.copy()
    measures = [c for c in p.columns if p[c].dtype == float or c.endswith("_count")]
    p[measures] = p[measures].astype(float).replace([np.inf, -np.inf], np.nan)
    p["year"] = pd.to_datetime(p["week"]).dt.year
    groups = p.groupby(["store_id", "year"])
    for c in measures:
        mean, share = groups[c].transform("mean"), groups[c].transform("count") / groups["week"].transform("size")
        p[c] = p[c].where(p[c].notna() | ~(share >= 0.4), mean)
    p["chain_type"] = p["chain"].map(dict(types))
    for name in ("campaign", "chain_type"):
        values = sorted(p[name].dropna().unique())
        p[f"{name}_code"] = p[name].map({v: i for i, v in enumerate(values)}).fillna(len(values)).astype(int)
    p["series_key"] = p["store_id"] + "_" + p["family"] + "_" + p["subfamily"]
    p = p.dropna(subset=["units", "KESTREL_units", "ORBANA_units", "VALTEC_units"])
    p = p[p.groupby("series_key")["week"].transform("size") > 100]
    p["split"] = np.where(p["year"] == 2024, "test", "train")
    return p[p["year"].between(2019, 2024)], measures


def test_modelling_table_equals_a_pandas_rebuild(spark, panel, monkeypatch):
    folder, rows = panel
    monkeypatch.setattr(prep, "retail_panel", lambda *_: rows)
    got = prep.feature_prep(spark, folder)
    assert got.columns[:8] == ["week", "year", "chain", "store_name", "product_model", "series_key", "campaign_code", "chain_type_code"]
    assert len(got.columns) == 52 and got.columns[-1] == "split"
    types = spark.read.parquet(f"{folder}/chain_directory.parquet").collect()
    want, measures = rebuilt(rows.toPandas(), [tuple(r) for r in types])
    got, order = got.toPandas(), [*KEYS, "units", "avg_price"]
    assert len(got) == len(want) > 0
    got, want = (x.sort_values(order, na_position="first", ignore_index=True) for x in (got, want))
    for c in [*KEYS, "year", "campaign_code", "chain_type_code", "split"]:
        assert got[c].astype(object).where(got[c].notna(), None).tolist() == want[c].astype(object).where(want[c].notna(), None).tolist(), c
    assert np.allclose(got[measures].astype(float), want[measures], equal_nan=True)
    written = {t: spark.read.parquet(f"{output_root(spark)}/{t}").count() for t in ("training_rows", "test_rows")}
    assert written == {"training_rows": (got["split"] == "train").sum(), "test_rows": (got["split"] == "test").sum()}


def test_forecast_panel_equals_a_pandas_rebuild(spark, panel, monkeypatch):
    folder, rows = panel
    monkeypatch.setattr(prep, "retail_panel", lambda *_: rows)
    got = prep.forecast_panel(spark, folder)
    rows = prep.ordered_panel(rows)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in rows.schema]
    p = rows.toPandas()
    share = {c: (p[c].notna() & (p[c] != "")).mean() for c in p.columns}
    kept = [c for c in p.columns if share[c] > 0.8 or c in prep.FORECAST_COLUMNS]
    assert spark.read.parquet(f"{output_root(spark)}/forecast_panel").columns == kept and len(kept) < len(p.columns)
    scope = p["week"].ge(dt.date(2021, 1, 1)) & p["family"].notna() & ~p["family"].fillna("").str.contains("OTROS")
    p = p[scope & ~p["chain"].isin(EXCLUDED_CHAINS)]
    assert got.count() == len(p)
    totals = got.agg(*[F.sum(c).alias(c) for c in p.columns if c == "units" or c.endswith("_units")]).first().asDict()
    for c, total in totals.items():
        assert total == (pytest.approx(p[c].sum()) if c in kept else None)


def test_only_complete_rows_of_the_panel_are_copied(spark, panel, monkeypatch):
    folder, rows = panel
    copied = []

    def counted(df):
        copied.append(stage(df))
        return copied[-1]

    monkeypatch.setattr(prep, "stage", counted)
    types = spark.read.parquet(f"{folder}/chain_directory.parquet")
    prep.modelling_table(rows, types)
    assert copied
    for copy in copied:
        assert copy.count() == copy.dropna(subset=["units", *[f"{b}_units" for b in prep.REQUIRED_RIVALS]]).count() < rows.count()


def test_the_forecast_panel_is_written_without_further_copies(spark, panel, monkeypatch):
    folder, rows = panel
    monkeypatch.setattr(prep, "retail_panel", lambda *_: rows)
    kept = Path(urlparse(ensure_checkpoint_dir(spark)).path)
    before = {p for p in kept.rglob("*") if p.is_dir()}
    assert not prep.forecast_panel(spark, folder).isEmpty()
    assert not {p for p in kept.rglob("*") if p.is_dir()} - before
