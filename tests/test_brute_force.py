"""The family-series preparation, the naive-forecaster scoring and the three
seasonal decompositions, rebuilt row by row with pandas and NumPy from the
raw Parquet feeds and compared with the Spark jobs on the regular table set
and on the odd set (nulls, repeated rows, repeated keys)."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from weekcast.config import EXCLUDED_CHAINS
from weekcast.functions.recode import FAMILY_MAP, PLACEHOLDER_RULES, SUBFAMILY_MAP
from weekcast.plans import forecasting, series

EPS = 2.220446049250313e-16


def monday(d: pd.Series) -> pd.Series:
    d = pd.to_datetime(d)
    return (d - pd.to_timedelta(d.dt.weekday, unit="D")).dt.date


def not_a_knot_spline_dense(x: np.ndarray, y: np.ndarray, xs: np.ndarray) -> np.ndarray:
    """Not-a-knot cubic spline by a dense solve for the piecewise coefficients."""
    n = len(x)
    m = n - 1
    a = np.zeros((4 * m, 4 * m))
    b = np.zeros(4 * m)
    r = 0
    for i in range(m):
        for xv, yv in ((x[i], y[i]), (x[i + 1], y[i + 1])):
            a[r, 4 * i:4 * i + 4] = [1, xv, xv ** 2, xv ** 3]
            b[r] = yv
            r += 1
    for i in range(m - 1):
        xv = x[i + 1]
        a[r, 4 * i:4 * i + 4] = [0, 1, 2 * xv, 3 * xv ** 2]
        a[r, 4 * i + 4:4 * i + 8] = [0, -1, -2 * xv, -3 * xv ** 2]
        r += 1
        a[r, 4 * i:4 * i + 4] = [0, 0, 2, 6 * xv]
        a[r, 4 * i + 4:4 * i + 8] = [0, 0, -2, -6 * xv]
        r += 1
    # not-a-knot: equal third derivatives across the second and the second-to-last knot
    a[r, 3], a[r, 7] = 6, -6
    r += 1
    a[r, 4 * (m - 2) + 3], a[r, 4 * (m - 1) + 3] = 6, -6
    coef = np.linalg.solve(a, b)
    seg = np.clip(np.searchsorted(x, xs, side="right") - 1, 0, m - 1)
    c = coef.reshape(m, 4)[seg]
    return c[:, 0] + c[:, 1] * xs + c[:, 2] * xs ** 2 + c[:, 3] * xs ** 3


def prepared_by_hand(base: str) -> pd.DataFrame:
    so = pd.read_parquet(f"{base}/sell_out.parquet")
    so = so[pd.to_datetime(so["fecha"]) >= pd.Timestamp("2019-01-07")]
    keys = ["fecha", "cadena", "nombre_pdv", "codigo_pdv_b2b", "categoria1", "cluster_pdv", "categoria4"]
    so = so.assign(u=so["vtas_unidades"].abs())
    ext = so.groupby(keys, dropna=False).agg(units=("u", lambda s: s.sum(min_count=1))).reset_index()
    sub = ext["cluster_pdv"].copy()
    for ph, fam, val in PLACEHOLDER_RULES:
        sub[(ext["cluster_pdv"] == ph) & (ext["categoria1"] == fam)] = val
    ext["family"] = ext["categoria1"].map(FAMILY_MAP)
    ext["subfamily"] = sub.map(SUBFAMILY_MAP)
    ext["week"] = monday(ext["fecha"])
    chain_ok = ext["cadena"].isna() | ~ext["cadena"].isin(EXCLUDED_CHAINS)
    fam_ok = ext["family"].notna() & ~ext["family"].fillna("").str.contains("OTROS")
    sc = ext[(ext["week"] >= dt.date(2021, 1, 1)) & fam_ok & chain_ok]
    rolled = sc.groupby(["week", "family"])["units"].sum(min_count=0).reset_index()

    fx = pd.read_parquet(f"{base}/fx_daily.parquet")
    fx["week"] = monday(fx["date"])
    fxw = fx[fx["week"] >= dt.date(2019, 1, 7)].groupby("week")["price"].mean().rename("fx_rate").reset_index()
    cc = pd.read_parquet(f"{base}/campaign_calendar.parquet")
    cc = cc[pd.to_datetime(cc["start_date"]) >= pd.Timestamp("2019-01-07")]
    rows = []
    for _, r in cc.iterrows():
        for k in range(6):
            d = pd.Timestamp(r["start_date"]) - pd.DateOffset(years=k)
            nxt = d + pd.Timedelta(days=7 - d.weekday())
            rows.append((nxt.date(), k, r["campana"]))
    camp = pd.DataFrame(rows, columns=["week", "k", "campaign"]).sort_values(["week", "k", "campaign"])
    camp = camp.groupby("week").first().reset_index()[["week", "campaign"]]

    weeks = sorted(rolled["week"].unique())
    fams = sorted(rolled["family"].unique())
    grid = pd.MultiIndex.from_product([fams, weeks], names=["family", "week"]).to_frame(index=False)
    grid = grid.merge(rolled, on=["family", "week"], how="left")
    grid = grid.merge(fxw, on="week", how="left").merge(camp, on="week", how="left")
    latest = max(weeks)
    out = []
    for fam, g in grid.groupby("family"):
        g = g.sort_values("week").reset_index(drop=True)
        n = len(g)
        nulls = g["units"].isna().sum() / n
        zeros = (g["units"] == 0).sum() / n
        if not (nulls <= 0.10 and zeros < 0.40 and (g["week"] == latest).any()):
            continue
        v = g["units"].to_numpy(dtype=float)
        known = np.flatnonzero(~np.isnan(v))
        if len(known) >= 4:
            gaps = np.flatnonzero(np.isnan(v))
            gaps = gaps[(gaps > known[0]) & (gaps < known[-1])]
            if len(gaps):
                v[gaps] = not_a_knot_spline_dense(known.astype(float), v[known], gaps.astype(float))
        y = np.rint(np.abs(np.nan_to_num(v, nan=0.0))).astype(np.int64)
        pos = np.flatnonzero(y > 0)
        if len(pos) == 0:
            continue
        g = g.iloc[pos[0]:].reset_index(drop=True).assign(y=y[pos[0]:])
        ys = g["y"].astype(float)
        roll_mean = ys.rolling(12, min_periods=1).mean()
        roll_sd = ys.rolling(12, min_periods=1).std()
        g["is_peak"] = ((ys - roll_mean).abs() > 2 * roll_sd).astype(int)
        seas = []
        for t in range(len(ys)):
            frame = ys.iloc[max(0, t - 23):t - 11] if t >= 12 else ys.iloc[0:0]
            if t <= 12 or len(frame) < 2:
                seas.append(0)
            else:
                seas.append(int(abs(ys.iloc[t] - frame.mean()) > 1.5 * frame.std()))
        g["seasonal_peak"] = seas
        d = ys.diff().abs()
        lim = d.mean() + 1.5 * d.std()
        g["derivative_peak"] = (d > lim).astype(int)
        g["campaign_flag"] = (~(g["campaign"].isna() | (g["campaign"] == "Regular"))).astype(int)
        g["fx_rate"] = g["fx_rate"].ffill()
        g["split"] = ["test" if i >= len(g) - 8 else "train" for i in range(len(g))]
        g["series_id"] = fam
        out.append(g)
    return pd.concat(out, ignore_index=True).rename(columns={"week": "ds"})


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} table set")
    return path


@pytest.fixture(scope="module")
def by_hand(base):
    return prepared_by_hand(base)


def test_prepare_series_matches_by_hand(spark, base, by_hand):
    got = pd.DataFrame([r.asDict() for r in series.prepare_series(spark, base).collect()])
    cols = ["series_id", "ds", "y", "campaign_flag", "is_peak", "seasonal_peak", "derivative_peak", "split"]
    left = got[cols].sort_values(["series_id", "ds"]).reset_index(drop=True)
    right = by_hand[cols].sort_values(["series_id", "ds"]).reset_index(drop=True)
    assert len(left) == len(right) > 0
    pd.testing.assert_frame_equal(left, right, check_dtype=False)
    fx_left = got.sort_values(["series_id", "ds"])["fx_rate"].to_numpy(dtype=float)
    fx_right = by_hand.sort_values(["series_id", "ds"])["fx_rate"].to_numpy(dtype=float)
    np.testing.assert_allclose(fx_left, fx_right, rtol=1e-9, equal_nan=True)


def test_naive_scoring_matches_by_hand(spark, base, by_hand):
    raws = []
    for sid, g in by_hand.groupby("series_id"):
        g = g.sort_values("ds").reset_index(drop=True)
        train = g[g["split"] == "train"]["y"].astype(float)
        for i in g.index[g["split"] == "test"]:
            preds = {"last": train.iloc[-1], "mean3": train.iloc[-3:].mean(), "seasonal12": g["y"].iloc[i - 12]}
            for m, p in preds.items():
                raws.append((sid, m, g["ds"].iloc[i], int(g["y"].iloc[i]), float(p)))
    raw = pd.DataFrame(raws, columns=["series_id", "model", "ds", "actual", "raw"])
    raw["prediction"] = np.abs(np.rint(raw["raw"])).astype(int)
    raw["error_pct"] = np.where(
        raw["actual"] == 0, raw["prediction"] * 100.0,
        np.rint(100.0 * (raw["prediction"] - raw["actual"]) / raw["actual"].replace(0, 1) * 100) / 100,
    )
    errs = pd.DataFrame([r.asDict() for r in forecasting.prediction_errors(spark, base).collect()])
    merged = errs.merge(raw, on=["series_id", "model", "ds"], suffixes=("", "_hand"))
    assert len(merged) == len(raw) == len(errs)
    assert (merged["prediction"] == merged["prediction_hand"]).all()
    np.testing.assert_allclose(merged["error_pct"], merged["error_pct_hand"], atol=1e-9)

    err = (raw["raw"] - raw["actual"]).abs()
    raw["ae"], raw["ape"] = err, err / np.maximum(raw["actual"].abs(), EPS)
    hand = raw.groupby(["series_id", "model"]).agg(mae=("ae", "mean"), mape=("ape", "mean")).reset_index()
    metrics = pd.DataFrame([r.asDict() for r in forecasting.forecast_metrics(spark, base).collect()])
    m = metrics.merge(hand, on=["series_id", "model"], suffixes=("", "_hand"))
    assert len(m) == len(hand)
    np.testing.assert_allclose(m["mae"], m["mae_hand"], rtol=1e-9)
    np.testing.assert_allclose(m["mape"], m["mape_hand"], rtol=1e-9)

    first4 = raw.sort_values("ds").groupby(["series_id", "model"]).head(4)
    scores = first4.assign(a=first4["error_pct"].abs()).groupby(["series_id", "model"])["a"].mean().reset_index()
    order = {"last": 0, "mean3": 1, "seasonal12": 2}
    scores["o"] = scores["model"].map(order)
    win = scores.sort_values(["series_id", "a", "o"]).groupby("series_id").first().reset_index()
    best = {r.series_id: (r.model, r.score) for r in forecasting.best_model(spark, base).collect()}
    assert {r.series_id: (r.model, pytest.approx(r.a)) for r in win.itertuples()} == best


def weekly_by_key(base: str, kind: str, since: str) -> pd.DataFrame:
    so = pd.read_parquet(f"{base}/sell_out.parquet")
    so = so[pd.to_datetime(so["fecha"]) >= pd.Timestamp(since)].copy()
    so["ds"] = monday(so["fecha"])
    fam = so["categoria1"].map(FAMILY_MAP)
    if kind == "family":
        so["series_id"] = fam
    elif kind == "subfamily":
        sub = so["cluster_pdv"].copy()
        for ph, f, val in PLACEHOLDER_RULES:
            sub[(so["cluster_pdv"] == ph) & (so["categoria1"] == f)] = val
        so["series_id"] = sub.map(SUBFAMILY_MAP)
    else:
        so["series_id"] = np.where(so["cadena"].notna() & fam.notna(), so["cadena"].astype(str) + "_" + fam.astype(str), None)
    so = so[so["series_id"].notna()]
    so["u"] = so["vtas_unidades"].abs()
    return so.groupby(["series_id", "ds"])["u"].sum(min_count=1).rename("y").reset_index()


def decompose_by_hand(base: str, kind: str, since: str = "2019-01-07") -> pd.DataFrame:
    weekly = weekly_by_key(base, kind, since)
    weeks = sorted(weekly["ds"].unique())
    out = []
    for sid, g in weekly.groupby("series_id"):
        if kind != "chain_family":
            g = pd.DataFrame({"ds": weeks}).merge(g[["ds", "y"]], on="ds", how="left")
        g = g.sort_values("ds").reset_index(drop=True)
        if g["y"].isna().sum() / len(weeks) > 0.10:
            continue
        v = g["y"].to_numpy(dtype=float)
        known = np.flatnonzero(~np.isnan(v))
        if len(known) >= 4:
            gaps = np.flatnonzero(np.isnan(v))
            gaps = gaps[(gaps > known[0]) & (gaps < known[-1])]
            if len(gaps):
                v[gaps] = not_a_knot_spline_dense(known.astype(float), v[known], gaps.astype(float))
        y = pd.Series(v).bfill().ffill().to_numpy()
        if len(y) < 24 or np.isnan(y).any() or (y <= 0).any():
            continue
        trend, seas, resid, seas_m, resid_m = numpy_decompose_full(y)
        out.append(pd.DataFrame({
            "series_id": sid, "ds": g["ds"], "observed_add": y, "trend_add": trend, "seasonal_add": seas,
            "residual_add": resid, "seasonal_mul": seas_m, "residual_mul": resid_m,
        }))
    return pd.concat(out, ignore_index=True)


def numpy_decompose_full(y, period=12):
    n = len(y)
    w = np.r_[0.5, np.ones(period - 1), 0.5] / period
    trend = np.full(n, np.nan)
    half = period // 2
    for t in range(half, n - half):
        trend[t] = np.dot(w, y[t - half:t + half + 1])
    phase = np.array([np.nanmean((y - trend)[p::period]) for p in range(period)])
    seas = (phase - phase.mean())[np.arange(n) % period]
    phm = np.array([np.nanmean((y / trend)[p::period]) for p in range(period)])
    seas_m = (phm / phm.mean())[np.arange(n) % period]
    return trend, seas, y - trend - seas, seas_m, y / (trend * seas_m)


@pytest.mark.parametrize("kind", ["family", "subfamily", "chain_family"])
def test_decomposition_matches_by_hand(spark, base, kind):
    from weekcast.plans import insights

    job = {"family": insights.family_decomposition, "subfamily": insights.subfamily_decomposition,
           "chain_family": insights.chain_family_decomposition}[kind]
    got = pd.DataFrame([r.asDict() for r in job(spark, base).collect()]).sort_values(["series_id", "ds"])
    exp = decompose_by_hand(base, kind).sort_values(["series_id", "ds"])
    assert len(got) == len(exp) > 0
    assert list(got["series_id"]) == list(exp["series_id"]) and list(got["ds"]) == list(exp["ds"])
    for c in ("observed_add", "trend_add", "seasonal_add", "residual_add", "seasonal_mul", "residual_mul"):
        np.testing.assert_allclose(got[c].to_numpy(dtype=float), exp[c].to_numpy(dtype=float),
                                   rtol=1e-7, atol=1e-7, equal_nan=True, err_msg=c)


def features_by_hand(by_hand: pd.DataFrame) -> pd.DataFrame:
    out = []
    for sid, g in by_hand.groupby("series_id"):
        g = g.sort_values("ds").reset_index(drop=True).copy()
        y = g["y"].astype(float)
        g["d"] = y - y.shift(1) - y.shift(12) + y.shift(13)
        train_d = g.loc[g["split"] == "train", "d"].dropna()
        mean, sd = train_d.mean(), train_d.std(ddof=0)
        sd = 1.0 if not np.isfinite(sd) or sd == 0 else sd
        g["z"] = (g["d"] - mean) / sd
        z = g["z"]
        for k in (1, 2, 3, 6, 12, 16):
            g[f"lag{k}"] = z.shift(k)
        r = pd.concat([z.shift(1), z.shift(2), z.shift(3)], axis=1)
        g["roll_mean3"], g["roll_std3"] = r.mean(axis=1, skipna=False), r.std(axis=1, ddof=1, skipna=False)
        g["seas_mean"] = pd.concat([z.shift(6), z.shift(12), z.shift(18)], axis=1).mean(axis=1, skipna=False)
        g["seas_max"] = pd.concat([z.shift(12), z.shift(24), z.shift(36)], axis=1).max(axis=1, skipna=False)
        g["ewm"] = z.shift(48).ewm(alpha=0.3, adjust=False).mean().where(z.shift(48).notna().cumsum() > 0)
        ds = pd.to_datetime(g["ds"])
        g["week_of_year"], g["month"] = ds.dt.isocalendar().week.astype(int), ds.dt.month
        g["quarter"], g["year"] = ds.dt.quarter, ds.dt.year
        out.append(g)
    return pd.concat(out, ignore_index=True)


def test_difference_standardize_and_training_matrix_match_by_hand(spark, base, by_hand):
    feats = features_by_hand(by_hand)
    got = pd.DataFrame([r.asDict() for r in forecasting.difference_standardize(spark, base).collect()])
    m = got.merge(feats, on=["series_id", "ds"], suffixes=("", "_hand"))
    assert len(m) == len(feats) == len(got)
    for c in ("d", "z"):
        np.testing.assert_allclose(m[c].to_numpy(dtype=float), m[f"{c}_hand"].to_numpy(dtype=float),
                                   rtol=1e-9, atol=1e-9, equal_nan=True, err_msg=c)

    names = ["lag1", "lag2", "lag3", "lag6", "lag12", "lag16", "roll_mean3", "roll_std3", "seas_mean", "seas_max",
             "ewm", "week_of_year", "month", "quarter", "year", "fx_rate", "campaign_flag", "is_peak",
             "seasonal_peak", "derivative_peak"]
    hand = feats[feats["split"] == "train"].dropna(subset=names + ["z"])
    tm = pd.DataFrame([r.asDict() for r in forecasting.training_matrix(spark, base).collect()])
    m = tm.merge(hand, on=["series_id", "ds"], suffixes=("", "_hand"))
    assert len(m) == len(hand) == len(tm) > 0
    np.testing.assert_allclose(m["label"], m["z"], rtol=1e-9, atol=1e-9)
    for c in names:
        np.testing.assert_allclose(m[c].to_numpy(dtype=float), m[f"{c}_hand"].to_numpy(dtype=float),
                                   rtol=1e-9, atol=1e-9, err_msg=c)


def test_project_exog_matches_by_hand(spark, base, by_hand):
    cols = ["fx_rate", "campaign_flag", "is_peak", "seasonal_peak", "derivative_peak"]
    rows = []
    for sid, g in by_hand.groupby("series_id"):
        g = g.sort_values("ds").tail(12)
        last = g["ds"].iloc[-1]
        for c in cols:
            x = g[c].astype(float).fillna(0.0).to_numpy()
            a = np.array([x[t - 8:t][::-1] for t in range(8, len(x))])
            b = x[8:]
            slopes = np.linalg.pinv(a - a.mean(axis=0)) @ (b - b.mean())
            c0 = b.mean() - a.mean(axis=0) @ slopes
            hist = list(x)
            for h in range(1, 9):
                nxt = c0 + np.array(hist[-8:][::-1]) @ slopes
                hist.append(nxt)
                rows.append((sid, last + dt.timedelta(days=7 * h), c, nxt))
    hand = pd.DataFrame(rows, columns=["series_id", "ds", "variable", "value"])
    got = pd.DataFrame([r.asDict() for r in forecasting.project_exog(spark, base).collect()])
    m = got.merge(hand, on=["series_id", "ds", "variable"], suffixes=("", "_hand"))
    assert len(m) == len(hand) == len(got)
    np.testing.assert_allclose(m["value"], m["value_hand"], rtol=1e-6, atol=1e-6)


def local_maxima_by_hand(y: list[int], distance: int = 12) -> list[int]:
    cands, i, n = [], 1, len(y)
    while i < n - 1:
        if y[i] > y[i - 1]:
            j = i
            while j + 1 < n and y[j + 1] == y[i]:
                j += 1
            if j + 1 < n and y[j + 1] < y[i]:
                cands.append(((i + j) // 2, y[i]))
            i = j + 1
        else:
            i += 1
    kept = []
    for p, _ in sorted(cands, key=lambda c: (-c[1], c[0])):
        if all(abs(p - k) >= distance for k in kept):
            kept.append(p)
    return sorted(kept)


def test_local_maxima_match_by_hand(spark, base, by_hand):
    got = pd.DataFrame([r.asDict() for r in series.local_maxima(spark, base).collect()])
    for sid, g in by_hand.groupby("series_id"):
        g = g.sort_values("ds")
        mine = got[got["series_id"] == sid].sort_values("ds")["is_local_max"].to_numpy()
        expected = np.zeros(len(g), dtype=int)
        expected[local_maxima_by_hand(list(g["y"]))] = 1
        assert (mine == expected).all(), sid
