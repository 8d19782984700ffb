"""Job parameters shared by the extracts, the roll-ups and the forecaster."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Spellings of the own brand counted as "own" in price checks and audits.
OWN_BRAND_SPELLINGS = ("NORVIK", "Norvik")
# Spellings excluded from the rival side; lower-case 'norvik' is not among them.
NOT_RIVAL_SPELLINGS = ("NORVIK", "Norvik", "NORVIK ")
# The seven tracked rival brands, in the order of the brand-prefixed columns.
TRACKED_RIVALS = ("KESTREL", "ORBANA", "VALTEC", "SUMIRA", "TALON", "XENIT", "HALDEN")
# Chains left out of the forecast scope (exact text).
EXCLUDED_CHAINS = (
    "SUPER AHORRO",
    "TECNOCENTRO",
    "LA ECONOMICA",
    "DISTRIBUIDORA NORTE",
    "ALMACENES RIVA",
    "MUNDO PC",
)


@dataclass(frozen=True)
class Bounds:
    """Half-open date window of the source extracts: from <= date < until."""

    date_from: dt.date = dt.date(2019, 1, 7)
    date_until: dt.date = dt.date(2024, 8, 5)


@dataclass(frozen=True)
class ForecastSettings:
    """Settings of the forecasting job.

    horizon is both the holdout length and the number of future weeks.
    trials is the number of seeded hyperparameter draws per candidate.
    The search ranges are 50-400 trees and depths up to 12.
    holdout_safe keeps the holdout weeks out of the training rows' gap
    filling and peak statistics; by default both use the whole
    series. known_exog lets a backtest take the holdout weeks'
    exogenous values as known instead of projecting them. A prepared
    series of fewer than min_weeks weeks is not forecast.
    """

    start: dt.date = dt.date(2021, 1, 1)
    excluded_chains: tuple[str, ...] = EXCLUDED_CHAINS
    horizon: int = 8
    season_length: int = 12
    seed: int = 42
    trials: int = 1
    stop_mae: float = 10.0
    stop_mape: float = 0.15
    score_weeks: int = 4
    levels: tuple[str, ...] = ("F",)
    holdout_safe: bool = False
    known_exog: bool = False
    min_weeks: int = 0

