"""weekcast: weekly retail demand analytics and forecasting on Spark.

The package turns raw retail feeds (own sales, market panel, price checks,
exchange rates, staffing, store audits and campaign calendars) into a weekly
panel, rolls it up along product and store hierarchies, repairs and flags the
resulting series, explains them (seasonal decomposition, driver correlation)
and backtests and forecasts them with boosted trees, all as DataFrame plans.
"""

from weekcast.config import Bounds, ForecastSettings

__all__ = ["Bounds", "ForecastSettings"]
