"""Feature engineering, regression and forecasting of home-valuation errors on Spark."""

__version__ = "0.1.0"
