"""Constants, key columns and thresholds for electricity load data."""

# Feed source identifiers, and the series type assigned to each feed's load from staging onward.
ACTUALS_FEED = "public_power"
FORECAST_FEED = "public_power_forecast"
TOTALS_FEED = "total_power"
SERIES_TYPES = {ACTUALS_FEED: "actual", FORECAST_FEED: "forecast"}

EXPECTED_SCHEMA_VERSION = "2.0"
DEFAULT_COUNTRY = "de"
DEFAULT_ZONE = "Europe/Berlin"

# Reading intervals, in minutes, that the feeds are known to publish.
ACCEPTED_INTERVALS = (15, 60)

# Differences within these tolerances are treated as floating-point noise.
REVISION_TOLERANCE_MW = 0.001
IDENTITY_TOLERANCE_MW = 1.0

# Hours since the last fetch before a feed is considered late (warn) or stopped (error).
FRESHNESS_WARN_HOURS = 26
FRESHNESS_ERROR_HOURS = 48

# Months of training history required before the first prediction, and predicted months treated as warm-up.
MIN_TRAIN_MONTHS = 12
WARMUP_MONTHS = 2

COUNTRY_KEY = ("country",)
SERIES_KEY = ("country", "series_type")
READING_KEY = ("country", "series_type", "ts_utc")
COUNTRY_HOUR_KEY = ("country", "hour_utc")
SERIES_HOUR_KEY = ("country", "series_type", "hour_utc")
FEED_KEY = ("country", "source")
