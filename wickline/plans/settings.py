"""Dates, symbols and ARIMA orders used by the built-in plans."""

from datetime import date

RUN_DATE = date(2024, 9, 23)
# Date range of historic currency and commodity loads.
RATE_HISTORY = (date(2023, 7, 1), date(2024, 8, 29))

# Predictor symbols.
INDICES = ("Alder", "Birch", "Cedar", "Hazel", "Larch", "Maple", "Rowan")
CURRENCIES = ("USDQEL", "USDQFR", "USDQPD", "USDQYN")
COMMODITIES = ("BRQUSD", "GSQUSD", "ORQUSD", "PTQUSD")
LEADING_COIN = "KVXUSD"

# Predictors for each model type.
LINEAR_INDICES = ("Rowan", "Birch", "Alder")
NETWORK_INDICES = ("Alder", "Rowan", "Larch", "Birch", "Hazel")
ALTCOIN_PREDICTORS = (LEADING_COIN, "Larch", "Alder")
ALTCOIN_NETWORK_INDICES = ("Rowan", "Hazel", "Larch")
ARIMAX_PREDICTORS = ("Alder", "ORQUSD", "Birch", "USDQEL")

# Inclusive periods.
TRAINING_PERIOD = ("2021-09-15 13:30", "2023-12-31 23:45")
EVALUATION_PERIOD = ("2024-01-01", "2024-09-01")
FORWARD_PERIOD = ("2024-01-01", "2024-09-02")
# Cutoff for a time-based train/test split of the training period.
LAST_TRAINING_TIME = "2023-04-30 23:45"

# Daily panels start after this date, and daily models train on the first TRAINING_DAYS rows.
DAILY_PANEL_AFTER = date(2021, 9, 6)
TRAINING_DAYS = 592
ARIMA_ORDER = (2, 1, 6)
ALTCOIN_ARIMA_ORDER = (1, 1, 5)
