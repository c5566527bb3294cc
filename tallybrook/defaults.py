"""Default values of job parameters."""

from datetime import date

# The current date is a parameter rather than read from the clock, so that reruns are reproducible.
# A scheduler passes its logical date; the CLI passes today's date.
AS_OF = date(2026, 10, 22)
RUN_DATE = date(2026, 10, 21)

# Lookback window for a history backfill, and how long banks take to deliver a transaction.
HISTORY_DAYS = 730
FEED_LAG_DAYS = 3

# Default business location for web searches and model prompts.
HOME_CITY = "San Francisco"

# Train/test split date: models are trained on transactions before it and evaluated on the rest.
TRAIN_BEFORE = date(2026, 7, 1)

# Default filters for the search reports.
EXAMPLE_CATEGORY = "restaurant"
EXAMPLE_SINCE = date(2026, 1, 1)
EXAMPLE_MERCHANT = "Zentavo"
EXAMPLE_BUSINESS = "Emberquill"
