"""Default dates, times and settings for the entry points."""

from datetime import date, datetime

REPORTING_TIME = datetime(2025, 4, 4, 12, 0, 30)
DASHBOARD_START = datetime(2025, 4, 4, 11, 0)
DASHBOARD_END = datetime(2025, 4, 4, 12, 0)

EXPORT_DAY = date(2025, 4, 3)

HISTORY_FIRST_DAY = date(2025, 3, 24)
HISTORY_LAST_DAY = date(2025, 4, 3)

# Number of appends used to write a captured archive or log before compaction.
ARCHIVE_APPENDS = 3
LOG_APPENDS = 3

# Insert timestamps used to split a captured candle log into incremental loads.
LOAD_CUTOFFS = (datetime(2025, 3, 20), datetime(2025, 4, 4, 11, 45, 30))

# Build a mart from stale upstream models, refresh them, rebuild it, then test two other models.
SELECTED_COMMANDS = (
    ("run", ["technical_analysis"]),
    ("run", ["technical_indicators", "continuous_candles"]),
    ("run", ["technical_analysis"]),
    ("test", ["staged_candles", "market_breadth"]),
)

TRAINING_END = datetime(2025, 4, 1)
