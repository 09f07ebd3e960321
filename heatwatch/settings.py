"""Defaults shared by every job."""

# Heat threshold in degrees Celsius used when a caller or site gives none.
DEFAULT_THRESHOLD = 25.0

# Calendar months of the monitoring season, May to September inclusive.
SEASON_MONTHS = (5, 6, 7, 8, 9)

# Clock hours in a full May-September season (153 days x 24).
SEASON_HOURS = 3672

# Default zone of logger clocks.
DEFAULT_TZ = "UTC"
