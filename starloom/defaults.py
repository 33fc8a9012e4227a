"""Default dates for the built-in queries.

They describe one business cycle: the warehouse was last loaded on 1 July 2024, the mart was last
refreshed a month earlier, and the sources were extracted on 15 July and delivered again a week
later. The jobs do not use these defaults.
"""

from datetime import UTC, date, datetime

LAST_REFRESH = datetime(2024, 6, 1, tzinfo=UTC)
LAST_LOAD_DAY = date(2024, 7, 1)
EXTRACT_TIME = datetime(2024, 7, 15, tzinfo=UTC)
EXTRACT_DAY = EXTRACT_TIME.date()
NEXT_DELIVERY_TIME = datetime(2024, 7, 22, tzinfo=UTC)
ACTIVE_SINCE = date(2023, 7, 1)
MONTHLY_REFRESHES = tuple(datetime(2024, month, 1, tzinfo=UTC) for month in range(4, 9))

TRAINING_CUTOFF = date(2024, 1, 1)
NEXT_QUARTER = date(2024, 4, 1), date(2024, 6, 30)
FORECAST_SPAN = date(2024, 3, 1), date(2024, 6, 30)
