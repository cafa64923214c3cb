"""Default reporting period for the queries."""

from datetime import UTC, date, datetime

FIRST_DAY = date(2025, 3, 3)
END_DAY = date(2025, 4, 28)

# Events that arrived before this month-end cutoff form the first batch; the rest form the second.
MONTH_CLOSE_TS = datetime(2025, 4, 1, tzinfo=UTC)

RETENTION_RUN_TS = datetime(2025, 4, 28, 12, tzinfo=UTC)
