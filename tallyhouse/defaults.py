"""Default reporting dates for jobs.

Jobs never read the system clock, so reports are reproducible regardless of the run date.
"""

from datetime import date

HISTORY_START = date(2023, 1, 1)
AS_OF = date(2025, 12, 31)
LAST_QUARTER_END = date(2025, 9, 30)
