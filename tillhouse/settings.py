"""Business defaults shared by the jobs. Functions that depend on one take it as a parameter."""

from datetime import date, datetime, time

# Source rows per load batch.
BATCH_SIZE = 200

# As-of date for recency and usage metrics. Fixed so that reruns produce the same report.
REPORTING_DATE = date(2025, 1, 1)
REPORTING_TIME = datetime.combine(REPORTING_DATE, time())

# Default period for date range reports.
REPORT_START = date(2024, 4, 1)
REPORT_END = date(2024, 6, 30)
