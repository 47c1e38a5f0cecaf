"""Default parameter values shared by jobs and reports."""

from datetime import UTC, datetime

SITE_URL = "https://vulnwatch.example"
DETAIL_PATH = "/vuln/detail/"

# The source of the CVSS 2.0 and 3.x scores used in reports.
PRIMARY_SOURCE = "analyst@registry.example"

ALL_YEARS = range(10_000)
SLICE_YEARS = range(2020, 2025)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how all timestamps are stored."""
    return datetime.now(UTC).replace(tzinfo=None)
