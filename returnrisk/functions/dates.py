"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""


def add_days(timestamp: str, days: str) -> str:
    """Add a whole number of 24-hour days to a timestamp."""
    return f"({timestamp} + make_dt_interval(int({days})))"


def whole_days_between(start: str, end: str) -> str:
    """Count 24-hour days from start to end, rounding down: +2 hours is 0 and -2 hours is -1."""
    calendar_days = f"datediff(date({end}), date({start}))"
    return f"bigint({calendar_days} - int({end} < {add_days(start, calendar_days)}))"


def month(timestamp: str) -> str:
    """Format a timestamp's calendar month as ``yyyy-MM``."""
    return f"date_format(date({timestamp}), 'yyyy-MM')"
