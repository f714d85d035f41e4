"""UTC date conversions for epoch values and strings, independent of the session time zone."""

SECONDS_PER_DAY = 86_400
LATEST_EPOCH_MILLIS = 10**13
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def is_epoch_millis(number: str) -> str:
    """Check whether a JSON number is a whole number of epoch milliseconds in the accepted range."""
    return (
        f"({number} BETWEEN 0 AND {LATEST_EPOCH_MILLIS} AND {number} = rint({number}))"
    )


def epoch_seconds_to_date(seconds: str) -> str:
    """Convert non-negative epoch seconds to a UTC date."""
    return f"date_from_unix_date(int(bigint({seconds}) div {SECONDS_PER_DAY}))"


def epoch_millis_to_date(millis: str) -> str:
    """Convert non-negative epoch milliseconds to a UTC date."""
    return epoch_seconds_to_date(f"bigint({millis}) div 1000")


def epoch_micros(moment: str) -> str:
    """Convert a ``TIMESTAMP_NTZ``, interpreted as UTC, to epoch microseconds."""
    return f"(({moment} - {_EPOCH}) div INTERVAL 1 MICROSECOND)"


def epoch_millis_to_timestamp(millis: str) -> str:
    """Convert epoch milliseconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return f"({_EPOCH} + bigint({millis}) * INTERVAL 1 MILLISECOND)"


def parse_iso_date(text: str) -> str:
    """Parse ``text`` as YYYY-MM-DD, allowing surrounding spaces. Return null if it is invalid.

    A plain cast is too lenient: it also accepts ``2025-4`` and ``2025-04-01T and more``.
    """
    pattern = r"r'\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z'"
    return f"if({text} RLIKE {pattern}, try_cast(trim({text}) AS date), NULL)"


def half_year_start(date: str) -> str:
    """Truncate ``date`` to the start of its half-year: 1 January or 1 July."""
    return f"make_date(year({date}), if(month({date}) <= 6, 1, 7), 1)"
