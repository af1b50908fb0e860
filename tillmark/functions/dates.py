"""Date parsing and timestamp conversion."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    length,
    substring,
    trim,
    try_to_date,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType

from tillmark.functions import ColumnOrName, as_column

MICROS_PER_DAY = 86_400_000_000
CALENDAR_MONTHS = 9999 * 12
ISO_DATE_FORMAT = "yyyy-MM-dd"

# Regex for each fixed-width field supported in a strict date format.
_FIELD_PATTERNS = {
    "yyyy": "[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def parse_date(text: ColumnOrName, date_format: str | None = None) -> Column:
    """Parse a string as a date, returning null if it is invalid.

    By default only strict yyyy-MM-dd in the years 0001 to 9999 is valid. Input is not trimmed and the
    format is never inferred, because that could silently swap days and months. Pass a Spark
    datetime pattern such as 'dd-MM-yyyy' for exports in another format.
    """
    text = as_column(text)
    if date_format and date_format != ISO_DATE_FORMAT:
        return try_to_date(text, date_format)
    # Spark's cast also accepts signs, padding, short fields and a trailing time. Checking a few bytes
    # rejects those at a quarter of the cost of a regex, which matters because this runs on every row.
    raw_bytes = text.cast("binary")
    has_dashes = (raw_bytes.substr(5, 1) == b"-") & (raw_bytes.substr(8, 1) == b"-")
    is_iso_format = (
        (length(raw_bytes) == 10)
        & has_dashes
        & (raw_bytes >= b"0001")
        & raw_bytes.substr(10, 1).between(b"0", b"9")
    )
    return when(is_iso_format, text.try_cast("date"))


def parse_date_with_formats(text: ColumnOrName, date_formats: Sequence[str]) -> Column:
    """Parse a date using the first format that matches the entire space-trimmed string, or return null.

    Each format must contain yyyy, MM and dd exactly once and may contain HH, mm and ss; other characters are literals.
    Fields must be fixed-width ASCII digits. Time fields are validated and then discarded.
    """
    if not date_formats:
        raise ValueError("at least one date layout is needed")
    text, candidates = trim(text), []
    for date_format in date_formats:
        tokens = re.split(f"({'|'.join(_FIELD_PATTERNS)})", date_format)
        if any(tokens.count(field) != 1 for field in ISO_DATE_FORMAT.split("-")):
            raise ValueError(
                f"the date layout {date_format!r} must have yyyy, MM and dd once each"
            )
        pattern = "".join(
            _FIELD_PATTERNS.get(token, rf"\Q{token}\E") for token in tokens if token
        )
        fields = (
            substring(text, date_format.index(field) + 1, len(field))
            for field in ISO_DATE_FORMAT.split("-")
        )
        parsed_date = when(
            text.rlike(rf"\A{pattern}\z"), parse_date(concat_ws("-", *fields))
        )
        candidates.append(
            parse_date(text) if date_format == ISO_DATE_FORMAT else parsed_date
        )
    return coalesce(*candidates)


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return substring(as_column(date_col).cast("string"), 1, 7)


def epoch_micros(column: ColumnOrName, data_type: DataType) -> Column:
    """Convert a date or timestamp to epoch microseconds, independent of the session time zone and DST."""
    if isinstance(data_type, DateType):
        return unix_date(column) * MICROS_PER_DAY
    if isinstance(data_type, TimestampNTZType):
        elapsed = as_column(column) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("bigint")
    return unix_micros(column)
