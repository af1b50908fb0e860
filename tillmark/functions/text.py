"""Serialize arrays as CSV records, for files whose schema is unknown at planning time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_replace,
    transform,
    when,
)

from tillmark.functions import ColumnOrName, as_column

_NEEDS_QUOTES = '[",\r\n]'


def to_csv_record(fields: ColumnOrName) -> Column:
    """Serialize a string array as an RFC 4180 record, with minimal quoting and nulls as empty fields."""

    def quote_if_needed(field: Column) -> Column:
        escaped = concat(lit('"'), regexp_replace(field, '"', '""'), lit('"'))
        return when(field.rlike(_NEEDS_QUOTES), escaped).otherwise(field)

    needs_quoting = array_join(fields, "").rlike(_NEEDS_QUOTES)
    return array_join(
        when(needs_quoting, transform(fields, quote_if_needed)).otherwise(
            as_column(fields)
        ),
        ",",
        "",
    )
