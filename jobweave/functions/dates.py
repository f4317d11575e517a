"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import day, hour, lit, make_timestamp_ntz, month, when, year

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for invalid input.

    A plain cast would also accept '2025', '2025-6-1' and trailing text.
    """
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ value to the hour.

    `date_trunc` would convert through the session time zone and shift timestamps in a DST gap.
    """
    zero = lit(0)
    return make_timestamp_ntz(
        year(timestamp), month(timestamp), day(timestamp), hour(timestamp), zero, zero
    )
