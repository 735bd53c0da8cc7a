"""Column expressions that parse header fields from raw Git commit and tag objects."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring_index,
    when,
    year,
)

from leadline.functions.times import from_epoch_seconds


def extract_header(body_col: str) -> Column:
    """Extract the lines before the first empty line. The rest is the message, even if it resembles a header."""
    return substring_index(concat(lit("\n"), col(body_col)), "\n\n", 1)


def extract_header_values(header: Column, field: str) -> Column:
    """Extract the values of all header lines that start with ``field``, preserving their order."""
    return regexp_extract_all(header, lit(rf"\n{field} ([^\n]*)"), 1)


def extract_header_value(header: Column, field: str) -> Column:
    return get(extract_header_values(header, field), 0)


def parse_signature_time(header: Column, field: str) -> Column:
    """Parse the UTC timestamp of an ``author`` or ``tagger`` line. Return null if it is missing or malformed."""
    seconds = regexp_extract(
        extract_header_value(header, field), r"> +(-?[0-9]{1,12})(?: [^>]*)?\z", 1
    )
    ts = from_epoch_seconds(seconds.try_cast("long"))
    return when(year(ts).between(1, 9999), ts)
