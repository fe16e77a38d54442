"""Column expressions for normalizing headers and parsing CSV fields and typed values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, LongType

from courtcast.functions.numeric import finite

# Strings that represent a missing value in source files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")
RANK_SUFFIX = "_rank"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
# Spark's cast alone would also accept Java literals such as '12f' and '0x1p3'.
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d{1,4}+)?+\s*+\z"


def clean_header(name: Column) -> Column:
    """Lowercase a header, trim surrounding whitespace and replace spaces with underscores."""
    stripped = F.regexp_replace(F.lower(name), r"(?U)\A\s+|\s+\z", "")
    return F.replace(stripped, F.lit(" "), F.lit("_"))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_csv_fields(record: Column) -> Column:
    """Split a single-line CSV record into fields, or return null if its quoting is malformed.

    ``from_csv`` is unsuitable because it needs the field count up front and accepts stray quotes.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CSV_FIELD_PATTERN})")
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_CSV_RECORD_PATTERN), F.transform(raw_fields, _unquote)
    )


def count_csv_fields(record: Column) -> Column:
    """Count the fields that ``parse_csv_fields`` would return, without splitting the record."""

    def count_fields(unquoted: Column) -> Column:
        return (
            F.octet_length(unquoted)
            - F.octet_length(F.replace(unquoted, F.lit(",")))
            + 1
        )

    return F.when(~record.contains('"'), count_fields(record)).when(
        record.rlike(_CSV_RECORD_PATTERN),
        count_fields(F.regexp_replace(record, '"[^"]*+"', "")),
    )


def is_number(text: Column) -> Column:
    """Check whether a string is a decimal number or an infinity literal."""
    return text.rlike(_DECIMAL_PATTERN) | text.rlike(r"(?i)\A\s*[+-]?inf(inity)?\s*\z")


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null for missing, infinite or invalid values."""
    match data_type:
        case DoubleType():
            value = F.when(
                text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double"))
            )
        case LongType():
            # Exporters often write nullable integer columns as '12.0', or even '1.2E10'.
            exact = F.when(
                text.rlike(_DECIMAL_PATTERN), text.try_cast("decimal(38,19)")
            )
            is_integer = (exact % 1 == 0) & (
                (exact != 0) | (text.try_cast("double") == 0)
            )
            value = F.coalesce(
                text.try_cast("bigint"), F.when(is_integer, exact.try_cast("bigint"))
            )
        case DateType():
            value = F.when(
                text.rlike(r"\A\s*\d{4}-\d\d-\d\d\s*\z"), text.try_cast("date")
            )
        case _:
            value = text.try_cast(data_type.simpleString())
    return F.when(~text.isin(*MISSING_TOKENS), value)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Comma-join the names whose condition is true, in order. Return an empty string if none is."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
