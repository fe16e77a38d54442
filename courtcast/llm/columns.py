"""Column helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.operators.columns import named

# Words are delimited by ASCII whitespace, matching Python's ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_of(name: str) -> Column:
    """Return a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(name)), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a non-null text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.array_join(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), " ")


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return F.struct(*map(named, df.columns)).alias("row")


def unpack_row(df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into columns and add ``outputs``, replacing same-named columns."""
    columns = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    # Spark resolves column names case-insensitively.
    by_name = {
        name.lower(): value.alias(name) for name, value in (columns | outputs).items()
    }
    return df.select(*by_name.values())
