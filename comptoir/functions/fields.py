"""Split CSV lines into fields and cast the fields to their declared types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

# A quoted or unquoted field. Possessive quantifiers avoid a regex stack overflow on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def has_malformed_quotes(line: Column) -> Column:
    """Check for a quoted field whose closing quote is misplaced or missing (e.g. truncation)."""
    return line.contains('"') & ~line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check if a line ends in an unclosed quoted field. Quotes in unquoted fields are literal."""
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{_FIELD_PATTERN})[^,]*+,)*+"(?:[^"]++|"")*+\z'
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, or return null if its quoting is malformed.

    Embedded quotes are escaped by doubling; backslashes are literal.
    """
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        ~has_malformed_quotes(line), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null unless it matches the type's exact format.

    A plain cast would silently accept `` 7``, ``1e3``, ``2023-1`` or a third decimal place.
    """
    if isinstance(data_type, StringType):
        return text
    return when(
        text.rlike(rf"\A{_get_type_pattern(data_type)}\z"), text.try_cast(data_type)
    )


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "-?[0-9]+"
    if isinstance(data_type, DecimalType):
        return rf"-?[0-9]+(?:\.[0-9]{{1,{data_type.scale}}})?"
    if isinstance(data_type, DateType):
        return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    raise TypeError(f"No CSV spelling is defined for {data_type.simpleString()}")
