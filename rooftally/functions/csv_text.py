"""Spark expressions that split CSV text into records and fields.

Spark's CSV reader applies one header to all files and can't distinguish a missing field from an
empty one. Each raw export has its own header, and malformed records have to be counted, so
exports are parsed here. The patterns use possessive quantifiers, so matching takes linear time
and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# An escaped quote ("") is matched as two adjacent quoted segments.
_QUOTED = r'(?:"[^"]*")++'
# Match up to an unquoted line ending. A quote opens a quoted segment only at the start of a field.
_LINE = rf'(?:[^"\r\n]+|(?<![^,\n]){_QUOTED}|"|\r(?!\n))*+'
_NON_BLANK_LINE_START = r"(?<![^\n])(?![ \t]*+(?:\r?\n|\z))"
_RECORD = _NON_BLANK_LINE_START + _LINE
# The same rule for a file chunk, where an open quote may be closed in a later chunk.
_CLOSED_LINE = rf'(?:[^"\n]+|(?<![^,\n]){_QUOTED}(?!")|(?<=[^,\n])")*+\n'
_FIELD_AFTER_COMMA = f",((?:{_QUOTED})?+[^,]*)"


def strip_byte_order_mark(text: Column) -> Column:
    return F.ltrim(text, F.lit(BYTE_ORDER_MARK))


def extract_first_record(text: Column) -> Column:
    return F.regexp_extract(text, _RECORD, 0)


def split_records(text: Column) -> Column:
    """Split CSV text into records without line endings, skipping blank lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def ends_in_quotes(lines: Column, starts_in_quotes: bool) -> Column:
    """Check whether newline-terminated lines end inside a quoted field."""
    return ~F.concat(F.lit('"' * starts_in_quotes), lines).rlike(
        rf"\A(?:{_CLOSED_LINE})*+\z"
    )


def extract_record_remainder(lines: Column) -> Column:
    """For lines starting inside quotes, return the rest of the record, or null if unterminated."""
    remainder = F.regexp_substr(
        F.concat(F.lit('"'), lines), F.lit(rf"\A{_CLOSED_LINE}")
    )
    return F.substr(remainder, F.lit(2))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
