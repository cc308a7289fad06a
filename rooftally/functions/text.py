"""Text clean-up for scraped fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that exports use for missing data, matched against the whole field.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_missing(text: Column) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    return F.when(F.find_in_set(text, F.lit(",".join(NULL_MARKERS))) == 0, text)


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's built-in trim only strips spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove(text: Column, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def digest(*columns: str) -> Column:
    """Hash text columns to 32 bytes (SHA-256). A length prefix encodes boundaries and nulls."""
    lengths = F.array(*map(F.octet_length, columns)).cast("string")
    return F.unhex(F.sha2(F.concat_ws("", lengths, *columns), 256))
