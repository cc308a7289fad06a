"""Row-level conversion of scraped text into typed fields. All transforms support streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.numbers import parse_quantity, parse_unit_price, round_to_int
from rooftally.functions.text import null_if_missing, remove, trim
from rooftally.schema import (
    ADDRESS,
    AREA,
    BEDROOMS,
    DISTRICT,
    FLOORS,
    PRICE,
    STREET,
    WARD,
)

# Vietnamese for "urban district" and "urban ward".
ADMIN_TOKENS = {DISTRICT: "Quận", WARD: "Phường"}

# Sentinel strings meaning "more than 10", mapped to the count that replaces them.
SENTINELS = {FLOORS: {"Nhiều hơn 10": "11"}, BEDROOMS: {"nhiều hơn 10 phòng": "11"}}

# Unit suffixes: floors, rooms and square metres.
UNITS = {FLOORS: " tầng", BEDROOMS: " phòng", AREA: " m²"}

# Placeholder street for listings without an address. The models treat it as a regular category.
NO_ADDRESS = "nan"

NUMBER_COLUMNS = (*UNITS, PRICE)


def null_missing_marks(
    frame: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace missing-value markers such as "N/A" with null, by default in all string columns."""
    if columns is None:
        columns = [name for name, data_type in frame.dtypes if data_type == "string"]
    return frame.withColumns({name: null_if_missing(F.col(name)) for name in columns})


def strip_admin_tokens(
    frame: DataFrame, tokens: Mapping[str, str] = ADMIN_TOKENS
) -> DataFrame:
    """Remove each column's administrative token (exact match) and trim the result."""
    return frame.withColumns(
        {name: trim(remove(F.col(name), token)) for name, token in tokens.items()}
    )


def extract_street(frame: DataFrame, column: str = ADDRESS) -> DataFrame:
    """Add the street: the trimmed address up to its first comma, even if that is a house number."""
    first_part = trim(F.substring_index(column, ",", 1))
    return frame.withColumn(STREET, F.coalesce(first_part, F.lit(NO_ADDRESS)))


def recode_sentinels(
    frame: DataFrame, rules: Mapping[str, Mapping[str, str]] = SENTINELS
) -> DataFrame:
    """Replace sentinel values using per-column mappings. Only whole values are matched."""
    for name, replacements in rules.items():
        frame = frame.replace(dict(replacements), subset=[name])
    return frame


def parse_unit_numbers(frame: DataFrame, units: Mapping[str, str] = UNITS) -> DataFrame:
    """Parse counts and sizes with a unit suffix into numbers. Unparseable text becomes null."""
    return frame.withColumns(
        {name: parse_quantity(F.col(name), unit) for name, unit in units.items()}
    )


def normalize_unit_price(frame: DataFrame, column: str = PRICE) -> DataFrame:
    """Normalize a price per square metre from dong, millions or billions to millions."""
    return frame.withColumn(column, parse_unit_price(F.col(column)))


def convert_locations(frame: DataFrame) -> DataFrame:
    return frame.transform(strip_admin_tokens).transform(extract_street)


def convert_numbers(frame: DataFrame) -> DataFrame:
    return normalize_unit_price(parse_unit_numbers(recode_sentinels(frame)))


def convert_fields(frame: DataFrame) -> DataFrame:
    """Convert raw location and numeric fields. Missing-value markers must already be null."""
    return convert_locations(convert_numbers(frame))


def round_counts(
    frame: DataFrame, columns: Sequence[str] = (FLOORS, BEDROOMS)
) -> DataFrame:
    """Round counts to integers using half-even rounding."""
    return frame.withColumns({name: round_to_int(F.col(name)) for name in columns})


def null_empty_text(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null, as a CSV round trip would."""
    return frame.withColumns(
        {name: F.when(F.col(name) != "", F.col(name)) for name in columns}
    )
