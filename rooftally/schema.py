"""Column names and table schemas. All monetary values are in millions of dong."""

ROW_ID = "row_id"
FILE_ID = "file_id"
LISTING_ID = "listing_id"
REQUEST_ID = "request_id"
RECORD_IDS = (FILE_ID, ROW_ID)

DATE = "listing_date"
ADDRESS = "address"
DISTRICT = "district"
WARD = "ward"
STREET = "street"
HOUSING_TYPE = "type_of_housing"
LEGAL_PAPER = "legal_paper"
FLOORS = "num_floors"
BEDROOMS = "num_bed_rooms"
AREA = "squared_meter_area"
LENGTH = "length_meter"
WIDTH = "width_meter"
PRICE = "price_in_million_per_square_meter"

TOTAL_PRICE = "total_price"
LABEL = "label_log"

# Maps raw export headers to canonical column names.
EXPORT_HEADERS = {
    "Ngày": DATE,
    "Địa chỉ": ADDRESS,
    "Quận": DISTRICT,
    "Huyện": WARD,
    "Loại hình nhà ở": HOUSING_TYPE,
    "Giấy tờ pháp lý": LEGAL_PAPER,
    "Số tầng": FLOORS,
    "Số phòng ngủ": BEDROOMS,
    "Diện tích": AREA,
    "Giá/m2": PRICE,
}

# Additional headers: the unnamed index column (as pandas and Spark name it), length and width.
SIDE_HEADERS = {"Unnamed: 0": ROW_ID, "_c0": ROW_ID, "Dài": LENGTH, "Rộng": WIDTH}

# No cleaning rule requires these columns, so an export or raw table may omit them.
OPTIONAL_COLUMNS = (DATE, LENGTH, WIDTH)

# Deduplication key: rows that match on all of these raw text columns are duplicates.
ADVERT_COLUMNS = tuple(EXPORT_HEADERS.values())

# Grouping key for comparing listings within a market segment.
SEGMENT_COLUMNS = (DISTRICT, HOUSING_TYPE)

CATEGORICAL_COLUMNS = (DISTRICT, WARD, STREET, HOUSING_TYPE, LEGAL_PAPER)
SIZE_COLUMNS = (FLOORS, BEDROOMS, AREA)


def encoded_name(category: str) -> str:
    """Return the encoded feature name for a categorical column."""
    return f"{category}_encoded"


FEATURES = (*map(encoded_name, CATEGORICAL_COLUMNS), *SIZE_COLUMNS)

ColumnTypes = dict[str, str]

RAW_LISTINGS: ColumnTypes = {
    ROW_ID: "bigint",
    DATE: "string",
    ADDRESS: "string",
    DISTRICT: "string",
    WARD: "string",
    HOUSING_TYPE: "string",
    LEGAL_PAPER: "string",
    FLOORS: "string",
    BEDROOMS: "string",
    AREA: "string",
    LENGTH: "string",
    WIDTH: "string",
    PRICE: "string",
}

CLEANED_LISTINGS: ColumnTypes = {
    DATE: "string",
    ADDRESS: "string",
    DISTRICT: "string",
    WARD: "string",
    HOUSING_TYPE: "string",
    LEGAL_PAPER: "string",
    FLOORS: "int",
    BEDROOMS: "int",
    AREA: "double",
    PRICE: "double",
    STREET: "string",
}

ARCHIVE_LISTINGS: ColumnTypes = {LISTING_ID: "bigint", **CLEANED_LISTINGS}

DELIVERIES: ColumnTypes = {
    FILE_ID: "bigint",
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "csv_text": "string",
}

QUOTE_REQUESTS: ColumnTypes = {
    REQUEST_ID: "bigint",
    "session_id": "bigint",
    "requested_at": "timestamp_ntz",
    DISTRICT: "string",
    WARD: "string",
    STREET: "string",
    HOUSING_TYPE: "string",
    LEGAL_PAPER: "string",
    FLOORS: "int",
    BEDROOMS: "int",
    AREA: "double",
}


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema to a DDL string that Spark's readers accept."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
