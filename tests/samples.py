"""Small edge-case datasets. All adverts, locations and requests are synthetic test data."""

import csv
import io
import math
import random
import unicodedata
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rooftally import schema
from rooftally.schema import AREA, BEDROOMS, FLOORS, PRICE

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NODE_TYPE = pa.struct(
    {
        "feature_index": pa.int32(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "leaf_value": pa.float64(),
    }
)
_TREES_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "model_name": pa.string(),
        "tree_weight": pa.float64(),
        "nodes": pa.list_(_NODE_TYPE),
    }
)

NFD_DISTRICT = unicodedata.normalize("NFD", "Quận Đê Ổi")
EDGE_CASE_TEXTS = [
    'Ngõ "Cây Thị", Phường A',
    "two\nlines, here",
    "three\r\n\r\nlines",
    "lone\rreturn",
    "back\\slash\\",
    '\\"',
    '"',
    '""',
    ",",
    " padded\t",
    "\xa0",
    "#hash",
    "nan",
    "\N{HOUSE BUILDING} đẹp",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    NFD_DISTRICT,
    'rất "dài", ' * 2_000,
]

_RAW_CHOICES = {
    schema.DATE: ["2024-01-01", "2024-01-02", "hôm qua", "N/A", None],
    schema.ADDRESS: ["Phố A, Phường B"] * 8
    + ["12, Phố C", ", B", "", None, *EDGE_CASE_TEXTS],
    schema.DISTRICT: ["Quận A"] * 12
    + ["Huyện B"] * 4
    + ["Quận", " Quận A\t", NFD_DISTRICT, "nan"],
    schema.WARD: ["Phường X", "Xã Y", "Phường", "PhườngPhường Z", None],
    schema.HOUSING_TYPE: ["Nhà, ngõ"] * 10 + ["Biệt thự"] * 4 + ["Đất", " ", "NULL"],
    schema.LEGAL_PAPER: ["Sổ đỏ", "Chờ sổ", "null", None],
    FLOORS: ["3", "4 tầng", "2,5"] * 6
    + ["Nhiều hơn 10", "-1", "-1e12", "16", "5f", "3-4", None],
    BEDROOMS: ["2 phòng", "3 phòng", None] * 3
    + ["3,5 phòng", "nhiều hơn 10 phòng", "1e10", "3PN"],
    AREA: ["46,5 m²", "10", "1000 m²"] * 7
    + ["1.200 m²", "12.500 m²", "46m²", "inf", "1e999", None],
    PRICE: ["0,9 TỶ/m²", "75.000.000 đ/m²", "86.5 triệu/m²", "5", "4,99"]
    + ["3 tỷ", "1e308 tỷ/m²", ""],
}


def table(rows: list[dict], column_types: schema.ColumnTypes) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({n: _ARROW_TYPES[t] for n, t in column_types.items()})
    )


def write_tables(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def advert(**overrides: str | None) -> dict:
    """Build a raw advert whose default values pass every cleaning rule."""
    text_values = (
        "2024-01-01",
        "Phố A, Phường X",
        "Quận A",
        "Phường X",
        "Nhà, ngõ",
        "Sổ đỏ",
    )
    numeric_values = ("4", "3 phòng", "50 m²", "80 triệu/m²")
    return dict(zip(schema.ADVERT_COLUMNS, text_values + numeric_values)) | overrides


def adverts(count: int, rng: random.Random) -> list[dict]:
    """Generate raw adverts, about a third of which are duplicates of the default advert."""

    def make_random_advert() -> dict:
        row = {name: rng.choice(choices) for name, choices in _RAW_CHOICES.items()}
        if rng.random() < 0.85:
            row[PRICE] = f"{40 + 10 * rng.paretovariate(1.2):.2f} triệu/m²".replace(
                ".", ","
            )
        if row[schema.HOUSING_TYPE] == "Đất" or row[schema.DISTRICT] == NFD_DISTRICT:
            row[BEDROOMS] = None
        return row

    return [
        advert() if rng.random() < 1 / 3 else make_random_advert() for _ in range(count)
    ]


def make_export_csv(
    rows: list[dict], headers: list[str] | None = None, **dialect
) -> str:
    """Serialize adverts as CSV with an index column. Unknown headers get a placeholder value."""
    headers = headers or list(schema.EXPORT_HEADERS)
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(["", *headers])
    for index, row in enumerate(rows):
        writer.writerow(
            [index, *(row.get(schema.EXPORT_HEADERS.get(h), "4 m") for h in headers)]
        )
    return buffer.getvalue()


def make_edge_case_export(count: int, rng: random.Random) -> str:
    """Build a CSV export with random column order and dialect, blank lines and malformed rows."""
    headers = [
        *schema.EXPORT_HEADERS,
        *rng.choice([[], ["Dài", "Rộng"], ["length_meter"]]),
    ]
    rng.shuffle(headers)
    line_end = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv_text = make_export_csv(
        adverts(count, rng), headers, lineterminator=line_end, quoting=quoting
    )
    if count:
        csv_text += line_end.join(
            ["", "-1,short", "-2" + "," * (len(headers) + 1), "-3", ""]
        )
    csv_text = csv_text.removesuffix(rng.choice(["", line_end]))
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + csv_text


def make_delivery(file_id: int, file_name: str, day_offset: int, csv_text: str) -> dict:
    arrived_at = datetime(2024, 9, 28) + timedelta(days=day_offset)
    return {
        "file_id": file_id,
        "file_name": file_name,
        "arrived_at": arrived_at,
        "csv_text": csv_text,
    }


def land_export(landing_dir: Path, file_id: int, csv_text: str) -> Path:
    """Write a CSV export to the given file_id partition of the landing directory."""
    path = landing_dir / f"file_id={file_id}" / f"export-{file_id}.csv"
    path.parent.mkdir(parents=True)
    path.write_bytes(csv_text.encode())
    return path


def _make_home(rng: random.Random) -> dict:
    return {
        schema.DISTRICT: rng.choice(["A"] * 5 + ["Huyện B", "a", NFD_DISTRICT, None]),
        schema.WARD: rng.choice(["X"] * 20 + ["Xã Y"] * 9 + [None, *EDGE_CASE_TEXTS]),
        schema.STREET: rng.choice(
            ["Phố A"] * 9 + [None, *EDGE_CASE_TEXTS, str(rng.random())]
        ),
        schema.HOUSING_TYPE: rng.choice(["Nhà, ngõ"] * 3 + ["Biệt thự", "biệt thự"]),
        schema.LEGAL_PAPER: rng.choice(["Sổ đỏ", "Chưa rõ", "Chờ sổ"]),
        FLOORS: rng.choice([-1, 0, 1, 3, 4, 15]),
        BEDROOMS: rng.choice([1, 2, 3, 3, 120]),
        AREA: rng.choice(
            [10.0, 50.0, *(round(rng.uniform(20, 120), 1) for _ in range(8))]
        ),
    }


def listings(count: int, rng: random.Random) -> list[dict]:
    """Generate cleaned listings with district-dependent prices and a few outliers."""

    def make_listing(index: int) -> dict:
        home = _make_home(rng)
        price = (120 if home[schema.DISTRICT] == "A" else 40) + rng.randint(0, 40) / 4
        outlier_overrides = {
            0: {PRICE: 1000.0},
            1: {AREA: 1000.0},
            2: {"district": "Z", "ward": None},
        }
        return {
            schema.LISTING_ID: (index - 20) * 7 * 10**15,
            schema.DATE: rng.choice(["2023-05-01", None, *EDGE_CASE_TEXTS[:-1]]),
            schema.ADDRESS: rng.choice([None, *EDGE_CASE_TEXTS]),
            **home,
            PRICE: price,
            **outlier_overrides.get(index, {}),
        }

    return [make_listing(index) for index in range(count)]


def make_requests(count: int, rng: random.Random) -> list[dict]:
    """Generate shuffled quote requests with missing fields, tied timestamps and many retries."""

    def make_request(index: int) -> dict:
        request = {
            schema.REQUEST_ID: index - 5,
            "session_id": rng.choice([None, 1, 1, 1, rng.randint(2, 30), 100 + index]),
            "requested_at": datetime(2025, 1, 1, 23, 30)
            + timedelta(hours=rng.randint(0, 3)),
            **_make_home(rng),
        }
        edge_case_overrides = [
            *({name: None} for name in request if name != schema.REQUEST_ID),
            *({name: ""} for name in schema.CATEGORICAL_COLUMNS),
            *(
                {AREA: area}
                for area in (math.nan, 0.0, -5.0, 9.9, 0.001, 1e300, math.inf)
            ),
        ]
        return request | rng.choice(edge_case_overrides + [{}] * 10)

    distinct = [make_request(index) for index in range(count)]
    requests = distinct + rng.sample(distinct, count // 5) + distinct[:1] * (count // 2)
    rng.shuffle(requests)
    return requests


def tree_nodes(max_depth: int, rng: random.Random) -> list[dict]:
    """Generate a random decision tree whose thresholds often equal a feature value exactly."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(dict.fromkeys(_NODE_TYPE.names))
        if remaining_depth == 0 or rng.random() < 0.08:
            nodes[node_index]["leaf_value"] = rng.uniform(6, 10)
        else:
            feature = rng.randrange(len(schema.FEATURES))
            thresholds = (
                [7.5, 8.0, 8.25, 8.5, 9.0]
                if feature < 5
                else [0.0, 1.0, 3.0, 50.0, 70.5]
            )
            nodes[node_index] |= {
                "feature_index": feature,
                "threshold": rng.choice(thresholds),
            }
            for child in ("right_child", "left_child"):
                nodes[node_index][child] = build_subtree(remaining_depth - 1)
        return node_index

    build_subtree(max_depth)
    return nodes


def make_bundle_tables(rng: random.Random) -> dict[str, pa.Table]:
    encodings = {
        schema.DISTRICT: {"A": 9.0, "Huyện B": 7.5, "X": 1.0},
        schema.WARD: {"X": 8.5, "Xã Y": 8.0},
        schema.STREET: {"Phố A": 8.6, "nan": 7.9, "Unknown": 7.4},
        schema.HOUSING_TYPE: {"Nhà, ngõ": 8.0, "Biệt thự": 9.5},
        schema.LEGAL_PAPER: {"Sổ đỏ": 8.5, "Chưa rõ": 7.7},
    }
    mappings = [
        {"cat_col": name, "category": category, "encoded": encoded}
        for name, values in encodings.items()
        for category, encoded in values.items()
    ]
    tree_specs = [
        ("rf", 0.5, 10),
        ("rf", 0.5, 7),
        ("gbt", 1.0, 0),
        ("gbt", 0.1, 6),
        ("gbt", -0.1, 3),
    ]
    trees = [
        dict(zip(_TREES_SCHEMA.names, (-i, name, weight, tree_nodes(depth, rng))))
        for i, (name, weight, depth) in enumerate(tree_specs)
    ]
    header = {
        "global_mean": 8.25,
        "cat_cols": schema.CATEGORICAL_COLUMNS,
        "features": schema.FEATURES,
    }
    return {
        "bundle_header": pa.Table.from_pylist([header]),
        "bundle_mappings": pa.Table.from_pylist(mappings),
        "bundle_trees": pa.Table.from_pylist(trees, _TREES_SCHEMA),
    }


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build all input tables for an edge-case data directory."""
    rng = random.Random(7)
    raw_rows = [
        {schema.ROW_ID: row_id, schema.LENGTH: rng.choice(["4 m", "NaN"]), **row}
        for row_id, row in zip(rng.sample(range(-500, 500), 600), adverts(600, rng))
    ]
    deliveries = [
        make_delivery(2**63 - 1, "a.csv", 0, make_edge_case_export(90, rng)),
        make_delivery(1, "a.csv", 5, make_edge_case_export(60, rng)),
        make_delivery(2, "A.csv", 3, make_edge_case_export(70, rng)),
        make_delivery(-3, "b.csv", 1, make_edge_case_export(80, rng)),
        make_delivery(4, "b.csv", 1, make_edge_case_export(30, rng)),
        make_delivery(6, "c.csv", 2, make_edge_case_export(20, rng)),
        make_delivery(5, "c.csv", 9, make_edge_case_export(0, rng)),
        make_delivery(7, "d.csv", 9, make_export_csv([advert()])),
    ]
    return {
        "raw_listings": table(raw_rows, schema.RAW_LISTINGS),
        "listing_files": table(deliveries, schema.DELIVERIES),
        "archive_listings": table(listings(300, rng), schema.ARCHIVE_LISTINGS),
        "quote_requests": table(make_requests(150, rng), schema.QUOTE_REQUESTS),
        **make_bundle_tables(rng),
    }
