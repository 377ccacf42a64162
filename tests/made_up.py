"""Small edge-case input tables. All data, including malformed text, is synthetic."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fencerow.sources.tables import (
    CUSTOMER_TRAIT_TYPES,
    LISTING_MEASURE_TYPES,
    table_schema,
)
from fencerow.sources.uploads import UPLOAD_LAYOUTS

Rows = list[dict[str, object]]

START = datetime(2025, 3, 1, tzinfo=timezone.utc)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
RARE_TEXTS = ["", " ", "a", "A", "a ", "é", "e\u0301", "x;y", "\uff5e", "\U0001f600"]
FREE_TEXTS = [
    "plain",
    'a "nice", view',
    "two\nlines",
    "crlf\r\ninside",
    "back\\",
    " padded ",
    "#1",
]
DIRTY_NUMBERS = [
    *[
        "",
        " ",
        " 7 ",
        "+95",
        "0080",
        "-0",
        ".5",
        "5.",
        "75.0",
        "1e2",
        "1e39",
        "1e400",
        "1d",
        "7\n",
    ],
    *[
        "\t7",
        "$120",
        "1,250",
        "NaN",
        "Infinity",
        "0x1F",
        "１２０",
        "2147483648",
        "-2147483648",
    ],
]


def write_tables(base_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write each table as three Parquet files so that it is read as multiple partitions."""
    for name, rows in tables.items():
        for part in range(3):
            add_file(base_dir, name, rows[part::3])
    return str(base_dir)


def add_file(base_dir: Path, table_name: str, rows: Rows) -> None:
    """Append a Parquet file to a table to simulate newly arrived rows."""
    table_dir = base_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(table_schema(table_name)))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def delimited_text(
    rows: Iterable[Sequence], delimiter: str, line_ending: str = "\n"
) -> str:
    """Serialize rows as delimited text using the standard library CSV writer."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator=line_ending).writerows(rows)
    return buffer.getvalue()


def make_edge_case_tables(
    listing_count: int = 500, message_count: int = 300
) -> dict[str, Rows]:
    """Generate tables with nulls, NaNs, outliers, duplicates, late rows and ties.

    The feed is skewed: one hot key accounts for about a third of its messages.
    """
    rng = Random(7)
    customers = [{"id": rng.randrange(500), **_make_customer(rng)} for _ in range(700)]
    prospects = [
        {**_make_customer(rng), "id": n, "created_at": _random_timestamp(rng)}
        for n in range(150)
    ]
    prospects += [{**prospects[0], "id": -n} for n in range(1, 4)]
    prospects += [{**prospects[0], "id": -4, "kidhome": None}]
    feed = [_make_message(rng, n) for n in range(message_count)]
    feed += [feed[0]] * 150 + rng.sample(feed, 20)
    rng.shuffle(feed)
    return {
        "listings": [{"id": n - 5, **_make_listing(rng)} for n in range(listing_count)],
        "listing_feed": feed,
        "campaign_customers": customers + customers[:30],
        "campaign_prospects": prospects + [prospects[1]] * 70 + prospects[:10],
        "passengers": [{"passenger_id": n, **_make_passenger(rng)} for n in range(500)]
        + [{"passenger_id": -1}],
        "listing_files": _make_uploads(
            rng,
            "listing_files",
            [{"id": 2**53 + n, **_make_listing(rng)} for n in range(400)],
        ),
        "campaign_files": _make_uploads(rng, "campaign_files", customers),
        "passenger_files": _make_uploads(
            rng, "passenger_files", [_make_passenger(rng) for _ in range(400)]
        ),
    }


def make_degenerate_tables() -> dict[str, Rows]:
    """Generate edge-case tables with all-null or constant columns and a headerless first upload."""
    listing_overrides = {
        "latitude": None,
        "room_type": "Only",
        "neighbourhood_group": None,
    }
    overrides = {
        "listings": {
            **listing_overrides,
            "reviews_per_month": math.nan,
            "minimum_nights": 3,
        },
        "listing_feed": {"latitude": None, "minimum_nights": "many"},
        "campaign_customers": {"income": 0.1, "kidhome": 1, "education": "Only"},
        "passengers": {"age": None, "embarked": "Only", "parch": 0},
    }
    tables = {
        name: [row | overrides.get(name, {}) for row in rows]
        for name, rows in make_edge_case_tables().items()
    }
    for name in UPLOAD_LAYOUTS:
        tables[name] = [tables[name][0] | {"csv_text": ""}, tables[name][-1]]
    return tables


def _inject_missing_values(
    rng: Random, row: dict[str, object], share: float = 0.02
) -> dict[str, object]:
    def to_missing(value: object) -> object:
        return rng.choice([None, math.nan]) if isinstance(value, float) else None

    return {
        name: to_missing(value) if rng.random() < share else value
        for name, value in row.items()
    }


def _random_category(rng: Random, *common_values: str) -> str:
    return rng.choice(RARE_TEXTS if rng.random() < 0.06 else common_values)


def _random_timestamp(rng: Random) -> datetime | None:
    return (
        None
        if rng.random() < 0.05
        else START + timedelta(hours=rng.randrange(0, 72, 4))
    )


def _random_label(rng: Random, log_odds: float, nonsense: int) -> int:
    if rng.random() < 0.01:
        return nonsense
    return int(rng.random() < 1 / (1 + math.exp(-log_odds)))


def _make_listing(rng: Random) -> dict[str, object]:
    room_type = _random_category(rng, "Home", "Room")
    typical_price = round(rng.lognormvariate(5 if room_type == "Home" else 4, 0.3))
    row = {
        "name": rng.choice(FREE_TEXTS),
        "host_id": rng.randrange(2**62),
        "host_name": rng.choice(RARE_TEXTS),
        "neighbourhood_group": _random_category(rng, "North", "South"),
        "neighbourhood": _random_category(
            rng, "Docks", "Docks", "Hill", "Mill", "Park", "Old town"
        ),
        "latitude": rng.gauss(-31, 0.1),
        "longitude": rng.gauss(0, 0.1),
        "room_type": room_type,
        "price": rng.choice([0, -1, 9999]) if rng.random() < 0.03 else typical_price,
        "minimum_nights": rng.choice([1, 1, 1, 2, 2, 3, 3, 4, 30]),
        "number_of_reviews": int(rng.expovariate(0.1)),
        "last_review": rng.choice(["2025-02-06", "06/02/2025"]),
        "reviews_per_month": round(rng.expovariate(1), 2),
        "calculated_host_listings_count": rng.choice([1] * 19 + [999]),
        "availability_365": rng.choice([0, rng.randrange(366)]),
    }
    return _inject_missing_values(rng, row)


def _make_message(rng: Random, message_id: int) -> dict[str, object]:
    listing = _make_listing(rng)
    for name in LISTING_MEASURE_TYPES:
        if listing[name] is not None:
            is_dirty = rng.random() < 0.2
            listing[name] = (
                rng.choice(DIRTY_NUMBERS) if is_dirty else str(listing[name])
            )
    return {
        "message_id": message_id,
        "scraped_at": _random_timestamp(rng),
        "received_at": START + timedelta(minutes=message_id),
        "id": rng.choice([None, 1, 1, 1, 1, *rng.sample(range(450, 550), 7)]),
        **listing,
    }


def _make_customer(rng: Random) -> dict[str, object]:
    features = {name: int(rng.gauss(20, 5)) for name in CUSTOMER_TRAIT_TYPES} | {
        "year_birth": 1900 if rng.random() < 0.02 else rng.randrange(1950, 2000),
        "income": round(rng.lognormvariate(10.8, 0.4), rng.choice([-4, 2])),
        "complain": int(rng.random() < 0.1),
        "education": _random_category(rng, "School", "College", "College"),
        "marital_status": _random_category(rng, "Wed", "Single", "Apart"),
    }
    response = _random_label(
        rng, features["income"] / 20_000 - features["recency"] / 5, nonsense=9
    )
    row = {"z_costcontact": 4, "z_revenue": 17, **features, "response": response}
    return _inject_missing_values(rng, row, share=0.01)


def _make_passenger(rng: Random) -> dict[str, object]:
    pclass = rng.randint(1, 3)
    sex = rng.choice(["male", "female"])
    row = {
        "pclass": pclass,
        "survived": _random_label(rng, 1 + 2 * (sex == "female") - pclass, nonsense=-1),
        "name": rng.choice(["", *FREE_TEXTS]),
        "sex": sex,
        "age": (
            rng.choice([0.5, 140.0])
            if rng.random() < 0.04
            else float(rng.randrange(18, 45))
        ),
        "sibsp": rng.randrange(3),
        "parch": rng.randrange(3),
        "ticket": str(rng.randrange(99)),
        "fare": rng.choice([0.0, 7.25, round(rng.lognormvariate(3, 1), 2)]),
        "cabin": rng.choice([None, "", "C12"]),
        "embarked": rng.choice(["V", "V", "K", "\uff5e", "\U0001f600"]),
        "boat": rng.choice([None, "L1"]),
        "body": rng.choice([None, 7]),
        "home_dest": rng.choice([None, "unknown", "Unknown", "Port, far"]),
    }
    return _inject_missing_values(rng, row)


def _make_uploads(rng: Random, table_name: str, rows: Rows) -> Rows:
    layout = UPLOAD_LAYOUTS[table_name]
    header = list(layout.types)

    def make_record(row: dict[str, object]) -> list[object]:
        fields = list(row.values())
        if rng.random() < 0.1:
            fields[rng.choice([4, 8, 9])] = rng.choice(DIRTY_NUMBERS)
        return rng.choices(
            [fields, fields[:-1], [*fields, ""], [], [" "]], [95, 1, 2, 1, 1]
        )[0]

    def render_csv(columns: list[str], file_rows: Rows, line_ending: str = "\n") -> str:
        return delimited_text(
            [columns, *map(make_record, file_rows)], layout.delimiter, line_ending
        )

    duplicate_csv = render_csv(header, rows[-20:])
    csv_texts = [
        "\ufeff" + render_csv([name.upper() for name in header], rows[:50], "\r\n"),
        "\n" + render_csv(header, rows[50:-20]).rstrip("\n"),
        duplicate_csv,
        duplicate_csv,
        "",
        render_csv(header, []),
        render_csv(header, []) + layout.delimiter.join(['""'] * len(header)),
    ]
    return [
        {
            "file_id": file_id,
            "file_name": "upload.csv",
            "uploaded_at": START,
            "csv_text": content,
        }
        for file_id, content in enumerate(csv_texts)
    ]
