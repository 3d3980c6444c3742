"""Synthetic source exports for tests. All IDs, amounts and malformed lines are fictitious."""

import random
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from salesfloor.sources.feeds import FEEDS, Feed
from salesfloor.sources.schemas import (
    SOURCE_TABLES,
    HOURS_TYPE,
    MONEY_TYPE,
    SourceTable,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 2),
    HOURS_TYPE: pa.decimal128(6, 2),
}

# Opening and closing hour by store, covering regular, unknown, overnight and partially missing hours.
_STORE_HOURS = {
    "10": (10, 20),
    "10 ": (9, 21),
    "020": (0, 0),
    "30": (18, 2),
    "ecom": (8, None),
}
_EDGE_CASE_STORE_IDS = ("ECOM", "0", "-1", "")
_ASSOCIATE_IDS = ("1", "5", "007", "7", "7 ", "81", "82", "83", "", "999900000", "T1")
_LABELS = ("Outlet", "OUTLET", "", ' a, "b"\\\r\nç ', "Full Price", "\rx\n")
_INVALID_TIMESTAMPS = (
    "TBD",
    "",
    "2026-02-30 10:00:00",
    "2026-01-05 24:00:00",
    "2026-1-5 9:00:00",
)
_MALFORMED_FIELDS = (
    "",
    "#VALUE!",
    "2026-02-30",
    "1.234",
    "+5",
    " 5",
    "10000.5",
    '"a,""b"""',
    '"open',
    "1,2",
)


def build_export_table(export: SourceTable, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from rows in the export's column order, casting typed or string values to its schema."""
    columns = zip(*rows, strict=True) if rows else [[] for _ in export.columns]
    typed_columns = zip(export.columns.items(), columns, strict=True)
    return pa.table(
        {
            name: pa.array(values).cast(_ARROW_TYPES[dtype])
            for (name, dtype), values in typed_columns
        }
    )


def write_exports(folder: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write every export to ``folder`` as Parquet. Omitted exports are written as empty tables."""
    for export in SOURCE_TABLES:
        pq.write_table(
            build_export_table(export, rows_by_table.get(export.name, [])),
            folder / f"{export.name}.parquet",
        )
    return str(folder)


def generate_edge_case_exports(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate exports for a small retail chain with frequent nulls, duplicates, zeros, ties and invalid values."""
    rng = random.Random(seed)
    days = [
        date(2025, 10, 30) + timedelta(days=n)
        for n in (*range(9), *range(56, 72), 129, 226, 227, 230)
    ]
    tables: dict[str, list[tuple]] = {export.name: [] for export in SOURCE_TABLES}
    for day in (
        date(2019, 11, 30),
        date(2020, 1, 1),
        date(2023, 1, 1),
        date(2023, 1, 2),
    ):
        tables["pos_lines"] += _lines(rng, day, "10", rng.choice(_ASSOCIATE_IDS))
    for day in days:
        for store in (*_STORE_HOURS, rng.choice(_EDGE_CASE_STORE_IDS)):
            _add_store_day(rng, tables, day, store)

    exports = {}
    for name, rows in tables.items():
        rows += rng.sample(rows, len(rows) // 6)
        rng.shuffle(rows)
        exports[name] = [
            (row_id, *_inject_nulls(rng, row)) for row_id, row in enumerate(rows, 1)
        ]
    exports["pos_lines"] = [
        (*row, datetime(2026, rng.randint(3, 6), 1)) for row in exports["pos_lines"]
    ]
    files = [
        (feed.file_name, _render_feed_file(rng, feed, exports[feed.export.name]))
        for feed in FEEDS * 5
    ]
    files += [
        (FEEDS[0].file_name, None),
        (FEEDS[0].file_name, ""),
        ("notes.txt", "a,b"),
        (".é.CSV", "\n"),
    ]
    exports["drop_files"] = [
        (
            file_id,
            f"delivery {file_id % 2}",
            name,
            datetime(2026, 7, rng.randint(1, 2)),
            content,
        )
        for file_id, (name, content) in enumerate(files, 1)
    ]
    return exports


def _add_store_day(
    rng: random.Random, tables: dict[str, list[tuple]], day: date, store: str
) -> None:
    store_goals = (
        _random_amount(rng, 0, 9000),
        rng.choice([Decimal(0), *[_random_amount(rng, 100, 9000)] * 9]),
    )
    tables["store_goals"].append((store, day, *store_goals))
    if store in _STORE_HOURS:
        hours = rng.choice(
            [
                _STORE_HOURS[store],
                _STORE_HOURS[store],
                (rng.randint(0, 12), rng.randint(10, 23)),
            ]
        )
        tables["store_hours"].append(
            (store, day, *(_timestamp_at_hour(day, hour) for hour in hours))
        )
        tables["staff_roster"].append(
            (store, rng.choice(_ASSOCIATE_IDS), day, *rng.choices(_LABELS, k=3))
        )
    for associate in rng.sample(_ASSOCIATE_IDS, 4):
        key = (store, associate, day)
        tables["pos_lines"] += _lines(rng, day, store, associate)
        hours = Decimal(
            rng.choice(["0", "-1", "3.99", "4", "5.25", "6", "8", "8", "9", "30"])
        )
        goal = rng.choice(
            [Decimal(0), _random_amount(rng, 1, 900), _random_amount(rng, 1, 900)]
        )
        tables["associate_goals"].append((*key, *store_goals, hours, hours, goal))
        tables["reported_sales"].append((*key, _random_amount(rng, -50, 900)))
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            start = _timestamp_at_hour(day, rng.choice([7, 10, 10, 12, 15, 22]))
            shift_bounds = (
                start,
                start + timedelta(hours=rng.choice([0, 5, 8, 9, 14])),
            )
            raw_timestamps = [
                rng.choice(_INVALID_TIMESTAMPS) if rng.random() < 0.1 else str(ts)
                for ts in shift_bounds
            ]
            saved_at = rng.choice(["2025-10-01 08:00:00", "2025-10-02 08:00:00", "9"])
            tables["shift_schedule"].append(
                (*key, *raw_timestamps, rng.choice("RrN"), saved_at)
            )


def _lines(rng: random.Random, day: date, store: str, associate: str) -> list[tuple]:
    lines = []
    for number in range(rng.randint(0, 4) if day.year > 2024 else 3):
        sold_at = _timestamp_at_hour(day, rng.choice([2, 9, 10, 13, 16, 19, 23, 24]))
        code = rng.choice(["1", "1", "1", "1", "2", "01"])
        lines.append(
            (
                number,
                sold_at,
                day,
                store,
                associate,
                code,
                _random_amount(rng, -40, 500),
            )
        )
    if day.day % 7 == 0:
        lines += [(*line[:5], "2", -line[6]) for line in lines]
    return lines


def _render_feed_file(rng: random.Random, feed: Feed, rows: Sequence[tuple]) -> str:
    column_order = rng.sample(
        range(len(feed.headers)), len(feed.headers) - (rng.random() < 0.15)
    )
    lines = [
        ",".join(
            [*(feed.headers[index].title() for index in column_order), '"Note, free"']
        )
    ]
    for row in rng.choices(rows[:40], k=20):
        fields = [
            "" if row[index + 1] is None else str(row[index + 1])
            for index in column_order
        ]
        corrupted_fields = [
            rng.choice(_MALFORMED_FIELDS) if rng.random() < 0.06 else field
            for field in fields
        ]
        lines += [
            ",".join([*corrupted_fields, '"said ""ok"", left"']),
            *[""] * (rng.random() < 0.1),
        ]
    return rng.choice(["", "\N{BOM}", "\N{BOM}\r\n"]) + rng.choice(["\n", "\r\n"]).join(
        lines
    )


def _inject_nulls(rng: random.Random, row: tuple) -> list:
    return [None if rng.random() < 0.03 else value for value in row]


def _random_amount(rng: random.Random, low: int, high: int) -> Decimal:
    return Decimal(rng.randint(low * 100, high * 100)) / 100


def _timestamp_at_hour(day: date, hour: int | None) -> datetime | None:
    return (
        None if hour is None else datetime.combine(day, time()) + timedelta(hours=hour)
    )
