"""Copies of tables with injected nulls, extreme values, edge-case strings, duplicates and skew."""

from __future__ import annotations

import random
from collections.abc import Collection
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Synthetic strings that exercise edge cases in readers, comparisons, parsers and labels.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "  a ",
    'a"b',
    '"',
    "a,b",
    "a\tb",
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    "\\N",
    "null",
    "#x",
    "all",
    "unknown",
    "A",
    "B",
    "😀",
    "Ａ",
    "𐐀live",
    "LIVE_remix",
    "<b>&amp;</b>",
    "%s",
    "7.5\n",
    " 7 ",
    "-1",
    "1e3",
    "ЖИЛЬЁ свадьбу",
    "2019-02-29T00:00:00",
    "2019-03-10T02:30:00",
    "2019-08-09 23:59:59-04:00",
]
VALUES_BY_TYPE = {
    "string": EDGE_CASE_STRINGS,
    "double": [0.0, -0.0, -1.5, 1e-7, 2.5, 5.0, 20.0, 120.0, 2500.0, 3500.0, 1e9],
    "int32": [-7, -1, 0, 1, 2, 20, 1000],
    "int64": [-7, -1, 0, 1, 2, 20, 1000],
    "bool": [False, True],
    "date32[day]": [date(1969, 12, 31), date(2020, 2, 29)],
    "timestamp[us]": [
        datetime(1969, 12, 31, 23),
        datetime(2018, 12, 31, 23, 59, 59, 999_999),
        datetime(2019, 3, 10, 2, 30, 0, 123_456),
    ],
}
MONEY_VALUES = [-5.25, 0.0, 0.01, 28_000.0, 1e11 + 0.25]
VALUES_BY_COLUMN = {
    "revenue": MONEY_VALUES,
    "costs": MONEY_VALUES,
    "ts": [
        -30_500,
        0,
        1_552_185_000_000,
        1_569_347_970_000,
        1_569_349_800_999,
        1_569_351_630_000,
    ],
}

# Table name -> (primary key or None, other non-nullable columns).
TABLE_CONSTRAINTS = {
    "feed_log": ("event_id", []),
    "site_visits": (None, ["start_ts"]),
    "site_orders": ("transaction_id", ["uid", "buy_ts", "revenue"]),
    "ad_costs": (None, ["dt"]),
    "call_stats": (None, ["user_id"]),
    "mobile_users": ("user_id", ["reg_date"]),
    "mobile_usage": ("record_id", ["user_id", "service"]),
    "gym_members": ("member_id", []),
    "game_titles": ("row_no", []),
    "flat_listings": ("row_no", []),
    "borrowers": ("row_no", []),
    "music_plays": (None, ["user_id"]),
}
MUTATION_RATE = 0.03
FILES_PER_TABLE = 3


def write_edge_case_copy(
    source_dir: str,
    target_dir: Path,
    name: str,
    primary_key: str | None,
    non_null_cols: Collection[str],
) -> None:
    rng = random.Random(name)
    source_table = pq.read_table(f"{source_dir}/{name}.parquet")
    rows = source_table.to_pylist()
    if primary_key is not None:
        rows = list({row[primary_key]: row for row in rows}.values())

    for field in source_table.schema:
        choices = VALUES_BY_COLUMN.get(field.name, VALUES_BY_TYPE[str(field.type)])
        for row in rows:
            if field.name != primary_key and rng.random() < MUTATION_RATE:
                inject_null = field.name not in non_null_cols and rng.random() < 0.3
                row[field.name] = None if inject_null else rng.choice(choices)

    if primary_key is None or name == "site_orders":
        rows += [rows[-1]] * (len(rows) // 2) + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)

    table_dir = target_dir / f"{name}.parquet"
    table_dir.mkdir()
    for part in range(FILES_PER_TABLE):
        part_table = pa.Table.from_pylist(
            rows[part::FILES_PER_TABLE], source_table.schema
        )
        pq.write_table(part_table, table_dir / f"part-{part}.parquet")
