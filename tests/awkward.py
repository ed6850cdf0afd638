"""Generate a small synthetic extract covering the edge cases that its schemas allow.

The data is heavily skewed toward one order id, one group of exact duplicates and one email address.
Values have low cardinality, so ties and duplicates are common, and the dates have multi-year gaps.
"""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillmark.sources.extracts import SCHEMAS, get_extract_path

_EDGE_CASE_EMAILS = [
    None,
    "",
    "@",
    "none",
    "a＠b",
    " Pad@x ",
    'q"uo,te@x',
    "b\\s@x",
    "ÅSA@x",
    "åsa@x",
]
_EDGE_CASE_AMOUNTS = [None, math.nan, 0.0, -0.0, -12.5, 1e7, 0.25]
_INVALID_DATES = [
    "",
    "soon",
    "2025-02-30",
    "0000-01-01",
    " 2025-01-05",
    "2025-01-05T08:00",
    "2025",
]
_MALFORMED_LINES = [
    " ",
    "a,b",
    "a,b,1,2,3,4",
    'a,"open,1,2',
    'a,in"side,1,2',
    'a,"x"y,1,2',
    ",b,1,2",
    '"",1,2,3,x',
    "a,b, 1,2",
    "a,b,1f,2",
    "a,b,Infinity,2",
    "a,1,1.5,2,x",
    "a,1,9223372036854775808,2,x",
    "a;1;2;3;x",
]


def write_edge_case_extract(folder: Path) -> str:
    rng = random.Random(7)
    transactions = [
        _random_transaction(rng, f"o{rng.randrange(4000)}") for _ in range(5000)
    ]
    transactions += [_random_transaction(rng, "hot") for _ in range(1500)]
    transactions += [("hot", "stuck@x", 5.0, "2025-03-03")] * 1500
    transactions += [(f"twin{i}", "guest@x", 9.5, "2025-02-02") for i in range(1500)]
    transactions += [
        (f"bad{i}", None, -1.0, date_str) for i, date_str in enumerate(_INVALID_DATES)
    ]
    rng.shuffle(transactions)

    marketing = [_random_campaign_row(rng) for _ in range(3000)]
    marketing += rng.choices(marketing, k=300)
    for i, spend in enumerate([0.0, None, math.nan, math.inf]):
        date_str = f"2024-12-{20 + i}"
        marketing += [("special", spend, 10, 1, date_str)] * 2
        transactions.append((f"special{i}", "guest@x", 40.0, date_str))

    transaction_updates = [
        _random_transaction(rng, f"o{rng.randrange(3500, 4400)}") for _ in range(1200)
    ]
    transaction_updates += [_random_transaction(rng, "hot") for _ in range(300)]
    transaction_updates += [
        (f"o{i}", "late@x", 3.0, date_str) for i, date_str in enumerate(_INVALID_DATES)
    ]
    marketing_updates = [_random_campaign_row(rng) for _ in range(700)]
    marketing_updates += [("c1", 1.0, 1, 1, date_str) for date_str in _INVALID_DATES]

    plans = [
        (
            i,
            rng.choice(
                [None, date(2026, 3, 1), date(2026, 3, 2), date(2026, 4, i % 30 + 1)]
            ),
            rng.choice([None, math.nan, math.inf, 0.0, -5.0, 300.0, 900.0, 2500.0]),
            rng.choice([None, 200, 800]),
            rng.choice([None, 10, 30]),
        )
        for i in range(400)
    ]
    return write_extract(
        folder,
        {
            "raw_transactions": transactions,
            "raw_marketing": marketing,
            "transaction_feed": _add_ingestion_metadata(
                rng, transaction_updates + rng.choices(transaction_updates, k=200)
            ),
            "marketing_feed": _add_ingestion_metadata(
                rng, marketing_updates + rng.choices(marketing_updates, k=100)
            ),
            "landing_transactions": _files(rng, transactions[:1500], []),
            "landing_marketing": _files(rng, marketing[:1500], []),
            "unchecked_transactions": _files(rng, transactions[:200], _MALFORMED_LINES),
            "unchecked_marketing": _files(rng, marketing[:200], _MALFORMED_LINES),
            "spend_plans": plans,
            "order_lines": _random_order_lines(rng),
        },
    )


def write_extract(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write an extract as Parquet, leaving any table missing from ``tables`` empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(arrow_table, get_extract_path(str(folder), name))
    return str(folder)


def _random_order_lines(rng: random.Random) -> list[tuple]:
    """Generate lines for known and unknown orders, with exact duplicates and one hot key."""
    categories = [
        None,
        "",
        " ",
        "Unknown",
        "Toys",
        " toys ",
        "TOYS",
        "Küche",
        "a,b",
        "\tbooks",
    ]
    amounts = [
        *_EDGE_CASE_AMOUNTS,
        math.inf,
        *(quarters / 4 for quarters in range(1, 60)),
    ]
    keys = [
        (f"o{order}", line)
        for order in range(500, 4200)
        for line in range(rng.randrange(4))
    ]
    keys += [("hot", line) for line in range(2000)] + [("bad0", 1)]
    lines = [(*key, rng.choice(categories), rng.choice(amounts)) for key in keys]
    reconciled_lines = [("twin0", 1, "Toys", 12.0), ("twin0", 2, None, -2.5)]
    return lines + rng.choices(lines, k=500) + reconciled_lines


def _random_date_string(rng: random.Random) -> str | None:
    if rng.random() < 0.04:
        return None
    start = rng.choices(
        [date(2025, 1, 1), date(2024, 1, 20), date(2018, 5, 1)], [20, 2, 1]
    )[0]
    day = start + timedelta(rng.randrange(130 if start.year == 2025 else 15))
    return (
        f"{day.year}-{day.month}-{day.day}" if rng.random() < 0.1 else day.isoformat()
    )


def _random_transaction(rng: random.Random, order_id: str) -> tuple:
    emails = [f"Buyer{rng.randrange(700)}@x", "guest@x", rng.choice(_EDGE_CASE_EMAILS)]
    amounts = [rng.randrange(1, 400) / 4, rng.choice(_EDGE_CASE_AMOUNTS)]
    date_str = "2025-05-10" if order_id.endswith("7") else _random_date_string(rng)
    return (
        order_id,
        rng.choices(emails, [5, 4, 1])[0],
        rng.choices(amounts, [6, 1])[0],
        date_str,
    )


def _random_campaign_row(rng: random.Random) -> tuple:
    campaign = rng.choice(
        [f"c{rng.randrange(25)}", f"c{rng.randrange(25)}", "brand", "C1 "]
    )
    spend = rng.randrange(4, 800) / 4
    clicks = int(spend**0.7 * rng.uniform(1, 3))
    return (
        campaign,
        rng.choices([spend, None, 0.0, -spend], [30, 1, 1, 1])[0],
        rng.choices([clicks, None, -1], [30, 1, 1])[0],
        rng.choices(
            [rng.randrange(clicks // 8 + 1), None, -2, clicks + 1], [30, 1, 1, 1]
        )[0],
        _random_date_string(rng),
    )


def _add_ingestion_metadata(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend shuffled row ids and timestamps that often tie, some just before midnight."""
    start = datetime(2025, 3, 25, 23, 59, 59, 999_999)
    return [
        (row_id, start + timedelta(hours=6 * rng.randrange(200)), *row)
        for row_id, row in zip(rng.sample(range(len(rows)), len(rows)), rows)
    ]


def _files(
    rng: random.Random, rows: list[tuple], malformed_lines: list[str]
) -> list[tuple]:
    """Split rows across CSV files, including a record-like header and a header-only file."""
    lines = [_format_csv_line(rng, row) for row in rows if math.inf not in row]
    mixed_lines = lines[100:] + malformed_lines
    rng.shuffle(mixed_lines)
    files = {
        "sound.csv": [lines[0], *lines[:100], ""],
        "mixed.csv": ["", *mixed_lines],
        "bare.csv": ["only,a,header"],
    }
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _format_csv_line(rng: random.Random, row: tuple) -> str:
    def format_field(value) -> str:
        text = "" if value is None else "NaN" if value is math.nan else str(value)
        should_quote = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    return ",".join(map(format_field, row))
