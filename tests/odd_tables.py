"""Generate small versions of the standard tables, sampled from pools of edge-case values.

The pools are small, so ties, nulls and duplicate keys are common. All data, including the
malformed lines, is synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 4, 10, 22, tzinfo=timezone.utc)

CODES = [
    None,
    "",
    " ",
    "a1",
    "A1",
    "A1 ",
    "é2",
    "\U0001f3810",
    "�1",
    *(f"P{n}" for n in range(30)),
]
CATEGORIES = [None, "", "Tools", "TOOLS", "Café", "Toys"]
STORES = [
    None,
    "",
    " ",
    "Acme",
    "ACME",
    " acme\t",
    "Märkte Süd",
    "MÄRKTE  SÜD",
    "O'Neil & Kin",
]
TITLES = [None, "", "  ", "Saw", 'A "long"\tsaw\n', "鋸", "true", "{}"]
PRICES = [
    None,
    "",
    "0",
    "12.5",
    " $1,299.00 ",
    "$7",
    "1,29",
    "3.456",
    "$1 - $2",
    "9,99 €",
    "5\n",
]
LISTS = [
    None,
    [],
    [None],
    [""],
    ["a"],
    ["a", None],
    ["a", "b"],
    ["a > b"],
    ["b", "", "a", "c"],
]
DETAILS = [
    None,
    "",
    "{}",
    "[]",
    '{"a":1} x',
    '{"a":1,"a":2}',
    '{"a":"x","B":null}',
    '{"a":"y","b":{"a":"x"}}',
    '{"a":1}',
]
RATING_TEXTS = [
    None,
    "",
    " 4.5 ",
    "+4.",
    ".5",
    "45e-1",
    "-NaN",
    "INFINITY",
    "4.5d",
    "4,5",
    "0x1p3",
]
COUNT_TEXTS = [
    None,
    "",
    "\t150\n",
    "+7",
    "-0",
    "150.0",
    "1_000",
    "１２",
    str(2**63),
    str(-(2**40)),
]
MALFORMED_LINES = [
    "",
    " ",
    "null",
    "7",
    "[{}]",
    "{",
    "{'a':1}",
    '{"a":NaN}',
    "{} {}",
    "{},{}",
    '{"a":{"b":1,"b":1}}',
]
UNDECLARED_KEYS = [
    "Price",
    "PRICE",
    "ship.weight",
    "seller note",
    "",
    'it\'s `odd` "here"',
    "${x}",
    "ingestion_date",
    "größe",
]
JSON_VALUES = [
    None,
    True,
    False,
    0,
    10.0,
    12.5,
    "",
    "x",
    "true",
    "[]",
    [],
    {},
    [1, None],
    {"z": "\U0001f381", "a": None},
]
CONFIGS = ["tools", "Tools", "a/b c=d%", "001", ""]


def write_edge_case_tables(output_dir, reference_dir, seed=7):
    """Write the edge-case tables to `output_dir`, using the table schemas in `reference_dir`."""
    choice = random.Random(seed).choice
    tables = {
        "product_feed": _random_feed(choice),
        "product_records": [_random_record(choice, n) for n in range(60)],
        "flat_listings": [_random_listing(choice) for _ in range(120)],
        "product_catalog": _random_catalog(choice),
        "ingest_runs": _runs(choice),
        "batch_log": _random_batch_log(choice),
        "source_configs": [
            {"config_name": config, "target_table": target}
            for config, target in [
                ("tools", "shed"),
                ("Tools", "Shed"),
                ("001", "shed"),
                ("", "a.b-c"),
                ("idle", "none"),
            ]
        ],
    }
    for name, records in tables.items():
        random.Random(seed).shuffle(records)
        _write_table(output_dir, reference_dir, name, records)
    return output_dir


def write_empty_tables(output_dir, reference_dir):
    for path in reference_dir.glob("*.parquet"):
        _write_table(output_dir, reference_dir, path.stem, [])
    return output_dir


def _write_table(output_dir, reference_dir, name, records):
    schema = pq.read_schema(reference_dir / f"{name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
    )


def _random_timestamp(choice):
    return START + timedelta(
        days=choice([0, 1, 4, 9]),
        minutes=choice([0, 1, 2, 59, 60, 150]),
        microseconds=choice([0, 1]),
    )


def _random_line(choice):
    record = {
        "parent_asin": choice(CODES),
        "main_cat": choice(CATEGORIES),
        "store": choice(STORES),
        "price": choice(PRICES),
        "average_rating": choice([4.5] * 40 + RATING_TEXTS + JSON_VALUES),
        "rating_number": choice([3, 31.0, -4.7] * 20 + COUNT_TEXTS + JSON_VALUES),
        "title": choice(TITLES + JSON_VALUES),
        "details": choice(JSON_VALUES),
        "features": choice(LISTS + JSON_VALUES),
        "images": [choice(JSON_VALUES), choice(JSON_VALUES)],
    }
    if choice(range(10)) == 0:
        record[choice(UNDECLARED_KEYS)] = choice(JSON_VALUES)
    sampled_fields = {
        key: value
        for key, value in record.items()
        if choice(range(4)) or key in UNDECLARED_KEYS
    }
    return (
        choice(["", " "])
        + json.dumps(sampled_fields, ensure_ascii=choice([True, False]))
        + choice(["", "\t"])
    )


def _random_feed(choice):
    lines, seq = [], -(2**62)
    for n in range(403):
        seq += choice([1, 1, 1, 2, 2**14, 2**38, 2**52])
        in_outage = 100 <= n < 140
        line = {
            "config_name": "tools" if in_outage else choice(CONFIGS),
            "split_name": (
                "full" if in_outage else choice(["full", "full", "updates", "FULL"])
            ),
            "fetched_at": choice([None] + [_random_timestamp(choice)] * 9),
            "raw": (
                choice(MALFORMED_LINES)
                if in_outage or choice(range(10)) == 0
                else choice(["{}"] + [_random_line(choice)] * 30)
            ),
        }
        lines.append(
            {**(choice(lines) if n > 150 and n % 9 == 0 else line), "seq": seq}
        )
    return lines


def _random_product(choice):
    return {
        "parent_asin": choice(CODES),
        "main_cat": choice(CATEGORIES),
        "store": choice(STORES),
        "title": choice(TITLES),
        "price": choice(PRICES),
        "details": choice(DETAILS),
        "average_rating": choice([None, math.nan, -1.0, 1.0, 4.5, 5.0, math.inf]),
        "rating_number": choice([None, -4, 0, 3, 3, 2**40]),
        "features": choice(LISTS),
        "categories": choice(LISTS),
        "bought_together": choice(
            [None, [], [choice(CODES)], [choice(CODES), choice(CODES), "unknown"]]
        ),
    }


def _random_catalog(choice):
    catalog = []
    for _ in range(250):
        ingested_at = _random_timestamp(choice)
        row = {
            **_random_product(choice),
            "ingestion_timestamp": ingested_at,
            "ingestion_date": choice([ingested_at.date()] * 9 + [START.date()]),
        }
        reloaded_row = {
            **row,
            "ingestion_timestamp": ingested_at + timedelta(seconds=choice([1, 4000])),
        }
        catalog += choice(
            [
                [row],
                [row, row],
                [row, reloaded_row],
                [row, {**row, "features": choice(LISTS)}],
            ]
        )
    return catalog


def _random_record(choice, index):
    image = {"large": choice(TITLES), "variant": None}
    return {
        **_random_product(choice),
        "record_id": index * 3 - 5,
        "rating_number": choice(
            [None, 4.7, -4.7, math.nan, -math.inf, 2.0**63, -(2.0**63), 1e18]
        ),
        "price": choice(
            [None, Decimal("0.00"), Decimal("12.50"), Decimal("-99999999.99")]
        ),
        "images": choice([None, [], [None], [image, None]]),
        "details": choice([None, {}, {"brand": "Zoë \U0001f381", "specs": {}}]),
        "metadata": choice(LISTS),
        "in_stock": choice([None, True, False]),
    }


def _random_listing(choice):
    return {
        **_random_product(choice),
        "listing_id": choice(range(20)),
        "average_rating": choice(RATING_TEXTS),
        "rating_number": choice(COUNT_TEXTS),
        "features": choice([None, "", "a|b"]),
        "discontinued": choice([None, True, False]),
    }


def _runs(choice):
    return [
        {
            "run_id": run_id,
            "target_table": "single" if run_id == 3 else choice(["shed", "Shed"]),
            "batch_size": 10,
            "max_batches": choice([None, 0, -1, 2, 5]),
            "started_at": START,
        }
        for run_id in range(12)
    ]


def _random_batch_log(choice):
    errors = [
        None,
        "",
        " \n x",
        "Timeout after 30 s\nat 1",
        " TIMEOUT after 4 s ",
        "ÉCHEC ４2\r\n",
    ]
    log = []
    for run_id in range(2, 14):
        logged_at = START
        for batch_no in range(choice([2, 16, 40])):
            logged_at += timedelta(
                seconds=choice([-1, 0, 2, 3, 3, 300, 300.000001, 900])
            )
            entry = {
                "run_id": run_id,
                "batch_no": batch_no + (2**14 - 8 if run_id % 3 == 0 else 0),
                "records_read": 10 if run_id == 3 else choice([0, 4, 10, 10, 12]),
                "records_rejected": choice([None, 0, 3]),
                "status": (
                    "error"
                    if run_id == 4
                    else choice(["ok"] * 6 + ["OK", "empty", "write_failed"])
                ),
                "error": choice(errors),
                "elapsed_s": choice(
                    [None, math.nan, math.inf, -1.0, 0.0]
                    + [1.5 * batch_no] * (run_id % 4)
                ),
                "logged_at": logged_at,
            }
            log += [entry] * choice([0, 1, 1, 1, 1, 1, 1, 2])
    return log
