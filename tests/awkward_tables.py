"""Generate edge-case and malformed rows for tests. All data, including the defects, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.schemas import TABLE_SCHEMAS
from tests.support import GOOD_RECORD, aged

FIRST_ID = 10**12
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
NAMES = [
    "Orva Mills",
    "ORVA MILLS",
    " Orva Mills ",
    'Quote "Q", Comma',
    "Line\nBreak",
    "#Hash\\",
    "",
    " ",
    None,
]
COUNTRIES = ["India", "INDIA", " Japan", "United States", "none", "", " ", None]


def _raw_events(pick):
    field_variants = {
        "channel": ["csv", "api", "csv", "api", "CSV"],
        "event_id": ["E-1", "e-1", " E-1", "", NO_BREAK_SPACE, None],
        "company_name": [
            *NAMES,
            f"orva{NO_BREAK_SPACE}\tmills ,,",
            "Orva Mills Pvt. Ltd.",
            "Orva Mills , Ltd",
            "orva mills ltd., pvt ltd",
            "Ltd",
            ", Pvt Ltd",
            ",",
        ],
        "category": [
            "Finance",
            " FRAUD\x1f",
            "fraud",
            "financial",
            "fraud-reputation",
            None,
        ],
        "severity": ["1", "5.999", "+3", "2e0", " 4. ", "3", "2", "1e999", "0x4"],
        "confidence": [
            "0",
            "1",
            "0.25",
            "0.2499",
            ".5",
            "0.333333333333",
            "0.00125",
            "-0.0001",
        ],
        "published_at": [
            *map(aged, (-1, 6, 7, 8, 30, 31)),
            "1-1-0001",
            "2026-07-03",
            "2026-02-30",
            "2026-7-3",
        ],
        "country": [*COUNTRIES, "u.s.a.", "GUINEA-BISSAU", "united  kingdom"],
        "description": [
            "a b c d e f g",
            " A B C D E F G",
            "a b c d e f g h i j",
            "g, f, e, d, c, b, a",
            "?",
            "",
            None,
        ],
    }
    for i in range(900):
        received_at = datetime(2026, 6, 28) + timedelta(
            hours=24 * pick(range(8)), microseconds=pick([0, 0, 1])
        )
        fields = {name: pick(values) for name, values in field_variants.items()}
        yield {
            **fields,
            "arrival_no": FIRST_ID + i,
            "received_at": received_at,
            "source": pick(NAMES),
        }


def _scoring_records(pick):
    ages = [
        -4000,
        -40,
        -9,
        -1,
        0,
        3,
        6,
        7,
        8,
        9,
        23,
        24,
        29,
        30,
        31,
        32,
        54,
        59,
        60,
        61,
        200,
    ]
    edge_case_times = [
        "2026-7-4t1:2:3z",
        " 2026-07-04T01:02:03Z",
        "2026-02-30T00:00:00Z",
        "1969-12-31T23:59:59Z",
        None,
    ]
    for i in range(900):
        yield {
            "record_no": FIRST_ID + 7 * i,
            "received_at": pick(
                [
                    datetime(2026, 7, 1),
                    datetime(2026, 6, 30, 23, 59),
                    datetime(2026, 7, 24, 12),
                ]
            ),
            "company_name": pick(NAMES) if i % 3 == 0 else f"Small {pick(range(110))}",
            "category": pick(
                [
                    "financial",
                    " financial",
                    "FINANCIAL",
                    "leadership",
                    "supply_chain",
                    "x",
                    "",
                    None,
                ]
            ),
            "severity": pick([1, 2, 3, 4, 4, 5, 5, 5, 9, 0, -1, None]),
            "confidence": pick(
                [
                    1.0,
                    1.0,
                    0.875,
                    0.7,
                    0.5,
                    0.49975,
                    0.00025,
                    -0.35,
                    1.7,
                    math.nan,
                    math.inf,
                    None,
                ]
            ),
            "published_at": pick([*map(aged, ages), *edge_case_times]),
            "country": pick(COUNTRIES),
        }


def _past_ratings(pick):
    for name in ["Orva Mills", "orva mills", *(f"Small {i}" for i in range(30))]:
        for rated_on in {
            pick([date(2026, 7, day) for day in (1, 15, 16, 17, 24, 31)])
            for _ in range(4)
        }:
            rating = pick([10.0, 55.5, 90.25, math.nan, math.inf, None])
            level = pick(["LOW", "low", "High", "MEDIUM", " HIGH", "", None])
            row = {
                "company_name": name,
                "rated_on": rated_on,
                "rating": rating,
                "risk_level": level,
            }
            yield from [row] * pick([1, 3])
    yield {
        "company_name": "Orva Mills",
        "rated_on": date(2026, 4, 1),
        "rating": None,
        "risk_level": None,
    }


def _read_requests(pick):
    for i in range(400):
        request = {
            "request_id": FIRST_ID + i,
            "endpoint": pick(["companies", "company", "events", "page", "Page"]),
            "company_name": pick([*NAMES, "small 7"]),
            "risk_level": pick(["high", "LOW", " LOW", "", None, None]),
            "country": pick([*COUNTRIES, None, None]),
            "category": pick(["FINANCIAL", "finance", "", None, None]),
            "minimum_score": pick([0.0, 40.0, 70.0, -5.0, math.nan, None, None]),
            "row_limit": pick([1, 3, 4, 9, 40, 0, -1, None, None, 2**31 - 1]),
            "page": pick([1, 2, 3, 14, 15, 0, -2, 2**31 - 1, None]),
            "page_size": pick([1, 7, 99, 100, 101, 0, None]),
        }
        yield from [request] * pick([1, 1, 2])


def _random_api_items(pick):
    malformed = [
        {},
        {"severity": 4, "confidence": True, "country": None, "Source": "x"},
        None,
        7,
        [GOOD_RECORD],
        "{}",
    ]
    return [pick([GOOD_RECORD, GOOD_RECORD, *malformed]) for _ in range(pick(range(5)))]


def _api_responses(pick):
    for feed in range(60):
        for page in [0, *range(1, pick(range(1, 7))), *pick([[], [], [9], [70_000]])]:
            for attempt in pick(
                [[1], [1], [1], [1, 2], [1, 2, 3], [2], [1, 3], [0, 4]]
            ):
                envelope = {
                    "total": pick([12, 0, "12", 12.5, 2**63, None]),
                    "has_more": pick(
                        [True] * 25 + [1, "no", [0], False, None, 0, "", [], {}]
                    ),
                    "results": pick([_random_api_items(pick)] * 8 + [None, {"a": 1}]),
                }
                valid_json = json.dumps(envelope)
                body = pick(
                    [valid_json] * 40
                    + [valid_json[:-1], valid_json + "}", "[]", "null", "7", "", None]
                )
                response = {
                    "feed_id": FIRST_ID + feed,
                    "page": page,
                    "attempt": attempt,
                    "body": body,
                }
                yield from [
                    {**response, "http_status": pick([200] * 8 + [299, 300, 503, None])}
                ] * pick([1, 1, 2])


def _json_files(pick):
    valid_contents = [
        json.dumps(_random_api_items(pick), indent=pick([None, 1])) for _ in range(8)
    ]
    for i, content in enumerate(
        [*valid_contents, json.dumps(GOOD_RECORD), "[{}] x", "[{}", "", "null"]
    ):
        yield {"file_id": i - 100, "file_name": "same.json", "content": content}


def _csv_files(pick):
    header = ",".join(GOOD_RECORD)
    record = ",".join(GOOD_RECORD.values())
    contents = [
        "",
        header,
        f"{header}\r\n\r\n{record}",
        f'description,company_name\n"two\r\nlines",Orva\n,\n""\n',
    ]
    for i, content in enumerate(contents):
        yield {"file_id": i - 100, "file_name": "same.csv", "content": content}


_EXTRA_ROWS = {
    "raw_events": _raw_events,
    "scoring_records": _scoring_records,
    "past_ratings": _past_ratings,
    "read_requests": _read_requests,
    "api_responses": _api_responses,
    "json_files": _json_files,
    "csv_files": _csv_files,
}


def write_edge_case_tables(source_dir, target_dir):
    """Copy the tables in `source_dir` to `target_dir`, adding edge-case rows and randomizing the row order."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rng = random.Random(name)
        rows = table.to_pylist() + (
            list(_EXTRA_ROWS[name](rng.choice)) if name in _EXTRA_ROWS else []
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
