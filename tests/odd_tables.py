"""Small edge-case tables that satisfy only the constraints guaranteed by the schemas.

All ids, texts and corrupted payloads in this module are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HOT_USER, HOT_PRODUCT = "bulk", "bestseller"

# Ids that differ only in case, padding, leading zeros or Unicode form, that need quoting in CSV and
# JSON, or that sort differently by code point than in UTF-16.
EDGE_CASE_IDS = [
    "a",
    "A",
    " a",
    "a ",
    "7",
    "007",
    "10",
    "9",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
    'x,"y',
]
EDGE_CASE_IDS += [
    "back\\",
    "two\r\nlines",
    "null",
    "\N{FULLWIDTH TILDE}",
    "\N{GRAPES}",
    " ",
    "long" * 60,
]
USERS = [HOT_USER, *EDGE_CASE_IDS, *(f"u{i}" for i in range(25))]
PRODUCTS = [HOT_PRODUCT, *EDGE_CASE_IDS, *(f"p{i}" for i in range(15))]

EDGE_CASE_SCORES = [
    None,
    "",
    " ",
    "4.9",
    " 4",
    "2 ",
    "3e0",
    "+5",
    ".5e1",
    "0",
    "6",
    "-0.5",
    "5.5",
    "NaN",
]
EDGE_CASE_SCORES += ["Infinity", "five", "4,5", "4f", "0x4p0", "1e10"]
EDGE_CASE_TIMES = [
    None,
    "",
    "-1",
    "0",
    "2024-02-06",
    "1707868800000",
    "1708473600.5",
    "9999999999",
    " 17",
    "1e3",
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"ping",
    b"\x8b\x1f\xc3(",
    b'{"user_id": "a", "score": 5, "ti',
]
EDGE_CASE_PAYLOADS += [
    b'[{"user_id": "a", "product_id": "a", "score": 5, "time": 1}]',
    b'"text"',
    b"5",
]
EDGE_CASE_FIELDS = [
    {"score": 4.5},
    {"score": 5.0},
    {"score": "5"},
    {"score": None},
    {"score": 0},
    {"score": 9},
]
EDGE_CASE_FIELDS += [
    {"time": 2**31},
    {"time": -5},
    {"time": "1"},
    {"user_id": 7},
    {"user_id": None},
]
EDGE_CASE_FIELDS += [
    {"product_id": ""},
    {"score": {"stars": 5}},
    {"client": {"score": 1}},
    {"time": [1]},
]

# Daylight saving time starts on this date in the test time zone, skipping an hour.
START_TIME = datetime(2025, 3, 9)
START_EPOCH_SECONDS = int((START_TIME - datetime(1970, 1, 1)).total_seconds())

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us")
TABLE_SCHEMAS = {
    "raw_reviews": {"review_id": NUMBER}
    | dict.fromkeys(
        ["user_id", "product_id", "score", "review_time", "summary", "review_text"],
        TEXT,
    ),
    "review_files": {"file_name": TEXT, "file_text": TEXT},
    "topic_messages": {"msg_offset": NUMBER, "sent_at": TIME, "payload": pa.binary()},
    "event_log_files": {"file_name": TEXT, "modified_at": TIME, "file_text": TEXT},
    "user_labels": {"user_index": NUMBER, "user_id": TEXT},
    "product_labels": {"product_index": NUMBER, "product_id": TEXT},
    "user_factors": {"user_index": NUMBER, "features": pa.list_(pa.float32())},
    "product_factors": {"product_index": NUMBER, "features": pa.list_(pa.float32())},
    "stored_recommendations": {"user_id": TEXT, "recommendations": pa.list_(TEXT)},
    "lookup_requests": {"request_id": NUMBER, "requested_at": TIME, "user_id": TEXT},
}


def write_empty_tables(output_dir: Path) -> str:
    return write_tables(output_dir, {})


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    reviews = _make_reviews(rng)
    tables = {
        "raw_reviews": reviews,
        "review_files": [
            ("a.csv", "UserId,ProductId,Score,Time\nu,p,5,1\n"),
            ("b.csv", ""),
        ],
        "topic_messages": [
            (_make_key(i), _random_timestamp(rng), _make_payload(rng))
            for i in range(400)
        ],
        "event_log_files": _make_log_files(rng, reviews),
        "stored_recommendations": _make_stored_recommendations(rng),
        "lookup_requests": _make_requests(rng),
    }
    for entity, ids in (("user", USERS), ("product", PRODUCTS)):
        labels = [(_make_key(i), id_) for i, id_ in enumerate([*ids[:-6], "retired"])]
        vectors = [[rng.randrange(12) / 8 for _ in range(10)] for _ in labels]
        vectors[3:10] = [
            [0.0] * 10,
            [0.0] * 10,
            *[vectors[0]] * 4,
            [2 * x for x in vectors[0]],
        ]
        tables[f"{entity}_labels"] = labels
        tables[f"{entity}_factors"] = [
            (_make_key(i), v) for i, v in enumerate(vectors) if i % 12 != 11
        ]
        tables[f"{entity}_factors"].append((-1, [9.0] * 10))
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, columns in TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_key(i: int) -> int:
    """Map an index to a non-contiguous key; all but the first few keys exceed 32 bits."""
    return i * 700_000_001


def _random_pair(rng: random.Random) -> tuple[str, str]:
    user = HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)
    return user, HOT_PRODUCT if rng.random() < 1 / 3 else rng.choice(PRODUCTS)


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(
        minutes=30 * rng.randrange(-8, 60), microseconds=rng.choice([0, 0, 1, -1])
    )


def _make_reviews(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(600):
        score = (
            rng.choice(EDGE_CASE_SCORES)
            if rng.random() < 0.15
            else str(rng.randint(1, 5))
        )
        review_time = 1_640_995_200 + 86_400 * 45 * rng.randrange(20)
        rows.append(
            (
                *_random_pair(rng),
                score,
                rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.1 else str(review_time),
            )
        )
    rows += rows[:25]
    rows += [
        (None, "a", "5", "1"),
        ("", None, None, None),
        ("a", "", "5", "1"),
        ("a", None, "x", ""),
    ]
    rows += [
        ("hermit", "niche", "3", "1672531199"),
        ("hermit", "rare", "4", "1672531200"),
    ]
    rows += [(f"once{i}", rng.choice(PRODUCTS), "5", "1700000000") for i in range(20)]
    texts = [
        None,
        "",
        'so "good",\nreally',
        "ends in \\",
        "carriage\rreturn",
        "x" * 30_000,
    ]
    return [
        (_make_key(i), *row, rng.choice(texts[:-1]), rng.choice(texts))
        for i, row in enumerate(rows)
    ]


def _make_payload(rng: random.Random) -> bytes | None:
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_PAYLOADS)
    user, product = _random_pair(rng)
    event_time = (
        START_EPOCH_SECONDS
        + 1_800 * rng.randrange(-8, 60)
        + rng.choice([0, 0, 0, 1, -1, -(10**8)])
    )
    event = {
        "user_id": user,
        "product_id": product,
        "score": rng.randint(1, 5),
        "time": event_time,
    }
    if rng.random() < 0.15:
        event |= rng.choice(EDGE_CASE_FIELDS)
    fields = rng.sample(list(event.items()), len(event))
    return json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5).encode()


def _make_log_files(rng: random.Random, reviews: list[tuple]) -> list[tuple]:
    replayed_events = [
        json.dumps(
            {
                "user_id": user,
                "product_id": product,
                "score": int(score) - i % 2,
                "time": int(time),
            }
        )
        for i, (_, user, product, score, time, *_) in enumerate(reviews[:60])
        if score and time and score.isdigit() and time.isdigit()
    ]
    names = [f"part-{i}.json" for i in range(30)]
    names += [
        ".part-1.json",
        "Part-1.json",
        "part-1.json.tmp",
        "copy-part-1.json",
        "part-1xjson",
    ]
    files = []
    for name in names:
        lines = [
            (_make_payload(rng) or b" \t").decode(errors="replace")
            for _ in range(rng.randrange(5))
        ]
        lines += rng.sample(replayed_events, rng.randrange(3))
        text = rng.choice(["\n", "\r\n", "\n\n"]).join(lines)
        files.append((name, START_TIME + timedelta(hours=rng.randrange(6)), text))
    return files


def _make_stored_recommendations(rng: random.Random) -> list[tuple]:
    edge_case_lists = [
        None,
        [],
        [None],
        [None, "a", "a", None, "A", "7", HOT_PRODUCT],
        ["gone", "gone"],
        PRODUCTS,
    ]
    regular_rows = [(user, rng.sample(PRODUCTS[:12], 5)) for user in USERS[:25]]
    return regular_rows + list(
        zip([*USERS[25:31], "stranger"], [*edge_case_lists, ["", "a"]])
    )


def _make_requests(rng: random.Random) -> list[tuple]:
    user_ids = [*USERS, None, None, "", "hermit", "nobody", *[HOT_USER] * 25]
    requests = [
        (_make_key(i), _random_timestamp(rng), rng.choice(user_ids)) for i in range(300)
    ]
    return requests + requests[:20]
