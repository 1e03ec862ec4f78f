"""Small tables sampled from edge-case values, so ties, nulls, duplicates and boundary values often coincide.

All data is synthetic, including the email addresses and the deliberately malformed JSON.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import parse_timestamp

ENTITIES = ["web", "Web", "app", "é/ntity =1", "", "door", "mail", None]
BATCHES = ["b1", "b2", "B2", "007", "7", "", "b 3", *(f"n{i}" for i in range(12))]
EVENTS = [
    "E1",
    "E1",
    "E1",
    "E2",
    "e2",
    "",
    " E1",
    "É",
    "😀",
    "～",
    *(f"X{i}" for i in range(8)),
    None,
]
NAMES = [
    "Alpha",
    "Alpha",
    " ALPHA  ",
    "Alpha  II",
    'Be"ta\\',
    "Ночь\t夜",
    "",
    " ",
    None,
]
VENUES = ["Hall", "Hall", "hall ", "Théâtre", "", None]
CATEGORIES = ["VIP", "VIP", "vip", "Standard", "Economy", "", None]
STATUSES = [
    "confirmed",
    "confirmed",
    "pending",
    "cancelled",
    "refunded",
    "Refunded",
    "",
    None,
]
CURRENCIES = ["USD", "USD", "usd", None]
EMAILS = [
    "ann@example.invalid",
    " Ann@example.invalid",
    "ünï@example.invalid",
    "",
    None,
]
ATTENDEES = ["e3b0c44298fc1c14", "1234567890123456", "aa", "", None]
PRICES = [
    Decimal(text)
    for text in "0 0.01 -0.01 50 50.01 200 1000 1000.01 -12.35 99999999.99 30 20".split()
] + [None]

# Midnight boundaries of extracts and period closes, adjacent timestamps, and a time in a daylight-saving gap.
TIMES = [
    *(
        parse_timestamp(day) + timedelta(microseconds=offset)
        for day in (
            "2025-05-05",
            "2025-06-05",
            "2025-06-09",
            "2025-06-12",
            "2025-06-14",
            "2025-06-16",
        )
        for offset in (-1, 0, 1)
    ),
    parse_timestamp("2025-03-09 02:30:00.250"),
    parse_timestamp("2025-06-10 12:00"),
    None,
]

JSON_PRICES = """12.5 12.50 1.005 -1.005 0.004 -0 1e2 1.5E-1 1e8 99999999.994 99999999.995 "7" "+7.125" "-007.10" "1e2"
    ".5" "5." "" "n/a" "7\\n" "٧" true [1] {"a":1} null""".split()
TIME_TEXTS = [
    "2025-06-09",
    "2025-06-09T00:00:00Z",
    "2025-06-08 23:30:00-05:00",
    "2025-06-10T00:10:00.5+05:45",
    "2025-06-09T00:10:00-00:30",
    "2025-06-11T23:59:59.999999",
    "2025-03-09T02:30:00+00:00",
    "2025-06-13T01:00:00+23:59",
]
BAD_TIME_TEXTS = [
    "2025-02-30",
    "2025-06-09T24:00:00",
    "2025-06-09T23:59:60",
    "2025-06-09T10:00",
    "2025-06-09T10:00:00.1234567",
    "2025-06-09T10:00:00+0100",
    "2025-06-09T10:00:00+24:00",
    "2025-06-09Z",
    " 2025-06-09",
    "2025-06-09\n",
    "2025-6-9",
    "now",
    "",
]
NON_RECORDS = [
    "null",
    "5",
    '"heartbeat"',
    '["T1"]',
    '[{"ticket_id":"T1"}]',
    '"{\\"ticket_id\\":\\"T1\\"}"',
    "{}",
]
MALFORMED_DOCUMENTS = [
    "",
    " ",
    '{"data": [{"ticket_id": "cut',
    '{"data": [{"ticket_id": "glued"}]}{"data": []}',
    '{"data": []} trailing',
    '{"data": []}]',
    "{'data': []}",
    '[{"data": []}]',
    '{"Data": []}',
    '{"data": null}',
    '{"data": "[]"}',
    '{"data": {"ticket_id": "T1"}}',
    "null",
]


class RandomDataGenerator(random.Random):
    def ticket_id(self, num_ids: int = 60) -> str | None:
        """Return a random ticket ID, skewed so that one hot key accounts for a third of the samples."""
        return self.choice(
            [
                "T1",
                "T1",
                *[f"T{self.randrange(num_ids)}"] * 3,
                self.choice(["", "t1", "T1 ", "12", None]),
            ]
        )

    def ticket(self, num_ids: int = 60) -> dict:
        pools = {
            "event_id": EVENTS,
            "event_name": NAMES,
            "venue": VENUES,
            "category": CATEGORIES,
        }
        pools |= {"currency": CURRENCIES, "attendee_email_hash": ATTENDEES}
        return {"ticket_id": self.ticket_id(num_ids)} | {
            name: self.choice(values) for name, values in pools.items()
        }

    def typed_ticket(self, num_ids: int = 60) -> dict:
        return self.ticket(num_ids) | {
            "price": self.choice(PRICES),
            "purchase_timestamp": self.choice(TIMES),
        }

    def record(self, num_ids: int = 60) -> str:
        if self.random() < 0.05:
            return self.choice(NON_RECORDS)
        timestamp = self.choice(TIME_TEXTS * 8 + BAD_TIME_TEXTS + [None, 20250609])
        values = self.ticket(num_ids) | {
            "status": self.choice(STATUSES),
            "purchase_timestamp": timestamp,
        }
        if self.random() < 0.1:
            values[self.choice(["ticket_id", "event_id"])] = self.choice(
                [12, True, [1, "a"], {"a": {"b": None}}]
            )
        json_fields = {
            name: json.dumps(value, ensure_ascii=self.random() < 0.5)
            for name, value in values.items()
        }
        json_fields["price"] = self.choice(JSON_PRICES + ["10"] * 30)
        if self.random() < 0.15:
            name = self.choice(list(json_fields))
            json_fields[name.upper()] = json_fields.pop(name)
        return (
            "{"
            + self.choice([",", " ,\n"]).join(
                f'"{name}":{text}' for name, text in json_fields.items()
            )
            + "}"
        )

    def records(self, num_ids: int) -> str:
        return (
            "["
            + ", ".join(self.record(num_ids) for _ in range(self.choice([0, 1, 3, 6])))
            + "]"
        )

    def one_each(self, *pools: list) -> tuple:
        return tuple(self.choice(pool) for pool in pools)

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def tables(seed: int) -> dict[str, list]:
    rng = RandomDataGenerator(seed)
    files = _generate_stage_files(rng)
    paths = [path for path, _, _ in files] + ["batch_id=gone/tickets.json"]
    actions = ["INSERT"] * 3 + ["DELETE", "insert"]
    return {
        "raw_tickets": _generate_raw_tickets(rng, paths),
        "fact_tickets": _generate_fact_tickets(rng),
        "source_tickets": rng.with_repeats(
            [
                rng.typed_ticket(150)
                | {"status": rng.choice(STATUSES), "entity_name": rng.choice(ENTITIES)}
                for _ in range(250)
            ]
        ),
        "api_responses": _generate_api_responses(rng),
        "stage_files": files,
        "stage_changes": rng.with_repeats(
            [rng.one_each(paths, actions, TIMES[:3]) for _ in range(160)]
        ),
        "batch_audit": _generate_batch_audit(rng),
        "control_calls": _generate_control_calls(rng),
        "watermarks": [
            (entity, watermark, "b0", rng.choice(TIMES))
            for entity, watermark in zip(
                ["web", "Web", "app", "é/ntity =1", "", "mail", "idle"],
                [
                    *rng.sample(TIME_TEXTS, 3),
                    "",
                    None,
                    rng.choice(BAD_TIME_TEXTS[:-1]),
                    TIME_TEXTS[0],
                ],
                strict=True,
            )
        ],
        "vendor_records": _generate_vendor_records(rng),
        "platform_tickets": _generate_platform_tickets(rng),
        "events": _generate_clicks(rng),
    }


def _generate_raw_tickets(rng: RandomDataGenerator, paths: list[str]) -> list:
    records = [rng.record() for _ in range(300)] + [
        '{"ticket_id":"T1"} trailing',
        '{"ticket_id":"T1"',
        "",
    ]
    duplicates = rng.choices(records, k=100)
    return rng.with_repeats(
        [
            (
                rng.choice(BATCHES),
                record,
                rng.choice([*paths[:20], None]),
                rng.choice(TIMES),
            )
            for record in records + duplicates
        ]
    )


def _generate_fact_tickets(rng: RandomDataGenerator) -> list:
    load_times = [
        ts for ts in TIMES if ts is None or ts <= parse_timestamp("2025-06-09")
    ]
    lineage = (
        {
            "ticket_status": rng.choice(STATUSES),
            "batch_id": rng.choice(BATCHES),
            "loaded_at": rng.choice(load_times),
        }
        for _ in range(600)
    )
    return rng.with_repeats([rng.typed_ticket(40) | columns for columns in lineage])


def _generate_stage_files(rng: RandomDataGenerator) -> list:
    documents = [
        f'{{"note": 1,\n "data": {rng.records(120)}}}\n' for _ in range(60)
    ] + MALFORMED_DOCUMENTS
    folders = [f"batch_id={batch_id}/" for batch_id in BATCHES] + [
        "",
        "manual/",
        "a/batch_id=x/batch_id=y/",
        "batch_id=",
    ]
    return [
        (f"{rng.choice(folders)}f{i}.json", rng.choice(TIMES[:4]), text)
        for i, text in enumerate(documents)
    ]


def _generate_api_responses(rng: RandomDataGenerator) -> list:
    attempts = []
    for run in range(70):
        entity = rng.choice(ENTITIES[:2])
        num_pages = rng.choice([1, 1, 2, 3])
        start = parse_timestamp("2025-06-01") + timedelta(hours=rng.randrange(30))
        for page_no in range(
            rng.choice([1] * 8 + [0, 2]), num_pages + rng.choice([1] * 6 + [0, 2])
        ):
            meta = {
                "total": rng.choice([1, 3, 6, "3", 3.0, None]),
                "total_pages": rng.choice(
                    [num_pages] * 30 + [str(num_pages), float(num_pages), 0, None]
                ),
                "has_more": rng.choice(
                    [page_no < num_pages] * 9 + [True, "true", 1, None]
                ),
                "watermark_used": rng.choice([start.isoformat()] * 9 + ["junk", None]),
                "current_server_time": rng.choice(
                    [f"{start + timedelta(hours=rng.randrange(4))}Z"] * 9 + [None]
                ),
            }
            valid_body = f'{{"data": {rng.records(60)}, "meta": {json.dumps(meta)}}}'
            failed_attempts = rng.choice([0] * 9 + [1, 1, 2, 2, 3, 4])
            failure_statuses = [
                rng.choice([None, 429, 429, 500, 503]) for _ in range(failed_attempts)
            ]
            for status in [
                *failure_statuses,
                *rng.choice([[200]] * 18 + [[200, 200], [404, 200], [204]]),
            ]:
                body = rng.choice(
                    [valid_body] * 30
                    + [valid_body[:-1], valid_body + "}", '{"data": []}', None]
                )
                timestamp = rng.choice(TIMES[:6])
                retry_after = rng.choice([0, 7, None])
                attempts.append(
                    (
                        f"run {69 - run}",
                        entity,
                        None,
                        5,
                        page_no,
                        timestamp,
                        status,
                        retry_after,
                        body,
                    )
                )
    return rng.with_repeats(
        [(i, *attempt) for i, attempt in enumerate(attempts, start=-20)]
    )


def _generate_batch_audit(rng: RandomDataGenerator) -> list:
    rows = []
    for _ in range(60):
        created_at = rng.choice([*TIMES[:3], None])
        delay = timedelta(seconds=600, microseconds=rng.choice([-1, 0, 1, 5]))
        lineage = rng.one_each(
            ["api", None], ENTITIES, ["@landing/x", None], ["r1", "r2", None]
        )
        status = rng.choice(
            [
                "PENDING",
                "UPLOADED",
                "BRONZE_COMPLETE",
                "BRONZE_COMPLETE",
                "FAILED",
                "failed",
                None,
            ]
        )
        counts = [rng.choice([0, 20, 25, None, None]) for _ in range(2)]
        batch_id = rng.choice([*BATCHES[2:], *(f"only{i}" for i in range(15))])
        rows.append(
            (
                batch_id,
                *lineage,
                status,
                *counts,
                created_at,
                created_at and created_at + delay,
                rng.choice(NAMES),
            )
        )
    return rng.with_repeats(rows)


def _generate_control_calls(rng: RandomDataGenerator) -> list:
    offsets = [
        timedelta(seconds=seconds) for seconds in (0, 0, 1, 600, 600.000001, 601)
    ]
    return rng.with_repeats(
        [
            {
                "call_no": call_no,
                "called_at": parse_timestamp("2025-03-09 01:55") + rng.choice(offsets),
                "call_kind": rng.choice(
                    ["register", "update", "update", "advance", "Update"]
                ),
                "batch_id": rng.choice(
                    [*BATCHES, *(f"new{i}" for i in range(15)), None]
                ),
                "entity_name": rng.choice(ENTITIES[1:]),
                "run_id": rng.choice(["r1", "r2", None]),
                "record_count": rng.choice([0, 3, None, None]),
                "status": rng.choice(["BRONZE_COMPLETE", "FAILED", "UPLOADED", None]),
                "error_message": rng.choice(["line\nbreak", None]),
                "new_watermark": rng.choice([*TIME_TEXTS, "junk", None]),
            }
            for call_no in range(220)
        ]
    )


def _generate_vendor_records(rng: RandomDataGenerator) -> list:
    amounts = "0 50 50.01 200 1000 1000.01 +5 -5 1e3 1E-2 .5 5. 1e999 NaN Infinity $5 5,5 5d 0x10".split()
    timestamps = [
        *TIME_TEXTS,
        *BAD_TIME_TEXTS,
        "06/09/2025",
        "03/09/2025 02:30:00",
        "13/01/2025",
        "02/30/2025",
        "6/9/2025",
    ]
    return [
        (
            row_no,
            *rng.one_each(
                [*range(150), None],
                [*amounts, " 7 ", "\t7", " ", None],
                [*timestamps, None],
            ),
        )
        for row_no in rng.sample(range(300), 300)
    ]


def _generate_platform_tickets(rng: RandomDataGenerator) -> list:
    amounts = [
        "1250",
        "-1250",
        "+5",
        "12.5",
        "12.345",
        "9999999999",
        "10000000000",
        "00000000000012",
        "free",
        "",
        None,
    ]
    timestamps = {
        "quorvix": [
            "1741487400250",
            "1741487400250",
            "0",
            "9999999999999",
            "17414874002500",
            "-1",
            "soon",
            None,
        ],
        "zelpano": [
            "09/03/2025 02:30:00",
            "09/03/2025 23:59:59",
            "30/02/2025 10:00:00",
            "9/3/2025 10:00:00",
            None,
        ],
        "other": ["1741487400250"],
    }
    rows = []
    for row_no in range(200):
        platform = rng.choice(["quorvix", "quorvix", "zelpano", "zelpano", "other"])
        listing_id = rng.randrange(30)
        overlapping_label = f"Tour {listing_id + rng.randrange(2)}", "Cellar"
        label = (
            overlapping_label
            if listing_id > 4
            else (rng.choice(NAMES), rng.choice(VENUES))
        )
        ticket = rng.choice(
            [1, 1, 0, -1, 1234567, None, rng.randrange(99)]
        ), rng.choice([str(listing_id)] * 9 + [None])
        sale = rng.one_each(
            CATEGORIES, amounts, ["CONFIRMED", *STATUSES], timestamps[platform], EMAILS
        )
        rows.append((row_no, platform, *ticket, *label, *sale, TIMES[0]))
    return rows


def _generate_clicks(rng: RandomDataGenerator) -> list:
    days = (datetime(2024, 1, 1), datetime(2024, 1, 8), datetime(2024, 2, 1))
    timestamps = [
        day + timedelta(microseconds=offset) for day in days for offset in (-1, 0, 1)
    ] + [None]
    ids = [*range(40), -1, 2**63 - 1]
    return rng.with_repeats(
        [
            (
                rng.choice(ids),
                rng.choice(timestamps),
                rng.choice([9, 10, None]),
                rng.choice(NAMES),
            )
            for _ in range(200)
        ]
    )
