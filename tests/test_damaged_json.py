"""Fuzz tests comparing file validation and record parsing with Python's JSON parser on corrupted synthetic input."""

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tallylake.plans import documents, silver
from tallylake.tickets import TICKETS
from tests.support import assert_rows, make_df

RECORD = '{"ticket_id":"T\\u00e9","price":12.345,"purchase_timestamp":"2025-03-09T02:30:00.5+01:00","x":[null,{"y":1}]}'
MUTATION_TOKENS = [
    *"{}[]\",:\\ \n\t0159.-+eETZ/'x",
    "",
    "null",
    "\x00",
    "\u00a0",
    "\ufeff",
]
ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"
)


def generate_corrupted_variants(*texts: str) -> set[str]:
    rng, variants = random.Random(0), set(texts)
    for text in texts * 4000:
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(MUTATION_TOKENS)
                + text[position + rng.choice([0, 1]) :]
            )
        variants.add(text)
    return variants


def validate_file(text: str) -> tuple:
    try:
        value = json.loads(text)
    except ValueError:
        return "not_json", None
    if isinstance(value, dict) and isinstance(value.get("data"), list):
        return "ok", len(value["data"])
    return "no_data_array", None


def read_price(value) -> Decimal | None:
    if isinstance(value, Decimal) or (
        isinstance(value, str) and re.fullmatch(r"[+-]?\d+(\.\d+)?", value)
    ):
        if abs(Decimal(value)) < Decimal("99999999.995"):
            return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def read_time(value) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(value).replace(tzinfo=None)
            if ISO_TIMESTAMP_PATTERN.fullmatch(str(value))
            else None
        )
    except ValueError:
        return None


def parse_record(text: str) -> tuple:
    try:
        record = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return None, None, None, "not_object"
    price = read_price(record.get("price"))
    timestamp = read_time(record.get("purchase_timestamp"))
    reject_reasons = {
        "no_ticket_id": "ticket_id" not in record,
        "bad_price": price is None and record.get("price") is not None,
        "bad_timestamp": timestamp is None
        and record.get("purchase_timestamp") is not None,
    }
    return (
        record.get("ticket_id"),
        price,
        timestamp,
        next(filter(reject_reasons.get, reject_reasons), None),
    )


def test_file_validation_matches_python_parser(spark):
    texts = generate_corrupted_variants(
        f'{{"data":[{RECORD},5,"a"],"n":1}}', '{"n":[1.5,"\\n"],"data":[]}'
    )
    files = make_df(
        spark,
        "relative_path string, file_text string",
        [(text, text) for text in texts],
    )
    actual_df = documents.validate_files(files).select(
        "relative_path", "verdict", "record_count"
    )
    assert_rows(actual_df, [(text, *validate_file(text)) for text in texts])


def test_record_parsing_matches_python_parser(spark):
    texts = generate_corrupted_variants(
        RECORD, RECORD.replace("12.345", '"-99999999.99"')
    )
    parsed_df = silver.parse_records(
        make_df(spark, "ticket_data string", [(text,) for text in texts]), TICKETS
    )
    actual_df = parsed_df.select(
        "ticket_data", "ticket_id", "price", "purchase_timestamp", "reason"
    )
    assert_rows(actual_df, [(text, *parse_record(text)) for text in texts])
