"""DuckDB SQL fragments shared across queries."""

IS_SOLD = "ticket_status NOT IN ('cancelled', 'refunded')"

SILVER_COLUMNS = """ticket_id, event_id, event_name, venue, category, price, currency, ticket_status,
    purchase_timestamp, attendee_email_hash, batch_id, loaded_at"""

_HOURS_MINUTES = r"([01]\d|2[0-3]):[0-5]\d"
TIME_OF_DAY = rf"{_HOURS_MINUTES}:[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    rf"\d{{4}}-\d\d-\d\d([T ]{TIME_OF_DAY}(\.\d{{1,6}})?(Z|[+-]{_HOURS_MINUTES})?)?"
)


def as_json(expr: str) -> str:
    """Return SQL that casts a string to JSON, yielding null if it is invalid."""
    return f"(CASE WHEN json_valid({expr}) THEN {expr}::JSON END)"


def member(expr: str, field: str) -> str:
    """Return SQL that extracts a field from JSON text as a string."""
    return f"json_extract_string({as_json(expr)}, '$.{field}')"


def parse_local_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a local timestamp, ignoring any UTC offset."""
    return rf"""(CASE WHEN regexp_full_match({expr}, '{_ISO_TIMESTAMP_PATTERN}') AND {expr} NOT LIKE '0000%'
        THEN try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END)"""


def parse_utc_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string and converts it to UTC."""
    minutes = f"try_cast({expr}[-5:-4] AS INT) * 60 + try_cast({expr}[-2:] AS INT)"
    offset = rf"if(regexp_matches({expr}, '[+-]\d\d:\d\d$'), if({expr}[-6] = '-', -1, 1) * ({minutes}), 0)"
    return f"({parse_local_timestamp(expr)} - to_minutes({offset}))"


def extract_batch_id(path: str) -> str:
    """Return SQL that extracts the batch ID from a stage path."""
    return f"if(contains({path}, 'batch_id='), split_part({path}[strpos({path}, 'batch_id=') + 9:], '/', 1), '')"


def total(amount: str) -> str:
    """Return SQL that casts an amount to the decimal type used for revenue totals."""
    return f"({amount})::DECIMAL(20, 2)"


def mean_price() -> str:
    """Return a SQL aggregate for the mean price, rounded once to whole cents."""
    cents = "(sum(price) * 100)::HUGEINT"
    rounded = f"sign({cents}) * ((2 * abs({cents}) + count(price)) // (2 * nullif(count(price), 0)))"
    return f"(({rounded})::DECIMAL(21, 0) * 0.01)::DECIMAL(21, 2)"


def revenue_band(amount: str) -> str:
    """Return SQL that maps an amount to its revenue band."""
    return f"""CASE WHEN {amount} > 1000 THEN 'enterprise' WHEN {amount} > 200 THEN 'large'
        WHEN {amount} > 50 THEN 'medium' WHEN {amount} > 0 THEN 'small' END"""


def validate_bronze(bronze: str) -> str:
    """Return a subquery that adds typed ticket columns and a rejection ``reason`` (null if valid) to Bronze rows."""
    string_fields = (
        "ticket_id",
        "event_id",
        "event_name",
        "venue",
        "category",
        "currency",
        "attendee_email_hash",
    )
    return rf"""(
    SELECT * EXCLUDE (doc, price_text, time_text),
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN NOT json_exists(doc, '$.ticket_id') THEN 'no_ticket_id'
            WHEN price_text IS NOT NULL AND price IS NULL THEN 'bad_price'
            WHEN time_text IS NOT NULL AND purchase_timestamp IS NULL THEN 'bad_timestamp' END AS reason
    FROM (
        SELECT *, {", ".join(f"doc ->> '$.{field}' AS {field}" for field in string_fields)},
            doc ->> '$.status' AS ticket_status,
            CASE WHEN json_type(doc, '$.price') = 'DOUBLE' OR regexp_full_match(price_text, '[+-]?\d+(\.\d+)?')
                THEN try_cast(round(try_cast(price_text AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) END AS price,
            {parse_local_timestamp("time_text")} AS purchase_timestamp
        FROM (
            SELECT *, {as_json("ticket_data")} AS doc, {member("ticket_data", "price")} AS price_text,
                {member("ticket_data", "purchase_timestamp")} AS time_text
            FROM {bronze})))"""


def select_valid_rows(bronze: str = "raw_tickets") -> str:
    """Return a subquery for the ``validate_bronze`` rows that are valid for Silver."""
    return f"(SELECT * FROM {validate_bronze(bronze)} WHERE reason IS NULL)"


def select_latest_rows(bronze: str = "raw_tickets", per: str = "ticket_id") -> str:
    """Return a subquery that deduplicates ``select_valid_rows`` on the ``per`` columns, keeping the latest row."""
    return f"""(SELECT * FROM {select_valid_rows(bronze)} QUALIFY row_number() OVER (
        PARTITION BY {per} ORDER BY loaded_at DESC NULLS LAST, batch_id DESC, ticket_data DESC) = 1)"""


def build_event_dimension(silver: str = "fact_tickets") -> str:
    """Return a subquery that builds the event dimension from a Silver relation, without the creation timestamp."""
    return f"""(
    SELECT row_number() OVER (ORDER BY event_id, event_name NULLS LAST, venue NULLS LAST) AS event_key, *
    FROM (SELECT DISTINCT event_id, event_name, venue FROM {silver} WHERE event_id IS NOT NULL))"""


def revenue(silver: str = "fact_tickets") -> str:
    """Return a subquery that aggregates a Silver relation into daily revenue by event and category."""
    return f"""(
    SELECT purchase_timestamp::DATE AS revenue_date, event_id, event_name, category, count(*) AS total_tickets,
        {total("sum(price)")} AS total_revenue, {mean_price()} AS avg_ticket_price
    FROM {silver} WHERE {IS_SOLD} GROUP BY 1, 2, 3, 4)"""


SILVER_WATERMARK = "(SELECT max(loaded_at) FROM fact_tickets)"
PENDING_BRONZE = f"(SELECT * FROM raw_tickets WHERE {SILVER_WATERMARK} IS NULL OR loaded_at > {SILVER_WATERMARK})"
MERGED_SILVER = f"""(
    WITH delta AS (SELECT {SILVER_COLUMNS} FROM {select_latest_rows(PENDING_BRONZE)})
    SELECT * FROM delta UNION ALL SELECT {SILVER_COLUMNS} FROM fact_tickets ANTI JOIN delta USING (ticket_id))"""

BRONZE_IDS = (
    f"(SELECT {member('ticket_data', 'ticket_id')} AS ticket_id FROM raw_tickets)"
)

VALIDATED_FILES = f"""(
    SELECT *, {extract_batch_id("relative_path")} AS batch_id,
        CASE WHEN file_text = '' THEN 'zero_bytes' WHEN NOT json_valid(file_text) THEN 'not_json'
            WHEN json_type(file_text, '$.data') = 'ARRAY' THEN 'ok' ELSE 'no_data_array' END AS verdict,
        CASE WHEN verdict = 'ok' THEN json_extract(file_text, '$.data[*]') END AS records
    FROM stage_files)"""
STAGED_RECORDS = f"""(
    SELECT relative_path AS source_file, last_modified, batch_id, unnest(range(len(records)))::INT AS record_no,
        coalesce(unnest(records)::VARCHAR, 'null') AS ticket_data
    FROM {VALIDATED_FILES})"""

WATERMARK_MODES = f"""(
    SELECT entity_name, last_watermark,
        CASE WHEN coalesce(last_watermark, '') = '' THEN 'backfill'
            WHEN {parse_utc_timestamp("last_watermark")} IS NULL THEN 'invalid' ELSE 'incremental' END AS extract_mode,
        {parse_utc_timestamp("last_watermark")} AS since_utc
    FROM (SELECT entity_name FROM source_tickets WHERE entity_name IS NOT NULL UNION SELECT entity_name FROM watermarks)
    LEFT JOIN watermarks USING (entity_name))"""
