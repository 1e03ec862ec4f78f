"""Declarative source configuration. A declaration is all that the ingest and Silver jobs need to process a source."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, struct, to_json

from tallylake.functions.json_text import member_as_text
from tallylake.functions.numbers import PRICE_TYPE, price_from_json
from tallylake.functions.times import iso_text, wall_clock
from tallylake.storage.table import CURRENT_UTC_TIME, TableSpec


@dataclass(frozen=True)
class FieldType:
    """A data type and its JSON serialization rules.

    Attributes:
        sql_type: The column type in Silver.
        json_type: The JSON type that the source is expected to send.
        decode: Parses the JSON field, passed as both a string and a variant, returning null if it is
            invalid. Using the variant requires a second JSON parse; using the string does not.
        encode: Converts a source table value to its JSON representation.
    """

    sql_type: str
    json_type: str = "string"
    decode: Callable[[Column, Column], Column] | None = None
    encode: Callable[[Column], Column] = lambda value: value


TEXT = FieldType("string")
INTEGER = FieldType("bigint", "number", decode=lambda text, _: text.try_cast("bigint"))
MONEY = FieldType(PRICE_TYPE, "number", decode=price_from_json)
TIME = FieldType(
    "timestamp_ntz", decode=lambda text, _: wall_clock(text), encode=iso_text
)


@dataclass(frozen=True)
class Field:
    """A field in a source's record schema.

    Attributes:
        member: The field name in the JSON record and in the source table.
        kind: The field type.
        rename: The Silver column name, if different.
        reject_as: The rejection reason used when parsing fails; defaults to ``bad_<column>``.
    """

    member: str
    kind: FieldType = TEXT
    rename: str | None = None
    reject_as: str | None = None

    @property
    def column(self) -> str:
        """The Silver column name."""
        return self.rename or self.member

    @property
    def reject_reason(self) -> str:
        """The rejection reason for records in which this field cannot be parsed."""
        return self.reject_as or f"bad_{self.column}"


@dataclass(frozen=True)
class Source:
    """A source of keyed, timestamped records and the specs of the tables that store them.

    Attributes:
        name: The source system name used in the audit table.
        entity: The record type. Used in table names, and as the watermark key unless ``entity_column`` is set.
        key: The primary key field.
        time: The timestamp field used for incremental extraction and Silver partitioning.
        fields: All fields, in Silver column order. ``key`` and ``time`` cannot be renamed.
        version_order: Bronze or Silver columns that order a key's versions; the highest is the latest.
        record_column: The Bronze column that holds the raw JSON.
        entity_column: The source table column that splits it into entities, each with its own watermark.
        period: The Silver partition granularity for ``time``: day, week or month.
    """

    name: str
    entity: str
    key: str
    time: str
    fields: tuple[Field, ...]
    version_order: tuple[str, ...] = ("loaded_at", "batch_id", "record")
    record_column: str = "record"
    entity_column: str | None = None
    period: str = "week"

    def __post_init__(self):
        unrenamed_fields = {
            field.member for field in self.fields if field.column == field.member
        }
        if missing := {self.key, self.time} - unrenamed_fields:
            raise ValueError(
                f"{sorted(missing)} must be declared as fields under their own names"
            )

    @property
    def silver_columns(self) -> list[str]:
        """The Silver column names: typed fields followed by lineage columns."""
        return [*(field.column for field in self.fields), "batch_id", "loaded_at"]

    @property
    def field_schema(self) -> str:
        """The schema of the typed fields as a Spark DDL string."""
        return ", ".join(
            f"`{field.column}` {field.kind.sql_type}" for field in self.fields
        )

    def narrowed(self, *columns: str) -> "Source":
        """Return a copy pruned to ``columns`` and the fields needed for validation, for faster parsing."""
        selected = {self.key, self.time, *columns}
        return replace(
            self,
            fields=tuple(
                f for f in self.fields if f.column in selected or f.kind.decode
            ),
        )

    def entity_name(self) -> Column:
        """Return the entity name of a source table row."""
        # Spark would constant-fold a plain literal into the watermark join and lose the join key.
        return (
            col(self.entity_column)
            if self.entity_column
            else explode(array(lit(self.entity)))
        )

    def record_text(self) -> Column:
        """Serialize a source table row to a JSON string column named ``record``."""
        encoded_columns = (
            field.kind.encode(col(field.member)).alias(field.member)
            for field in self.fields
        )
        return to_json(struct(*encoded_columns), {"ignoreNullFields": "false"}).alias(
            "record"
        )

    def record_key(self) -> Column:
        """Extract the key of a Bronze row as a string, or null if the record has no key."""
        return member_as_text(col(self.record_column), self.key)

    @property
    def bronze(self) -> TableSpec:
        """The Bronze table: every ingested record as raw JSON, with its origin and load time."""
        return TableSpec(
            "bronze",
            f"raw_{self.entity}",
            f"{self._raw_columns}, record_no int",
            required=("batch_id", self.record_column),
            defaults={"loaded_at": CURRENT_UTC_TIME, "record_no": "NULL"},
        )

    @property
    def landed_keys(self) -> TableSpec:
        """An index of each Bronze row's key and source file, so loads never need to reparse Bronze."""
        return TableSpec(
            "bronze",
            f"landed_{self.entity}",
            "record_key string, source_file string",
            key="record_key",
        )

    @property
    def bad_files(self) -> TableSpec:
        """The quarantine table for staged files that are not JSON documents with a data array."""
        schema = (
            "relative_path string, batch_id string, verdict string, file_text string"
        )
        return TableSpec("raw", f"bad_{self.entity}_files", schema)

    @property
    def rejects(self) -> TableSpec:
        """The quarantine table for Bronze rows that fail Silver validation."""
        return TableSpec(
            "silver", f"rejected_{self.entity}", f"{self._raw_columns}, reason string"
        )

    @property
    def silver(self) -> TableSpec:
        """The Silver table: the latest typed record for each key."""
        date_expr = f"cast(`{self.time}` as date)"
        return TableSpec(
            "silver",
            f"fact_{self.entity}",
            f"{self.field_schema}, batch_id string, loaded_at timestamp_ntz",
            required=("batch_id",),
            period=(
                date_expr
                if self.period == "day"
                else f"trunc({date_expr}, '{self.period}')"
            ),
            key=self.key,
        )

    @property
    def _raw_columns(self) -> str:
        return f"batch_id string, {self.record_column} string, source_file string, loaded_at timestamp_ntz"
