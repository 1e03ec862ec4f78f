"""Strict JSON parsing.

Spark's parsers stop after the first complete value and ignore trailing content, so the second of two
concatenated documents would be silently lost. The input is therefore parsed inside a wrapper whose closing
sentinel is reached only if the input is exactly one value. The sentinel is random, so input cannot forge it.

The parsers also normalize numbers returned as strings: 100.10 becomes 100.1. Where that matters, they
are used only for validation, and the raw text is extracted from the input.
"""

import secrets
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    call_function,
    coalesce,
    concat,
    concat_ws,
    create_map,
    element_at,
    expr,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from tallylake.functions.binding import let

_END, _ERROR, _NUMBER = (
    f"__{name}_{secrets.token_hex(8)}" for name in ("end", "error", "number")
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}

# Maps variant types to JSON types. Unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}

# Non-backtracking patterns that assume valid JSON. A shallow value is nested at most eight levels deep.
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NON_STRUCTURAL_PATTERN = r'[^"\[\]{}]*+'
_SHALLOW_CONTAINER_PATTERN = (
    rf"[\[{{]{_NON_STRUCTURAL_PATTERN}(?:(?:{_STRING_PATTERN}|" * 8
    + "(?!)"
    + rf"){_NON_STRUCTURAL_PATTERN})*+[\]}}]" * 8
)
_SHALLOW_VALUE_PATTERN = (
    rf"(?>{_SHALLOW_CONTAINER_PATTERN}|{_STRING_PATTERN}|[\w.+-]++)"
)
_DOUBLE_PATTERN = r"\.\d|Infinity"
_NEXT_DECIMAL_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)


def parse_object(text: Column, members: Mapping[str, str]) -> Column:
    """Parse ``text`` into a struct of ``members`` (name to Spark type); null unless it is exactly one JSON object.

    Names are case-sensitive. A ``string`` member accepts any value: strings yield their content,
    other values yield compact JSON, and a missing member or JSON null yields null.
    """
    wrapped = concat(lit('{"items":['), text, lit(f',{{"{_END}":true}}]}}'))
    parsed = from_json(
        wrapped,
        f"items array<{_item_type(members)}>, {_ERROR} string",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        parsed,
        lambda x: when(
            x[_ERROR].isNull() & get(x["items"], 1)[_END], get(x["items"], 0)
        ),
    )


def members_as_text(text: Column, *names: str, decoded: Collection[str] = ()) -> Column:
    """Extract the named members as a struct of strings; null unless ``text`` is exactly one JSON object.

    Numbers keep their original formatting, which requires a second parse for the rare rows with a decimal in a
    named member. Members listed in ``decoded`` do not trigger it, so their numbers may be formatted as doubles.
    """
    members = dict.fromkeys(names, "string")
    decimals_quoted = parse_object(
        regexp_replace(text, _NEXT_DECIMAL_PATTERN, f'$1"{_NUMBER}$2"'), members
    )
    unquoted = regexp_replace(
        to_json(decimals_quoted), rf'\\"{_NUMBER}([^\\]*)\\"|{_NUMBER}', "$1"
    )

    def restore_number_format(parsed: Column) -> Column:
        needs_reparse = concat_ws(
            " ", *(parsed[name] for name in names if name not in decoded)
        ).rlike(_DOUBLE_PATTERN)
        return when(needs_reparse, from_json(unquoted, _item_type(members))).otherwise(
            parsed
        )

    return let(parse_object(text, members), restore_number_format)


def member_as_text(text: Column, name: str) -> Column:
    """Extract one member as a string; null if it is missing or JSON null, or if ``text`` is not a JSON object."""
    return members_as_text(text, name)[name]


def member_as_variant(text: Column, name: str) -> Column:
    """Extract one member of a valid JSON object as a variant, preserving type and precision; null if missing."""
    return try_variant_get(try_parse_json(text), f'$["{name}"]', "variant")


def has_member(text: Column, name: str) -> Column:
    """Return whether a JSON object contains the key ``name``, even if its value is null."""
    return array_contains(json_object_keys(text), name)


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one complete JSON value."""
    return parse_value(text).isNotNull()


def parse_value(text: Column) -> Column:
    """Parse ``text`` as a variant; null unless it is exactly one complete JSON value."""
    wrapped = try_parse_json(concat(lit("["), text, lit(f',{{"{_END}":true}}]')))
    return let(
        wrapped,
        lambda x: when(
            try_variant_get(x, f"$[1].{_END}", "boolean"),
            try_variant_get(x, "$[0]", "variant"),
        ),
    )


def extract_raw_elements(text: Column, member: str, count: Column) -> Column:
    """Extract the raw text of the ``count`` elements in an array member of a valid JSON object.

    A single regex extracts shallow elements. If it finds too few, fall back to splitting by bracket depth.
    """
    key_pattern = (
        '"'
        + "".join(rf"(?:\Q{char}\E|\\u(?i:{ord(char):04x}))" for char in member)
        + '"'
    )
    prefix_pattern = rf"\A\s*+\{{\s*+(?:(?!{key_pattern}){_STRING_PATTERN}\s*+:\s*+{_SHALLOW_VALUE_PATTERN}\s*+,\s*+)*+{key_pattern}\s*+:\s*+\["
    shallow_items = regexp_extract_all(
        text, lit(rf"\G(?:{prefix_pattern}|\s*+,)\s*+({_SHALLOW_VALUE_PATTERN})"), 1
    )
    matches = F.filter(
        _split_top_level(regexp_replace(text, r"\A\s+", "")),
        lambda x: x.rlike(rf"\A{key_pattern}"),
    )
    deep_items = _split_top_level(
        regexp_replace(element_at(matches, -1), rf"\A{key_pattern}\s*:\s*", "")
    )
    return when(
        count.isNotNull(),
        let(shallow_items, lambda x: when(size(x) == count, x).otherwise(deep_items)),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return when(value.isNotNull(), coalesce(type_map[spark_type], lit("number")))


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer literal; ``"3"`` and ``3.0`` return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def is_json_true(value: Column) -> Column:
    """Return whether a variant is the JSON literal ``true``. Never null."""
    return to_json(value).eqNullSafe("true")


def _item_type(members: Mapping[str, str]) -> str:
    fields = "".join(f"`{name}`: {data_type}, " for name, data_type in members.items())
    return f"struct<{fields}{_END}: boolean>"


def _split_top_level(container: Column) -> Column:
    """Split an array or object on top-level commas. NUL is the internal delimiter, as JSON cannot contain it."""
    merge_sql = """(so_far, token) -> struct(
        so_far.depth + int(token IN ('[', '{')) - int(token IN (']', '}')) AS depth,
        so_far.text || if(so_far.depth = 0 OR so_far.depth = 1 AND token IN (',', ']', '}'), chr(0), token) AS text)"""
    tokens = regexp_extract_all(
        container, lit(rf"(?s)(?!\A){_SHALLOW_VALUE_PATTERN}|\s++|."), 0
    )
    delimited = call_function(
        "aggregate", tokens, expr("struct(0 AS depth, '' AS text)"), expr(merge_sql)
    )["text"]
    return regexp_extract_all(delimited, lit(r"[^\s\x00](?:[^\x00]*[^\s\x00])?"), 0)
