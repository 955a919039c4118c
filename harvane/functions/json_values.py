"""Strict parsing of untrusted JSON, without type coercion.

Spark's streaming JSON parser is fast because it skips fields that are not in the schema, but it is
lenient: it ignores text after the first value, coerces `200` to the string "200", and reports
syntax errors and type mismatches the same way. Parsing into VARIANT is exact but several times
slower. `parse_json_column` runs the streaming parser on every document and falls back to VARIANT
only when the result is ambiguous.

String length, number length and nesting depth do not affect whether a text counts as valid JSON.
"""

import secrets
from collections.abc import Callable, Mapping
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import expr, schema_of_variant, to_json, when

from harvane.functions.columns import make_struct


class LeafType(Enum):
    """The type that a JSON leaf value is parsed as."""

    NUMBER = "a number as DOUBLE; anything else is null"
    TEXT = "a string; anything else is null"
    RAW = "any value as text, for callers that match it against a pattern that only strings fit"
    VARIANT = "any value, for `json_text`: quicker than TEXT where strings often look like JSON"


# Maps field names to nested schemas or leaf types. A `[]` suffix denotes an array of objects.
JsonSchema = dict[str, "Shape | Leaf"]

# Each document is wrapped in an envelope: a two-element array of the document and a sentinel. The
# sentinel is second only if the text is exactly one value, since input cannot forge the random keys.
_VALUES, _CLOSING = (
    f"{name}_{secrets.token_hex(12)}" for name in ("values", "closing")
)

_UNLIMITED = 2**31 - 1
_STRICT_OPTIONS = f"""
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'maxStringLen', '{_UNLIMITED}',
    'maxNumLen', '{_UNLIMITED}',
    'columnNameOfCorruptRecord', '__misfit__'"""

# VARIANT construction is recursive, so the parser's nesting limit stays in place for it. Documents
# that exceed the limit are first truncated to this depth, which is deeper than any requested path.
_MAX_NESTING_DEPTH = 64

# Matches a bracket and everything up to the next bracket outside a string literal.
_BRACKET_SEGMENT_PATTERN = r'[\[\]{}](?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)*+'

# Matches strings that the streaming parser may have coerced from an object, array, boolean or
# number. The parser renders a number that overflows DOUBLE as a quoted infinity.
_MAYBE_NON_STRING_PATTERN = (
    r'\A(?:[\[{]|(?:true|false|"-?Infinity"|-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)\z)'
)


def parse_json_column(column: str, leaf_types: Mapping[str, LeafType]) -> Column:
    """Parse a string column into `struct<is_json, value>`, keeping only the paths in `leaf_types`.

    Paths use dot notation, with `[]` after the name of an array: `log.entries[].response.status`.
    An object or array that is missing or has the wrong type is parsed as null.
    """
    schema = {f"{_VALUES}[]": _build_schema({**leaf_types, _CLOSING: LeafType.NUMBER})}
    envelope = _envelope_sql(column)

    streaming_ddl = _schema_to_ddl(
        {**schema, "__misfit__": LeafType.RAW}, _get_streaming_type
    )
    streaming_sql = f"from_json({envelope}, '{streaming_ddl}', map({_STRICT_OPTIONS}))"
    variant_sql = f"try_cast({_parse_variant_sql(envelope)} AS {_schema_to_ddl(schema, lambda _: 'VARIANT')})"
    decoded_sql = _bind_once_sql(
        "root", variant_sql, _decode_variant_sql("root", schema)
    )
    # Valid JSON fails the exact parse only if it is too large for a VARIANT; use the streaming result.
    fallback_sql = f"coalesce({decoded_sql}.{_VALUES}, IF({_is_well_formed_sql(envelope)}, root.{_VALUES}, NULL))"
    is_ambiguous = " OR ".join(
        ["root.__misfit__ IS NOT NULL", *_non_string_conditions_sql("root", schema)]
    )
    pair_sql = _bind_once_sql(
        "root", streaming_sql, f"IF({is_ambiguous}, {fallback_sql}, root.{_VALUES})"
    )

    has_sentinel = f"array_size(pair) = 2 AND get(pair, 1).{_CLOSING} = 1"
    fields_sql = ", ".join(
        f"pair[0].{name} AS {name}"
        for name, *_ in _get_schema_fields(_build_schema(leaf_types))
    )
    value_sql = (
        f"IF({has_sentinel} AND get(pair, 0) IS NOT NULL, struct({fields_sql}), NULL)"
    )
    result_sql = f"struct(({has_sentinel}) IS TRUE AS is_json, {value_sql} AS value)"
    return expr(_bind_once_sql("pair", pair_sql, result_sql))


def has_json_path(column: str, path: str) -> Column:
    """Check whether a JSON string column has a non-null value at a dotted path."""
    variant_sql = _parse_variant_sql(_envelope_sql(column))
    return expr(
        f"try_variant_get({variant_sql}, '$.{_VALUES}[0].{path}', 'STRING') IS NOT NULL"
    )


def json_text(variant: Column) -> Column:
    """Extract the string from a VARIANT leaf; null for any other type."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def to_json_object(**fields: Column) -> Column:
    """Serialize the fields as a compact JSON object, preserving field order and nulls."""
    return to_json(make_struct(**fields), {"ignoreNullFields": "false"})


def _bind_once_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` in the expression `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _envelope_sql(column: str) -> str:
    return f"""concat('{{"{_VALUES}":[', `{column}`, ',{{"{_CLOSING}":1}}]}}')"""


def _is_well_formed_sql(envelope: str) -> str:
    """Build SQL that validates syntax only. It skips every value, so it is safe at any depth."""
    options = f"map({_STRICT_OPTIONS}, 'maxNestingDepth', '{_UNLIMITED}')"
    return f"from_json({envelope}, '__misfit__ STRING', {options}).__misfit__ IS NULL"


def _parse_variant_sql(envelope: str) -> str:
    """Build SQL that parses the whole envelope as VARIANT; null if it is not valid JSON."""
    build_parse_sql = f"from_json({{}}, 'VARIANT', map({_STRICT_OPTIONS}))".format
    truncated_sql = f"IF({_is_well_formed_sql(envelope)}, {build_parse_sql(_truncate_nesting_sql(envelope))}, NULL)"
    return f"coalesce({build_parse_sql(envelope)}, {truncated_sql})"


def _truncate_nesting_sql(json_sql: str) -> str:
    """Build SQL that empties objects and arrays deeper than `_MAX_NESTING_DEPTH` in valid JSON.

    A bracket's depth is derived from its index `at` among all brackets and its index `n` among
    brackets of the same kind (opening or closing).
    """
    segments = f"""transform(
        regexp_extract_all({json_sql}, r'{_BRACKET_SEGMENT_PATTERN}', 0),
        (piece, at) -> named_struct('at', at, 'text', piece, 'opens', piece RLIKE r'\\A[\\[{{]'))"""
    opening_brackets = f"""transform(
        filter(filter(pieces, p -> p.opens), (p, n) -> 2 * n - p.at <= {_MAX_NESTING_DEPTH}),
        p -> named_struct('at', 2 * p.at, 'text', substring(p.text, 1, 1)))"""
    contents = f"""transform(
        filter(filter(pieces, p -> p.opens), (p, n) -> 2 * n - p.at < {_MAX_NESTING_DEPTH}),
        p -> named_struct('at', 2 * p.at + 1, 'text', substring(p.text, 2)))"""
    closing_segments = f"""transform(
        filter(filter(pieces, p -> NOT p.opens), (p, n) -> p.at - 2 * n - 1 <= {_MAX_NESTING_DEPTH}),
        p -> named_struct('at', 2 * p.at, 'text', p.text))"""
    retained_segments = (
        f"sort_array(concat({opening_brackets}, {contents}, {closing_segments}))"
    )
    return _bind_once_sql(
        "pieces", segments, f"array_join({retained_segments}.text, '')"
    )


def _build_schema(leaf_types: Mapping[str, LeafType]) -> JsonSchema:
    root: JsonSchema = {}
    for path, leaf in leaf_types.items():
        *parents, name = path.split(".")
        node = root
        for parent in parents:
            node = node.setdefault(parent, {})
        node[name] = leaf
    return root


def _get_schema_fields(
    schema: JsonSchema,
) -> list[tuple[str, bool, JsonSchema | LeafType]]:
    """Return `(quoted_name, is_array, field_schema)` for each field of the schema."""
    return [
        (f"`{name.removesuffix('[]')}`", name.endswith("[]"), schema[name])
        for name in schema
    ]


def _get_streaming_type(leaf: LeafType) -> str:
    return {LeafType.NUMBER: "DOUBLE", LeafType.VARIANT: "VARIANT"}.get(leaf, "STRING")


def _schema_to_ddl(
    schema: JsonSchema | LeafType, leaf_to_ddl: Callable[[LeafType], str]
) -> str:
    """Convert a schema to a Spark DDL type string."""
    if isinstance(schema, LeafType):
        return leaf_to_ddl(schema)
    fields = []
    for name, is_array, field_schema in _get_schema_fields(schema):
        field_ddl = _schema_to_ddl(field_schema, leaf_to_ddl)
        fields.append(
            f"{name}: ARRAY<{field_ddl}>" if is_array else f"{name}: {field_ddl}"
        )
    return f"STRUCT<{', '.join(fields)}>"


def _non_string_conditions_sql(node: str, schema: JsonSchema | LeafType) -> list[str]:
    """Build SQL predicates that flag TEXT leaves under `node` possibly coerced from non-strings."""
    if isinstance(schema, LeafType):
        return (
            [f"{node} RLIKE r'{_MAYBE_NON_STRING_PATTERN}'"]
            if schema is LeafType.TEXT
            else []
        )
    conditions = []
    for name, is_array, field_schema in _get_schema_fields(schema):
        if not is_array:
            conditions += _non_string_conditions_sql(f"{node}.{name}", field_schema)
        elif item_conditions := _non_string_conditions_sql("item", field_schema):
            conditions.append(
                f"exists({node}.{name}, item -> {' OR '.join(item_conditions)})"
            )
    return conditions


def _decode_variant_sql(node: str, schema: JsonSchema | LeafType) -> str:
    """Build SQL that casts the VARIANT leaves of `node` to the streaming parser's output types."""
    if schema is LeafType.VARIANT:
        return node
    if schema is LeafType.NUMBER:
        is_non_numeric = f"schema_of_variant({node}) IN ('STRING', 'BOOLEAN')"
        return f"IF({is_non_numeric}, NULL, try_cast({node} AS DOUBLE))"
    if isinstance(schema, LeafType):
        return f"IF(schema_of_variant({node}) = 'STRING', CAST({node} AS STRING), NULL)"
    fields = [
        (
            f"transform({node}.{name}, item -> {_decode_variant_sql('item', field_schema)}) AS {name}"
            if is_array
            else f"{_decode_variant_sql(f'{node}.{name}', field_schema)} AS {name}"
        )
        for name, is_array, field_schema in _get_schema_fields(schema)
    ]
    return f"IF({node} IS NULL, NULL, struct({', '.join(fields)}))"
