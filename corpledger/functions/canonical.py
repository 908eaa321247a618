"""Canonical JSON serialisation and content hashing.

Canonical JSON has its keys sorted at every depth, one space after each comma and colon, and only
ASCII characters. Digests already stored in snapshot tables depend on this exact format.
Spark's ``to_json`` differs in whitespace, escaping and number formatting, so these functions run
as Arrow UDFs using the standard library's JSON codec.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle these helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JsonEncodeFn = Callable[[Any], str]

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def payload_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 of the canonical JSON; null unless ``text`` is exactly one object."""
    return _apply_json_udf(text, _hash_document, pa.string())


def leaf_values(text: Column | str) -> Column:
    """Flatten a JSON object into a map from each leaf field's dotted path to its canonical JSON.

    Arrays and empty objects count as leaves. Null unless ``text`` is exactly one JSON object.
    """
    return _apply_json_udf(text, _get_leaf_values, pa.map_(pa.string(), pa.string()))


def member_types(text: Column | str) -> Column:
    """Return a map from dotted path to JSON type for all fields, including nested object fields."""
    return _apply_json_udf(text, _get_field_types, pa.map_(pa.string(), pa.string()))


def _hash_document(document: dict, encode: JsonEncodeFn) -> str:
    return hashlib.sha256(encode(document).encode("ascii")).hexdigest()


def _get_leaf_values(document: dict, encode: JsonEncodeFn) -> dict[str, str]:
    return {
        path: encode(value)
        for path, value in _iter_fields(document)
        if not (isinstance(value, dict) and value)
    }


def _get_field_types(document: dict, _: JsonEncodeFn) -> dict[str, str]:
    return {path: _JSON_TYPES[type(value)] for path, value in _iter_fields(document)}


def _iter_fields(document: dict) -> Iterator[tuple[str, Any]]:
    queue = [("", document)]
    for prefix, fields in queue:
        for name, value in fields.items():
            # JSON can encode a lone surrogate, which is invalid in a UTF-8 column.
            safe_name = (
                name if name.isascii() else name.encode(errors="replace").decode()
            )
            path = prefix + safe_name.replace(".", "\\.")
            yield path, value
            if isinstance(value, dict):
                queue.append((path + ".", value))


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _apply_json_udf(
    text: Column | str,
    transform: Callable[[dict, JsonEncodeFn], Any],
    result_type: pa.DataType,
) -> Column:
    def canonical_json(texts: pa.Array) -> pa.Array:
        sys.set_int_max_str_digits(0)
        decode = json.JSONDecoder(parse_constant=_reject_constant).decode
        encode = json.JSONEncoder(sort_keys=True, check_circular=False).encode

        def convert(raw: str) -> Any:
            try:
                document = decode(raw)
                return (
                    transform(document, encode) if isinstance(document, dict) else None
                )
            except (ValueError, RecursionError):
                return None

        # Refetched payloads are mostly identical, so convert each distinct value once per batch.
        dict_encoded = texts.dictionary_encode()
        converted = [convert(raw) for raw in dict_encoded.dictionary.to_pylist()]
        return pa.array(converted, result_type).take(dict_encoded.indices)

    return arrow_udf(canonical_json, from_arrow_type(result_type))(text)
