"""Tests for payload digests and JSON canonicalization."""

import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, isnotnull

from corpledger.functions.canonical import leaf_values, member_types, payload_digest
from corpledger.functions.documents import with_document
from corpledger.sources.raw import load_table
from tests.support import data_dir, collect_column_values
from tests.test_contracts import INVALID_JSON_OBJECTS, make_bodies_df

SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | st.text()
)
VALUES = st.recursive(
    SCALARS, lambda v: st.lists(v) | st.dictionaries(st.text(), v), max_leaves=6
)
OBJECTS = st.lists(
    st.dictionaries(st.text(), VALUES, max_size=4), min_size=10, max_size=20
)
FEW_EXAMPLES = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply(spark, column_fn, *bodies):
    return collect_column_values(
        make_bodies_df(spark, *bodies).withColumn("out", column_fn("body")), "id", "out"
    )


def test_digest_is_sha256_of_canonical_json(spark):
    cases = {
        '{"z":"ü","m":[2,null]}': '{"m": [2, null], "z": "\\u00fc"}',
        '{"a":1.0,"b":1e2,"c":1E16,"d":0.00001}': '{"a": 1.0, "b": 100.0, "c": 1e+16, "d": 1e-05}',
        '{"a":123456789012345678901234567890}': '{"a": 123456789012345678901234567890}',
        '{"a":"\\/\\u000A\x7f😀"}': '{"a": "/\\n\\u007f\\ud83d\\ude00"}',
        '{"😀":1,"\\uFFFD":2}': '{"\\ufffd": 2, "\\ud83d\\ude00": 1}',
        ' {"a":1,"a":{"y":{},"x":[]}} ': '{"a": {"x": [], "y": {}}}',
    }
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in cases.values()]
    assert apply(spark, payload_digest, *cases) == digests


def test_different_content_has_different_digests(spark):
    values = [
        "[1,2]",
        "[2,1]",
        "null",
        "1",
        '"1"',
        "1.0",
        '"\\u00e9"',
        '"e\\u0301"',
        '"\\u00c9"',
    ]
    bodies = ["{}", *(f'{{"a":{value}}}' for value in values)]
    assert len(set(apply(spark, payload_digest, *bodies))) == len(bodies)


def test_digest_is_null_unless_body_is_single_json_object(spark):
    assert set(apply(spark, payload_digest, *INVALID_JSON_OBJECTS)) == {None}


def test_digests_match_stored_payload_hashes(spark):
    snapshots = load_table(spark, data_dir("sf0.01"), "profile_snapshots").dropna()
    hash_matches = (payload_digest("payload") == col("payload_hash")).cast("int")
    # A few stored payloads were edited after they were hashed.
    assert snapshots.agg(avg(hash_matches)).first()[0] > 0.97


@FEW_EXAMPLES
@given(OBJECTS)
def test_digest_ignores_key_order_whitespace_and_escaping(spark, documents):
    original = [json.dumps(document) for document in documents]
    reordered = [dict(reversed(document.items())) for document in documents]
    reformatted = [
        json.dumps(document, indent=2, ensure_ascii=False) for document in reordered
    ]
    digests = apply(spark, payload_digest, *original, *reformatted)
    assert None not in digests and digests[: len(original)] == digests[len(original) :]


@FEW_EXAMPLES
@given(OBJECTS, st.randoms(use_true_random=True))
def test_digest_and_contract_parser_accept_same_json_objects(spark, documents, rng):
    # Deliberately corrupt each body by replacing one character.
    bodies = []
    for body in map(json.dumps, documents * 20):
        index = rng.randrange(len(body))
        bodies.append(
            body[:index] + rng.choice('{}[]",:\\ 0-e.\t\0') + body[index + 1 :]
        )
    parsed = with_document(make_bodies_df(spark, *bodies), "body", ["0"])
    assert parsed.filter(
        isnotnull("document") == payload_digest("body").isNull()
    ).isEmpty()


def test_flattens_nested_objects_but_not_arrays(spark):
    body = '{"a": {"b.c": null, "d": {}}, "e": [{"y": 1, "x": 2}], "f": true}'
    [leaves], [types] = apply(spark, leaf_values, body), apply(
        spark, member_types, body
    )
    assert dict(leaves) == {
        "a.b\\.c": "null",
        "a.d": "{}",
        "e": '[{"x": 2, "y": 1}]',
        "f": "true",
    }
    assert dict(types) == {
        "a": "object",
        "a.b\\.c": "null",
        "a.d": "object",
        "e": "array",
        "f": "boolean",
    }
