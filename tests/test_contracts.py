"""Tests for the profile and search result contracts. The malformed documents are synthetic."""

import json
from datetime import date

from corpledger.functions.canonical import payload_digest
from corpledger.functions.documents import MAX_NESTING
from corpledger.functions.documents import with_document
from corpledger.operators.contracts import (
    PROFILE_CONTRACT,
    Contract,
    ContractField,
    check_profiles,
    parse_valid_profiles,
)
from corpledger.operators.search import check_search_items, get_rejected_items
from tests.support import (
    make_df,
    profile,
    raw,
    collect_sorted_rows,
    collect_column_values,
)

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "7",
    f"[{profile()}]",
    json.dumps(profile()),
    profile()[:-1],
    profile() + " ok",
    profile() + "{}",
    profile() + ",1",
    profile() + ",{}]} junk",
    '{}], "parts": [{}, ' + profile(),
    profile()[:-1] + ', "type": "\\q,"n": 1}',
    profile()[:-1] + ",}",
    profile()[:-1] + ', "n": NaN}',
    profile()[:-1] + ', "n": 01}',
    profile()[:-1] + ', "n": "a\tb"}',
    profile().replace('"', "'"),
    "\N{ZERO WIDTH NO-BREAK SPACE}" + profile(),
]


def make_bodies_df(spark, *bodies):
    return make_df(spark, "id int, body string", *enumerate(bodies))


def violations(spark, *bodies):
    return collect_column_values(
        check_profiles(make_bodies_df(spark, *bodies), "body"), "id", "violations"
    )


def test_valid_profile_yields_typed_columns_and_allows_extra_fields(spark):
    body = profile(
        " Active ", type="ltd", date_of_creation="1999-12-31", extra={"a": [1]}
    )
    checked = check_profiles(make_bodies_df(spark, f" \n{body}\t"), "body")
    assert collect_sorted_rows(checked, "valid", *PROFILE_CONTRACT.columns) == [
        (True, "00000001", "ACME LTD", " Active ", "ltd", date(1999, 12, 31))
    ]


def test_body_must_be_single_json_object(spark):
    assert violations(spark, *INVALID_JSON_OBJECTS) == ["not_object"] * len(
        INVALID_JSON_OBJECTS
    )


def test_fields_must_be_strings_without_type_coercion(spark):
    cases = {
        profile(None, company_name="", type=None, date_of_creation=None): "",
        profile(company_number=1): "company_number",
        profile(company_name=None): "company_name",
        profile(
            True, type=["ltd"], company_name={}
        ): "company_name,company_status,type",
        profile()[:-1] + ', "type": 1e999}': "type",
        '{"Company_Number": "1"}': "company_name,company_number",
    }
    assert violations(spark, *cases) == list(cases.values())


def test_date_field_requires_valid_full_iso_date(spark):
    valid = ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"]
    invalid = [
        "0000-01-01",
        "2023-02-29",
        "1985",
        "1985-6-7",
        "1985-06-07\n",
        "1985-06-07T00:00",
    ]
    invalid += ["", 5]
    actual = violations(
        spark, *(profile(date_of_creation=day) for day in valid + invalid)
    )
    assert actual == [""] * len(valid) + ["date_of_creation"] * len(invalid)


def test_duplicate_json_key_uses_last_value(spark):
    valid_last = '{"company_name": 1, "x": {"a": 1, "a": 2}, ' + profile()[1:]
    invalid_last = profile()[:-1] + ', "company_name": 1}'
    assert violations(spark, valid_last, invalid_last) == ["", "company_name"]


def test_lone_surrogate_does_not_break_validation(spark):
    assert violations(spark, profile(type={"a": 1, "\ud800": 2})) == ["type"]


def test_invalid_rows_have_null_fields_and_are_filtered_out(spark):
    df = make_bodies_df(spark, profile(), profile(type=1), *INVALID_JSON_OBJECTS)
    checked = check_profiles(df, "body")
    assert set(
        collect_sorted_rows(checked.filter("NOT valid"), *PROFILE_CONTRACT.columns)
    ) == {(None,) * 5}
    assert collect_sorted_rows(
        parse_valid_profiles(df, "body"), "id"
    ) == collect_sorted_rows(checked.filter("valid"), "id")


def test_custom_contract(spark):
    contract = Contract(
        (ContractField("made_on", required=True, is_date=True, alias="day"),)
    )
    df = with_document(
        make_bodies_df(spark, '{"made_on": "2026-01-02"}', "{}"), "body", contract.names
    )
    assert collect_sorted_rows(contract.check(df), "violations", "day") == [
        ("", date(2026, 1, 2)),
        ("made_on", None),
    ]


def test_search_validation_preserves_positions_and_rejected_json(spark):
    items = [{"company_number": "1", "title": ""}, None, [], "x"]
    items.append({"company_number": 1, "title": {}})
    bodies = [json.dumps({"items": items}), "{}", '{"items": {}}']
    pages = [
        {"search_text": "acme", "start_index": 10, "body": body} for body in bodies
    ]
    checked = check_search_items(raw(spark, "responses", *pages))
    assert collect_sorted_rows(
        checked.filter("valid"), "position", "company_number", "title"
    ) == [(10, "1", "")]
    assert collect_sorted_rows(
        get_rejected_items(checked), "position", "violations", "item"
    ) == [
        (11, "not_object", "null"),
        (12, "not_object", "[]"),
        (13, "not_object", '"x"'),
        (14, "company_number,title", '{"company_number":1,"title":{}}'),
    ]


def test_accepts_large_values_but_rejects_excessive_nesting_as_too_deep(spark):
    def make_nested_array(depth):
        return "[" * depth + "]" * depth

    cases = {
        f'"x": {"9" * 5000}': "",
        f'"x": {make_nested_array(MAX_NESTING - 1)}': "",
        f'"x": "{"[" * 3000}", "{"n" * 50_001}": {{"{"é" * 60_000}" : 1}}': "",
        f'"type": {make_nested_array(MAX_NESTING - 1)}': "type",
        f'"type": {"9" * 5000}': "type",
        f'"x": {make_nested_array(MAX_NESTING)}': "too_deep",
        f'"{"n" * 50_001}\t": "{"[" * 3000}"': "not_object",
    }
    bodies = [(n, f"{profile()[:-1]}, {extra}}}") for n, extra in enumerate(cases)]
    checked = check_profiles(make_df(spark, "n int, body string", *bodies), "body")
    actual = checked.select("n", "violations", payload_digest("body").isNotNull())
    assert collect_sorted_rows(actual) == [
        (n, v, v != "not_object") for n, v in enumerate(cases.values())
    ]
