"""Generate small random raw tables with many ties, nulls, duplicates and malformed strings."""

import hashlib
import json
import random
from datetime import date

from tests.support import START, at, write_raw_tables

COMPANY_NUMBERS = [f"{n:08d}" for n in range(1, 13)] + [
    "AB000001",
    "ab000001",
    "1",
    "",
    "é",
]
RUN_IDS = ["run-1", "run-2", "007", "a b/c=d+%41", "ünï", ""]
COMPANY_NAMES = [
    "ACME HOLDINGS LTD",
    "The Acme Holdings",
    "ACME HOLDING",
    'É "😀"',
    "AB",
    "ABC",
    "",
]
PERSON_NAMES = [
    "ÅS, Bo",
    "Mr Bo Ås",
    "bo ås",
    "LI, Li",
    "Dr. Li",
    "EK, Jo Al",
    "Mrs",
    "",
    None,
]
DATES = [
    None,
    None,
    date(2025, 9, 1),
    date(2026, 6, 1),
    date(2026, 7, 1),
    date(2026, 7, 2),
]
INVALID_JSON_OBJECTS = [
    "",
    "null",
    "[]",
    "<html>",
    '{"company_number": "1"',
    '{"a": 1} ok',
    "{}{}",
]


class EdgeCaseTableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def write(self, output_dir):
        return write_raw_tables(
            output_dir,
            key_lines=[self.key_line() for _ in range(120)]
            + [{"run_id": "x", "line_text": " "}],
            responses=self.repeating(self.response, 900, "response_id"),
            profile_snapshots=[self.snapshot() for _ in range(150)],
            change_feed=[self.delivery() for _ in range(250)],
            officers=self.repeating(self.officer, 200, "record_id"),
            controllers=self.repeating(self.controller, 200, "record_id"),
            match_labels=[self.label() for _ in range(200)],
        )

    def pick(self, *choices):
        return self.random.choice(choices)

    def repeating(self, make_row, count, id_column):
        rows = [{**make_row(), id_column: n} for n in range(count)]
        return rows + self.random.choices(rows, k=count // 10)

    def number(self):
        return self.pick(
            COMPANY_NUMBERS[0], self.pick(*COMPANY_NUMBERS), self.pick(*COMPANY_NUMBERS)
        )

    def time(self, days=(0, 1, 44, 61, 91)):
        seconds = self.pick(
            0, 0, 0.000001, -0.000001, 1, 60, 299.999999, 300, 360, 21_600, 86_400
        )
        return at(seconds, days=self.pick(*days))

    def members(self, **choices):
        """Return a random dict, favoring each field's first choice and occasionally omitting fields."""
        names = [name for name in choices if self.random.random() > 0.04]
        self.random.shuffle(names)
        weighted_defaults = {
            name: [choices[name][0]] * 3 * len(choices[name]) for name in names
        }
        return {
            name: self.pick(*weighted_defaults[name], *choices[name]) for name in names
        }

    def text(self, document):
        if self.random.random() < 0.08:
            return self.pick(*INVALID_JSON_OBJECTS)
        return json.dumps(
            document, ensure_ascii=self.pick(True, False), indent=self.pick(None, 1)
        )

    def profile(self):
        return self.text(
            self.members(
                company_number=["00000001", "", 1],
                company_name=COMPANY_NAMES,
                company_status=[
                    "active",
                    "dissolved",
                    "dissolved",
                    "unknown",
                    " Active",
                    None,
                    3,
                ],
                type=["ltd", "all", None, []],
                date_of_creation=[
                    "2020-02-29",
                    "0001-01-01",
                    "2021-02-29",
                    "2020-2-9",
                    None,
                ],
                jurisdiction=["north", "all", 7],
                accounts=[
                    {"next_due": "2026-01-31"},
                    {"next_due": "soon", "a.b": {}},
                    {},
                    1.5,
                ],
                sic_codes=[["1", "2"], ["2", "1"], [3], [], "4"],
            )
        )

    def page(self):
        items = [
            self.members(
                company_number=[self.pick(*COMPANY_NUMBERS, "new-1", "new-2"), 5],
                title=[self.pick(*COMPANY_NAMES), None],
                company_status=["active", None, False],
            )
            for _ in range(self.pick(0, 1, 2, 2, 2, 2, 2, 4))
        ]
        items = [self.pick(*[item] * 20, None, "text", []) for item in items]
        return self.text(
            self.members(items=[items, items, None, {}], total_results=[6, 3.5, "2"])
        )

    def key_line(self):
        padding = [
            "",
            "",
            " ",
            "\t",
            "\N{NO-BREAK SPACE}",
            "\N{IDEOGRAPHIC SPACE}",
            "\r",
            "\r2",
        ]
        line = self.pick(*padding) + self.number() + self.pick(*padding)
        return {"run_id": self.pick(*RUN_IDS), "line_text": line}

    def headers(self, sent_at):
        reset_epoch = int(sent_at.timestamp()) + self.pick(-5, 0, 1, 60, 300, 301)
        retry_after = self.pick("1", " 0.5 ", "-1", "5d", "nan", None)
        headers = {
            self.pick("Retry-After", "retry-after"): retry_after,
            "X-RATELIMIT-REMAIN": self.pick("0", "1", "+2", "598", "12.0", ""),
            "x-ratelimit-reset": self.pick(
                str(reset_epoch), f"{reset_epoch}.25", "9" * 18, "soon"
            ),
            self.pick("Server", "Server", "Server", "RETRY-AFTER"): "2",
        }
        return self.pick(headers, headers, headers, {}, None)

    def response(self):
        sent_at = self.time()
        row = {
            "run_id": self.pick(*RUN_IDS),
            "request_id": f"request-{self.random.randrange(600)}",
            "attempt": self.pick(1, 1, 1, 1, 2, 2, 3, 5, 6, 0),
            "credential_id": self.pick("cred-shared", "cred-shared", "other", "third"),
            "sent_at": sent_at,
            "received_at": sent_at + (at(self.pick(0, 0.05, 2, -1)) - START),
            "http_status": self.pick(
                *[200] * 12, 404, 404, 301, 401, 400, 429, 500, 503, None
            ),
            "headers": self.headers(sent_at),
        }
        if sent_at.month == 6 and self.random.random() < 0.6:
            row["http_status"] = self.pick(500, None)
        if self.random.random() < 0.7:
            return {**row, "company_number": self.number(), "body": self.profile()}
        return {
            **row,
            "company_number": None,
            "search_text": self.pick("acme", "acme", "Acme", "", None),
            "start_index": self.pick(0, 0, 2, 2, 4, 4, 1, 6, -2, None),
            "page_size": self.pick(2, 2, 2, 2, 4, None),
            "body": self.pick(*[self.page()] * 15, None),
        }

    def snapshot(self):
        payload = self.profile()
        parsed = None if payload in INVALID_JSON_OBJECTS else json.loads(payload)
        digest = hashlib.sha256(json.dumps(parsed, sort_keys=True).encode()).hexdigest()
        return {
            "company_number": self.pick(*COMPANY_NUMBERS[:1] * 5, *COMPANY_NUMBERS[4:]),
            "fetched_at": self.time(days=(-274, -200, -31, 0, 44)),
            "payload": payload,
            "payload_hash": self.pick(digest, digest, digest, None, "wrong"),
        }

    def delivery(self):
        return {
            "shard": self.pick("a", "a", "b", ""),
            "timepoint": self.random.randrange(65_500, 65_590),
            "published_at": self.time(),
            "received_at": self.time(),
            "event_type": self.pick(*["changed"] * 8, "deleted", "other"),
            "company_number": self.number(),
            "payload": self.pick(*[self.profile()] * 15, None),
        }

    def particulars(self):
        dates = {"verified_on": self.pick(*DATES), "due_on": self.pick(*DATES)}
        return {
            "company_number": self.number(),
            "full_name": self.pick(*PERSON_NAMES),
            "birth_year": self.pick(1970, 1970, 1971, None),
            "birth_month": self.pick(1, 2, None),
            "address": self.pick(
                {"locality": "Town", "postal_code": "Z1 1Z"}, {}, None
            ),
            "started_on": self.pick(*DATES),
            "ended_on": self.pick(None, None, None, *DATES),
            "verification": self.pick(dates, dates, dates, None),
            "fetched_at": self.time(days=(-274, -200, -31, 0, 61, 75, 91)),
        }

    def officer(self):
        return {
            **self.particulars(),
            "appointment_id": self.random.randrange(90),
            "person_id": self.pick(
                None, self.random.randrange(25), self.random.randrange(25)
            ),
            "officer_role": self.pick(*["director"] * 8, "secretary", None),
        }

    def controller(self):
        control_bands = [
            "shares-25-to-50",
            "shares-50-to-75",
            "shares-75-to-100",
            "votes-75-to-100",
            None,
        ]
        row = {
            **self.particulars(),
            "control_id": self.random.randrange(90),
            "controller_kind": self.pick(
                *["individual", "corporate"] * 4, "protected", None
            ),
            "registration_number": self.pick(
                *COMPANY_NUMBERS, "0 2", "123456789", "N/A", None
            ),
            "natures": self.pick(*[self.random.sample(control_bands, 2)] * 6, [], None),
        }
        if row["controller_kind"] == "corporate":
            row["full_name"] = self.pick(*COMPANY_NAMES, None)
        return row

    def label(self):
        return {
            "appointment_id": self.random.randrange(90),
            "control_id": self.random.randrange(90),
            "same_person": self.pick(True, False, None),
            "labelled_at": self.time(),
        }
