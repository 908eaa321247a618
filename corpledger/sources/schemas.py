"""Declared schemas of the raw tables. Nothing is inferred, so keys keep their leading zeros."""

# One line of a run's key file.
KEY_LINES_SCHEMA = "run_id string, line_no int, line_text string"

# One HTTP attempt. Profile requests set company_number; searches set the next three columns.
# A null http_status is a transport failure. Rows with the same response_id are duplicates.
RESPONSES_SCHEMA = """
    response_id bigint, run_id string, request_id string, attempt int, credential_id string,
    company_number string, search_text string, start_index int, page_size int,
    sent_at timestamp, received_at timestamp, http_status int,
    headers map<string, string>, body string
"""

# One distinct payload of a company's profile, timestamped when it was first seen.
PROFILE_SNAPSHOTS_SCHEMA = """
    snapshot_id bigint, company_number string, fetched_at timestamp, http_status int,
    payload string, payload_hash string
"""

# One delivery of a change event. Events are keyed by (shard, timepoint) and may be redelivered.
CHANGE_FEED_SCHEMA = """
    delivery_id bigint, shard string, timepoint bigint, published_at timestamp,
    received_at timestamp, event_type string, company_number string, payload string
"""

_PERSON_FIELDS = """
    full_name string, birth_year int, birth_month int,
    address struct<locality: string, postal_code: string, country: string>,
    started_on date, ended_on date, verification struct<verified_on: date, due_on: date>,
    fetched_at timestamp
"""

# One officer appointment at fetch time. Rows with the same record_id are duplicates.
OFFICERS_SCHEMA = f"""
    record_id bigint, appointment_id bigint, company_number string, person_id bigint,
    officer_role string, {_PERSON_FIELDS}
"""

# One control statement at fetch time. Rows with the same record_id are duplicates.
CONTROLLERS_SCHEMA = f"""
    record_id bigint, control_id bigint, company_number string, controller_kind string,
    registration_number string, natures array<string>, {_PERSON_FIELDS}
"""

# One manual label for whether a director and a controller are the same person.
MATCH_LABELS_SCHEMA = """
    label_id bigint, appointment_id bigint, control_id bigint, same_person boolean,
    labelled_at timestamp
"""

# One manual label for whether two roles at different companies belong to the same person.
IDENTITY_LABELS_SCHEMA = """
    label_id bigint, appointment_id bigint, other_appointment_id bigint, control_id bigint,
    same_person boolean, labelled_at timestamp
"""

RAW_TABLE_SCHEMAS = {
    "key_lines": KEY_LINES_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "profile_snapshots": PROFILE_SNAPSHOTS_SCHEMA,
    "change_feed": CHANGE_FEED_SCHEMA,
    "officers": OFFICERS_SCHEMA,
    "controllers": CONTROLLERS_SCHEMA,
    "match_labels": MATCH_LABELS_SCHEMA,
    "identity_labels": IDENTITY_LABELS_SCHEMA,
}
