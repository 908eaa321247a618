"""Tests for model accuracy on held-out data and for data leakage."""

import random
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, struct

from corpledger.learning import classifier, identities, person_match
from corpledger.learning.verification_risk import predict_risk_scores
from corpledger.learning.volume_forecast import forecast_volume
from corpledger.operators.verification import (
    ROLE_KEY,
    filter_fetched_before,
    role_records,
)
from corpledger.plans.inputs import load_role_records
from corpledger.plans.learning import queries
from corpledger.sources.raw import load_table
from corpledger.storage.tables import read_published
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    at,
    data_dir,
    make_df,
    profile,
    raw,
    collect_sorted_rows,
    write_raw_tables,
)


def auc(scored_df):
    """Compute the ROC AUC of (score, label) rows from the score ranks."""
    scores_pdf = scored_df.toPandas().dropna().set_axis(["score", "truth"], axis=1)
    labels = scores_pdf.truth.astype(bool)
    u_statistic = (
        scores_pdf.score.rank()[labels].sum() - labels.sum() * (labels.sum() + 1) / 2
    )
    return u_statistic / (labels.sum() * (~labels).sum())


@pytest.fixture(scope="module")
def matching(spark, tmp_path_factory):
    """Return the sample dataset's roles and labels, and a match model fitted on them."""
    input_dir = data_dir("sf0.1")
    roles = person_match.get_person_roles(
        load_role_records(spark, input_dir)
    ).checkpoint()
    raw_labels = load_table(spark, input_dir, "match_labels")
    labels = person_match.get_latest_labels(raw_labels, test_from=date(2026, 5, 1))
    model_path = str(tmp_path_factory.mktemp("model"))
    return roles, labels, person_match.fit_match_model(roles, labels, model_path)


def test_person_match_on_held_out_pairs(matching):
    held_out = person_match.score_company_pairs(*matching).where("label_use = 'test'")
    assert auc(held_out.select("score", "same_person")) > 0.96
    assert (
        classifier.evaluate_classifier(held_out, "score", "same_person")
        .first()
        .accuracy
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(matching, tmp_path):
    roles, labels, model = matching
    flipped_labels = labels.withColumn(
        "same_person", expr("same_person = (label_use = 'train')")
    )
    refit_model = person_match.fit_match_model(roles, flipped_labels, str(tmp_path))
    weights = [
        fitted.stages[-1].coefficients.toArray() for fitted in (model, refit_model)
    ]
    assert weights[0] == pytest.approx(weights[1], abs=1e-6)


def test_each_pair_is_scored_once_for_company_with_many_roles(spark, matching):
    _, labels, model = matching
    officers = raw(spark, "officers", *[{}] * 1100)
    records = role_records(officers, raw(spark, "controllers", *[{}] * 9))
    pairs = person_match.score_company_pairs(
        person_match.get_person_roles(records), labels, model
    )
    assert collect_sorted_rows(
        pairs.where("score BETWEEN 0 AND 1"), "appointment_id", "control_id"
    ) == [
        (director, controller)
        for director in range(1, 1101)
        for controller in range(1, 10)
    ]


@pytest.fixture(scope="module")
def resolve_people(spark, matching, tmp_path_factory):
    """Return an identity resolver fitted on the sample's cross-company pairs."""
    raw_labels = load_table(spark, data_dir("sf0.1"), "identity_labels")
    frequencies = identities.compute_description_frequencies(matching[0])
    pairs = identities.build_labelled_pairs(
        matching[0], frequencies, raw_labels, date(2026, 6, 1)
    )
    model = identities.fit_identity_model(pairs, str(tmp_path_factory.mktemp("model")))
    return lambda df: identities.resolve_identities(
        df, identities.compute_description_frequencies(df), model
    )


@pytest.mark.parametrize("size", [15_000, 150_000])
def test_false_merge_rate_stays_low_at_scale(spark, matching, resolve_people, size):
    people = (
        matching[0]
        .select("person")
        .distinct()
        .sort("person")
        .select("person.*")
        .toArrow()
    )
    independent_fields = [
        ["given"],
        ["middle"],
        ["surname"],
        ["birth_year", "birth_month"],
    ]
    rng = random.Random(1)
    columns = {"role_id": list(range(size))}
    for field_names in [*independent_fields, ["postal_code", "locality"]]:
        sampled = people.take(rng.choices(range(people.num_rows), k=size))
        columns |= {name: sampled[name] for name in field_names}
    role_cols = lit("director").alias("role_kind"), struct(people.column_names).alias(
        "person"
    )
    synthetic_df = spark.createDataFrame(pa.table(columns)).select(
        "role_id", *role_cols
    )
    roles = synthetic_df.unionByName(
        matching[0].limit(0), allowMissingColumns=True
    ).checkpoint()
    merged_count = resolve_people(roles).where("cluster_size > 1").count()
    assert merged_count < 0.0003 * size


def test_identity_resolution_recovers_masked_person_ids(matching, resolve_people):
    roles = matching[0]
    resolved_df = resolve_people(
        roles.withColumn("person_id", lit(None).cast("bigint"))
    )
    people = resolved_df.drop("person_id").join(
        roles.dropna(subset="person_id"), ROLE_KEY
    )
    people = people.select("cluster_id", "person_id").toPandas().assign(one=1)
    overlap_counts = people.groupby(["cluster_id", "person_id"]).one.transform("sum")
    precision = overlap_counts / people.groupby("cluster_id").one.transform("sum")
    recall = overlap_counts / people.groupby("person_id").one.transform("sum")
    assert precision.mean() > 0.96 and recall.mean() > 0.98


def test_identity_resolution_merges_name_variants_but_not_relatives(
    spark, resolve_people
):
    def make_person(name, year=1970, **overrides):
        address = {"locality": "Northby", "postal_code": "ZZ1 1ZZ"}
        return (
            dict(full_name=name, birth_year=year, birth_month=4, address=address)
            | overrides
        )

    officers = [
        make_person("QUILLFEATHER, Orla", person_id=1),
        make_person("QUILFEATHER, Orla", person_id=2),
        make_person("QUILLFEATHER, O"),
        make_person("QUILLFEATHER, Orla", 1999, birth_month=9),
        make_person("QUILLFEATHER, Tam", 1968),
        {"full_name": None},
        make_person(
            "BRANDT, Orla", address={"locality": "Northby", "postal_code": "YY2 2YY"}
        ),
    ]
    # Add unrelated people with more complete records to every block of the misspelt surname.
    officers += [make_person(f"{letter * 9}, Otto Wyn") for letter in "BC"]
    officers += [
        make_person(f"QU{letter * 9}ER, Orla Wyn", address=None) for letter in "BC"
    ]
    controllers = raw(spark, "controllers", make_person("dr  orla quillfeather"))
    records = role_records(raw(spark, "officers", *officers), controllers)
    people = resolve_people(person_match.get_person_roles(records))
    clusters = [
        row[2]
        for row in collect_sorted_rows(people, "role_kind", "role_id", "cluster_id")
    ]
    assert clusters[:8] == [1, 1, 1, 1, 4, 5, 6, 7] and 1 not in clusters[8:]


def test_identity_graph_excludes_unlinked_role_holders(
    spark, resolve_people, monkeypatch
):
    edges = []
    original_connected_components = identities.connected_components

    def spy_connected_components(edges_df):
        edges.extend(map(sorted, collect_sorted_rows(edges_df)))
        return original_connected_components(edges_df)

    monkeypatch.setattr(identities, "connected_components", spy_connected_components)
    address = {"locality": "Northby", "postal_code": "ZZ1 1ZZ"}
    names = ["QUILLFEATHER, Orla", "QUILFEATHER, Orla", "BRANDT, Tam", "VOSKUIL, Wyn"]
    officers = [
        dict(
            full_name=name,
            person_id=n,
            birth_year=year,
            birth_month=year % 11,
            address=address,
        )
        for n, (name, year) in enumerate(zip(names, [1970, 1970, 1950, 1985]), 1)
    ]
    records = role_records(raw(spark, "officers", *officers), raw(spark, "controllers"))
    people = resolve_people(person_match.get_person_roles(records))
    assert collect_sorted_rows(people, "role_id", "cluster_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]
    assert edges == [["person:1", "person:2"]]


@pytest.mark.parametrize(
    ("query", "score", "truth", "least"),
    [
        (queries.learn_change_likelihood, "score", "changed", 0.64),
        (queries.learn_verification_risk, "risk", "still_unverified", 0.68),
    ],
)
def test_auc_exceeds_threshold_and_matches_published_metric(
    spark, tmp_path, query, score, truth, least
):
    actual_auc = auc(
        query(spark, data_dir("sf0.1"), str(tmp_path)).select(score, truth)
    )
    assert actual_auc > least
    assert read_published(spark, f"{tmp_path}/quality").first().auc == pytest.approx(
        actual_auc, abs=1e-3
    )


def test_future_records_do_not_leak_into_risk_scores(spark, tmp_path):
    records = load_role_records(spark, data_dir("sf0.001"))
    cutoff = date(2026, 4, 1)
    risk_scores = [
        [
            row[-1]
            for row in collect_sorted_rows(
                predict_risk_scores(df, cutoff, 3, str(tmp_path))
            )
        ]
        for df in (records, filter_fetched_before(records, cutoff))
    ]
    assert risk_scores[0] == pytest.approx(risk_scores[1], abs=1e-6)


def test_forecast_captures_seasonality_and_ignores_outliers_and_future_data(spark):
    def get_hourly_rate(hour):
        time = at(hours=hour)
        return (30 if 8 <= time.hour < 18 else 3) * (1 if time.weekday() < 5 else 0.2)

    def run_forecast(event_hours):
        times = [at(hours=hour) for hour in event_hours]
        feed = raw(
            spark,
            "change_feed",
            *({"published_at": t, "received_at": t} for t in times),
        )
        return forecast_volume(feed, at().date(), 168).orderBy("hour_start").toPandas()

    rng = random.Random(12)
    hours = range(-5 * 168, 168)
    events = [
        hour
        for hour in hours
        for _ in range(300)
        if rng.random() < get_hourly_rate(hour) / 300
    ]
    events += [-300] * 2000
    forecast = run_forecast(events)
    history_only = run_forecast([hour for hour in events if hour < 0])
    rates = [get_hourly_rate(hour) for hour in range(168)]
    assert list(forecast.expected) == pytest.approx(rates, rel=0.15, abs=1)
    assert (
        0.8
        < forecast.actual.between(forecast.lower_bound, forecast.upper_bound).mean()
        < 0.98
    )
    assert (
        list(history_only.expected) == pytest.approx(list(forecast.expected))
        and not history_only.actual.any()
    )


def test_anomalous_runs_rank_first_and_report_main_trait(spark, tmp_path):
    rng, keys, responses = random.Random(13), [], []
    for run_id in ["locked out", "slow", "stopped", *map(str, range(30))]:
        for n in range(40):
            keys.append({"run_id": run_id, "line_text": str(n)})
            status = 401 if run_id == "locked out" else rng.choice([200] * 19 + [404])
            latency = rng.uniform(0.1, 0.2) * (30 if run_id == "slow" else 1)
            timestamps = {"sent_at": at(n), "received_at": at(n + latency)}
            if run_id != "stopped" or n < 8:
                response = {"http_status": status, "body": profile(), **timestamps}
                responses.append(
                    {"run_id": run_id, "company_number": str(n), **response}
                )
    input_dir = write_raw_tables(tmp_path, key_lines=keys, responses=responses)
    ranked_df = queries.learn_unusual_runs(spark, input_dir)
    assert collect_sorted_rows(
        ranked_df.where("is_unusual OR rank <= 3"), "run_id", "main_trait"
    ) == [
        ("locked out", "rejected"),
        ("slow", "latency"),
        ("stopped", "unrequested_keys"),
    ]


@pytest.mark.parametrize("labels", [[], [True, True]])
def test_classifier_fits_on_empty_or_single_class_data(spark, tmp_path, labels):
    features = {"kind": lit("same")}
    train_df = make_df(spark, "label boolean", *zip(labels))
    model = classifier.fit_and_save(train_df, features, "label", str(tmp_path))
    assert (
        0.5 <= classifier.with_score(spark.range(1), features, model, "p").first().p < 1
    )


@pytest.mark.parametrize(
    ("query", "sound"),
    [
        (queries.learn_person_match, "score BETWEEN 0 AND 1"),
        (queries.learn_change_likelihood, "score BETWEEN 0 AND 1"),
        (queries.learn_verification_risk, "risk BETWEEN 0 AND 1"),
        (
            queries.learn_volume_forecast,
            "expected BETWEEN abs(lower_bound) AND upper_bound",
        ),
        (queries.learn_unusual_runs, "score BETWEEN 0 AND 1e6"),
        (queries.learn_person_identities, "cluster_size > 0"),
    ],
)
def test_edge_case_rows_produce_valid_predictions(spark, tmp_path, query, sound):
    result_df = query(spark, EdgeCaseTableGenerator(seed=2).write(tmp_path))
    assert set(collect_sorted_rows(result_df.selectExpr(sound))) == {(True,)}
