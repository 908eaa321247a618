"""Train on labelled pairs to predict whether a director and a controller are the same person."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    regexp_replace,
    sequence,
    size,
    struct,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from corpledger.functions.documents import with_column_evaluated_once
from corpledger.functions.text import (
    normalize_text,
    normalize_code,
    tokenize_person_name,
)
from corpledger.functions.time import start_of_day
from corpledger.learning.classifier import Features, fit_and_save, with_score
from corpledger.operators.grouping import (
    repartition_for_fan_out,
    get_latest_rows,
    disable_broadcast,
    skew_join,
)
from corpledger.operators.verification import ROLE_KEY, get_latest_records

_PERSON_FIELDS = ("person_id", "full_name", "birth_year", "birth_month", "address")
_ROLES_PER_TILE = 500
# Officer roles that only a natural person can hold.
_INDIVIDUAL_OFFICER_ROLES = ("director", "secretary", "llp-member")


def get_person_roles(records: DataFrame) -> DataFrame:
    """Return current and former roles of individuals, with their details in a ``person`` struct."""
    is_individual = col("must_verify") | col("officer_role").isin(
        *_INDIVIDUAL_OFFICER_ROLES
    )
    flagged = records.withColumn("is_human", is_individual)
    roles = get_latest_records(flagged, [*_PERSON_FIELDS, "is_human"]).filter(
        "is_human"
    )
    # Officer names use "SURNAME, Given names"; controller names use "Title Given names Surname".
    surname_last = regexp_replace(
        normalize_text("full_name"), r"(?s)\A([^,]*),(.*)", "$2 $1"
    )
    words = col("words")
    person = struct(
        when(size(words) > 1, get(words, 0)).alias("given"),
        when(size(words) > 2, get(words, 1)).alias("middle"),
        try_element_at(words, lit(-1)).alias("surname"),
        "birth_year",
        "birth_month",
        normalize_code("address.postal_code").alias("postal_code"),
        trim(normalize_text("address.locality")).alias("locality"),
    )
    return with_column_evaluated_once(
        roles, "words", tokenize_person_name(surname_last)
    ).select(
        *ROLE_KEY,
        "company_number",
        "must_verify",
        "person_id",
        "full_name",
        person.alias("person"),
    )


def build_comparison_features(left_col: str, right_col: str) -> Features:
    """Build field-by-field comparison features for two ``person`` structs. Ids are not used."""
    a, b = col(left_col), col(right_col)
    exact_match_fields = ("birth_year", "birth_month", "postal_code", "locality")
    return {
        **{
            part: _compare_names(a[part], b[part])
            for part in ("given", "middle", "surname")
        },
        **{field: a[field] == b[field] for field in exact_match_fields},
    }


def get_latest_labels(labels: DataFrame, test_from: date) -> DataFrame:
    """Return each pair's latest non-null label; ``label_use`` is ``test`` from ``test_from`` on."""
    latest = get_latest_rows(
        labels.filter(isnotnull("same_person")),
        ["appointment_id", "control_id"],
        ["labelled_at", "label_id"],
    )
    split = when(col("labelled_at") < start_of_day(test_from), "train").otherwise(
        "test"
    )
    return latest.select(
        "appointment_id", "control_id", "same_person", split.alias("label_use")
    )


def fit_match_model(roles: DataFrame, labels: DataFrame, path: str) -> PipelineModel:
    """Fit and save the model on the ``train`` rows from `get_latest_labels`."""
    directors, controllers = _split_directors_and_controllers(roles)
    examples = (
        labels.filter("label_use = 'train'")
        .join(directors, "appointment_id")
        .join(controllers, ["control_id", "company_number"])
    )
    return fit_and_save(
        examples,
        build_comparison_features("director", "controller"),
        "same_person",
        path,
    )


def score_company_pairs(
    roles: DataFrame, labels: DataFrame, model: PipelineModel
) -> DataFrame:
    """Score each director of a company against each of its individual controllers."""
    pairs = _generate_company_pairs(roles.filter("must_verify"))
    return (
        with_score(
            pairs, build_comparison_features("director", "controller"), model, "score"
        )
        .join(labels, ["appointment_id", "control_id"], "left")
        .select(
            "appointment_id",
            "control_id",
            "company_number",
            coalesce("label_use", lit("none")).alias("label_use"),
            "score",
            (col("score") >= 0.5).alias("is_match"),
            "same_person",
        )
    )


def _generate_company_pairs(roles: DataFrame) -> DataFrame:
    """Generate each company's director-controller pairs, tiling large companies across tasks."""
    kind = col("role_kind")
    company_key = ["company_number"]
    tile_counts = roles.groupBy(company_key).agg(
        ceil(count_if(kind == "director") / _ROLES_PER_TILE).alias("rows"),
        ceil(count_if(kind == "controller") / _ROLES_PER_TILE).alias("columns"),
    )
    roles_with_counts = skew_join(
        roles, tile_counts.filter("rows > 0 AND columns > 0"), company_key, "inner"
    )
    directors, controllers = _split_directors_and_controllers(
        roles_with_counts, "rows", "columns"
    )
    tile_key = [*company_key, "row", "column"]

    def assign_tiles(
        df: DataFrame, id_column: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        salted = df.withColumn(salt_axis, pmod(xxhash64(id_column), f"{salt_axis}s"))
        replicas = explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
        return repartition_for_fan_out(
            salted.withColumn(replica_axis, replicas).drop("rows", "columns"), *tile_key
        )

    return assign_tiles(directors, "appointment_id", "row", "column").join(
        disable_broadcast(assign_tiles(controllers, "control_id", "column", "row")),
        tile_key,
    )


def _split_directors_and_controllers(
    roles: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    def select_roles(kind: str, id_column: str) -> DataFrame:
        filtered = roles.filter(col("must_verify") & (col("role_kind") == kind))
        selected = filtered.select("role_id", "person", "company_number", *columns)
        return selected.withColumnsRenamed({"role_id": id_column, "person": kind})

    return select_roles("director", "appointment_id"), select_roles(
        "controller", "control_id"
    )


def _compare_names(a: Column, b: Column) -> Column:
    min_length = least(length(a), length(b))
    return (
        when((min_length == 1) & (a.startswith(b) | b.startswith(a)), "initial")
        .when(a == b, "same")
        .when(4 * levenshtein(a, b) <= min_length, "misspelt")
        .when(a != b, "different")
    )
