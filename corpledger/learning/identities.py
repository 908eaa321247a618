"""Entity resolution: cluster roles across the whole register by person.

Two matching person descriptions do not necessarily refer to the same person: the larger the
register, the more unrelated people share a name and birth month. Agreement is therefore weighted
by the expected number of chance matches, estimated from the frequency of each shared value.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import mul

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    left,
    lit,
    log10,
    monotonically_increasing_id,
    posexplode,
    right,
    size,
    struct,
    when,
    xxhash64,
)

from corpledger.functions.time import start_of_day
from corpledger.learning.classifier import Features, fit_and_save, with_score
from corpledger.learning.person_match import build_comparison_features
from corpledger.operators.graph import connected_components
from corpledger.operators.grouping import (
    get_latest_rows,
    disable_broadcast,
    skew_join,
    tiled_join,
    union_all,
)
from corpledger.operators.linking import first_role
from corpledger.operators.ordered import agg_count, with_group_aggregates
from corpledger.operators.verification import ROLE_KEY
from corpledger.runtime import ScratchSpace, materialize

# Two descriptions of the same person share at least one blocking key, unless they differ in
# several ways at once. Each key is named after the discrepancy it tolerates.
BLOCKING_KEYS = {
    "abbreviated": ("initial", "surname", "birth_year", "birth_month"),
    "misspelt_end": ("given", "surname_start", "birth_year", "birth_month"),
    "misspelt_start": ("given", "surname_end", "birth_year", "birth_month"),
    "renamed": ("initial", "birth_year", "birth_month", "postal_code"),
    "wrong_month": ("given", "surname", "birth_year", "locality"),
    "no_birth": ("initial", "surname", "postal_code"),
}

# Minimum denominator for relative frequencies, so values do not look common in a tiny register.
_MIN_POPULATION = 1000
# Approximate number of variants that count as a misspelling of any one name.
_MISSPELLINGS = 5


def compute_description_frequencies(roles: DataFrame) -> DataFrame:
    """Return each distinct ``person`` from `get_person_roles` with value frequencies in ``share``.

    ``description_id`` is a surrogate key, used wherever the field values are not needed.
    """
    with ScratchSpace(roles.sparkSession) as scratch:
        people = roles.select("person").distinct()
        people = scratch.save(
            people.withColumn("description_id", monotonically_increasing_id())
        )
        population = max(people.count(), _MIN_POPULATION)
        fields = [*people.schema["person"].dataType.names, "initial"]
        values = posexplode(array(*map(_person_field_as_string, fields))).alias(
            "field", "value"
        )
        field_values = people.select("description_id", values)
        counts = field_values.groupBy("field", "value").agg(count("*").alias("n"))
        grouped = skew_join(field_values, counts, ["field", "value"], "left").groupBy(
            "description_id"
        )
        frequency_cols = (
            (F.max(when(col("field") == index, col("n"))) / population).alias(name)
            for index, name in enumerate(fields)
        )
        frequency_struct = struct(*frequency_cols, lit(population).alias("population"))
        frequencies = disable_broadcast(grouped.agg(frequency_struct.alias("share")))
        return materialize(people.join(frequencies, "description_id"))


def build_labelled_pairs(
    roles: DataFrame, descriptions: DataFrame, labels: DataFrame, test_from: date
) -> DataFrame:
    """Return descriptions ``a`` and ``b`` and the latest label for each labelled pair of roles.

    ``held_out`` is true for pairs labelled on or after ``test_from``.
    """
    other_is_officer = isnotnull("other_appointment_id")
    pairs = labels.filter(isnotnull("same_person")).select(
        _role_struct(lit(True), col("appointment_id")).alias("role_a"),
        _role_struct(
            other_is_officer, coalesce("other_appointment_id", "control_id")
        ).alias("role_b"),
        "same_person",
        "labelled_at",
        "label_id",
    )
    pairs = get_latest_rows(pairs, ["role_a", "role_b"], ["labelled_at", "label_id"])
    role = _role_struct(col("role_kind") != "controller", col("role_id")).alias("role")
    labelled_keys = pairs.select(
        explode(array("role_a", "role_b")).alias("role")
    ).distinct()
    labelled_roles = roles.select(role, "person").join(
        labelled_keys, "role", "left_semi"
    )
    held_out = col("labelled_at") >= start_of_day(test_from)
    with ScratchSpace(roles.sparkSession) as scratch:
        enriched = skew_join(labelled_roles, descriptions, ["person"], "inner")
        enriched = scratch.save(
            enriched.select("role", _description_struct().alias("description"))
        )
        for side in ("a", "b"):
            pairs = pairs.join(enriched.toDF(f"role_{side}", side), f"role_{side}")
        return materialize(
            pairs.select("a", "b", "same_person", held_out.alias("held_out"))
        )


def fit_identity_model(pairs: DataFrame, path: str) -> PipelineModel:
    """Fit and save the model on the rows from `build_labelled_pairs` that are not held out."""
    return fit_and_save(
        pairs.filter("NOT held_out"), build_identity_features(), "same_person", path
    )


def build_identity_features() -> Features:
    """Build comparison features for descriptions ``a`` and ``b``, plus the rarity of the match."""
    rarity = least(-log10(_expected_chance_matches()), lit(6.0)) / 3
    return {**build_comparison_features("a.person", "b.person"), "surprise": rarity}


def resolve_identities(
    roles: DataFrame,
    descriptions: DataFrame,
    model: PipelineModel,
    min_score: float = 0.7,
    max_chance_matches: float = 0.001,
) -> DataFrame:
    """Assign each role from `get_person_roles` to a person cluster.

    All ``descriptions`` that share one of the `BLOCKING_KEYS` are compared, with large blocks split
    into tiles. A pair is linked if it scores at least ``min_score``, unless both surname and
    postcode differ or the expected number of chance matches exceeds ``max_chance_matches``. This
    bounds the false links per person regardless of register size. Roles connected by these links or
    by a person id form one cluster, whose ``cluster_kind`` and ``cluster_id`` come from its first role.
    """
    comparisons = build_comparison_features("a.person", "b.person")
    same_postcode = coalesce(comparisons["postal_code"], lit(False))
    postcode_or_surname_matches = same_postcode | comparisons["surname"].isin(
        "same", "misspelt"
    )
    is_candidate = postcode_or_surname_matches & (
        _expected_chance_matches() <= max_chance_matches
    )
    person_node = when(
        isnotnull("person_id"), concat_ws(":", lit("person"), "person_id")
    )
    role_nodes = roles.withColumn(
        "node", coalesce(person_node, concat_ws(":", *ROLE_KEY))
    )

    def filter_by_score(pairs: DataFrame) -> DataFrame:
        scored = with_score(pairs, build_identity_features(), model, "score")
        return scored.filter(col("score") >= min_score)

    with ScratchSpace(roles.sparkSession) as scratch:
        matches = filter_by_score(
            _generate_candidate_pairs(descriptions, is_candidate, scratch)
        )
        matches = scratch.save(matches.select("src", "dst").distinct())

        # Link roles to their description only if it is distinctive enough to match itself.
        self_pairs = descriptions.filter(size(_blocks()) > 0)
        self_pairs = self_pairs.withColumns(
            {"a": _description_struct(), "b": _description_struct()}
        )
        distinctive = filter_by_score(self_pairs.filter(is_candidate)).select(
            "person", "description_id"
        )
        node_links = skew_join(
            role_nodes, disable_broadcast(distinctive), ["person"], "inner"
        )
        node_links = scratch.save(
            node_links.select("description_id", "node").distinct()
        )
        components = connected_components(
            scratch.save(_build_holder_edges(node_links, matches, scratch))
        )

    linked = skew_join(role_nodes, components, ["node"], "left")
    clustered = with_group_aggregates(
        linked.drop("person").withColumn("component", coalesce("component", "node")),
        ["component"],
        first=first_role(),
        cluster_size=agg_count(),
    )
    return clustered.select(
        *ROLE_KEY,
        "company_number",
        "full_name",
        "person_id",
        "first.cluster_kind",
        "first.cluster_id",
        "cluster_size",
    )


def _generate_candidate_pairs(
    descriptions: DataFrame, condition: Column, scratch: ScratchSpace
) -> DataFrame:
    """Pair different descriptions ``a`` and ``b`` that meet ``condition``, once per shared block.

    ``src`` and ``dst`` are their ids. Singleton blocks are dropped before the self-join.
    """
    block_keys = descriptions.select(
        "description_id", explode(_blocks()).alias("block")
    )
    block_sizes = (
        block_keys.groupBy("block").agg(count("*").alias("n_left")).filter("n_left > 1")
    )
    shared_blocks = (
        skew_join(block_keys, disable_broadcast(block_sizes), ["block"], "inner")
        .groupBy("description_id")
        .agg(collect_list(struct("block", "n_left")).alias("blocks"))
    )
    members = scratch.save(
        descriptions.join(disable_broadcast(shared_blocks), "description_id")
    )
    members = members.select("*", inline("blocks")).withColumn("n_right", col("n_left"))
    src = col("a.description_id")
    dst = col("b.description_id")
    join_condition = (src < dst) & condition
    pairs = tiled_join(
        members, members, "block", "description_id", join_condition, "inner"
    )
    sides = (
        struct(f"{side}.person", f"{side}.share").alias(side) for side in ("a", "b")
    )
    return pairs.select(src.alias("src"), dst.alias("dst"), *sides)


def _build_holder_edges(
    ties: DataFrame, matches: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build edges between role holders whose descriptions are identical or paired in ``matches``.

    ``ties`` maps descriptions to holder nodes. Each description is represented by its minimum
    node, so the common case of one holder and no match adds no edge. A description with no holder
    remains a node of its own, since it can still connect its matches transitively.
    """
    representatives = scratch.save(
        ties.groupBy("description_id").agg(F.min("node").alias("first"))
    )
    representatives = disable_broadcast(representatives)
    exact_edges = skew_join(ties, representatives, ["description_id"], "inner").select(
        "first", "node"
    )
    for endpoint in ("src", "dst"):
        node = coalesce("first", concat_ws(":", lit("description"), endpoint))
        matches = skew_join(
            matches, representatives.toDF(endpoint, "first"), [endpoint], "left"
        )
        matches = matches.withColumn(endpoint, node).drop("first")
    return union_all(exact_edges.toDF("src", "dst"), matches).filter("src != dst")


def _description_struct() -> Column:
    return struct("person", "share")


def _expected_chance_matches() -> Column:
    """Estimate how many people would match by chance on all fields where ``a`` and ``b`` agree."""
    comparisons = build_comparison_features("a.person", "b.person")

    def frequency(field: str) -> Column:
        return greatest(f"a.share.{field}", f"b.share.{field}")

    def name_frequency(part: str) -> Column:
        misspelt = least(_MISSPELLINGS * frequency(part), lit(1))
        return when(comparisons[part] == "same", frequency(part)).when(
            comparisons[part] == "misspelt", misspelt
        )

    frequencies = [
        name_frequency("given").when(
            comparisons["given"] == "initial", frequency("initial")
        ),
        name_frequency("middle"),
        name_frequency("surname"),
        when(comparisons["birth_year"], frequency("birth_year")),
        when(comparisons["birth_month"], frequency("birth_month")),
        coalesce(
            *(
                when(comparisons[field], frequency(field))
                for field in ("postal_code", "locality")
            )
        ),
    ]
    return reduce(
        mul, (coalesce(freq, lit(1)) for freq in frequencies), frequency("population")
    )


def _blocks() -> Column:
    return array_compact(
        array(*(_block(name, fields) for name, fields in BLOCKING_KEYS.items()))
    )


def _block(name: str, fields: tuple[str, ...]) -> Column:
    """Return the hashed blocking key for ``person``, or null if any of ``fields`` is null."""
    values = [_person_field_as_string(field) for field in fields]
    all_non_null = least(*(value.isNotNull() for value in values))
    return when(all_non_null, xxhash64(lit(name), *values))


def _person_field_as_string(part: str) -> Column:
    derived = {
        "initial": left("person.given", lit(1)),
        "surname_start": left("person.surname", lit(2)),
        "surname_end": right("person.surname", lit(2)),
    }
    return derived.get(part, col(f"person.{part}").cast("string"))


def _role_struct(is_officer: Column, role_id: Column) -> Column:
    return struct(is_officer.alias("is_office"), role_id.alias("role_id"))
