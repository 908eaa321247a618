"""Rule-based record linkage for records without a shared id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from corpledger.functions.text import (
    company_name_key,
    normal_company_number,
    person_name_key,
)
from corpledger.operators.graph import connected_components
from corpledger.operators.grouping import get_latest_rows, skew_join
from corpledger.operators.ordered import (
    MergeableAggregate,
    agg_count,
    agg_min,
    with_group_aggregates,
)
from corpledger.operators.similarity import find_similar_texts
from corpledger.operators.verification import ROLE_KEY, is_verified

PERSON_COLUMNS = ("person_id", "full_name", "birth_year", "birth_month")


def first_role() -> MergeableAggregate:
    """Select a cluster's representative role: directors before controllers, then the lowest id."""
    kind = col("role_kind")
    role_id = col("role_id")
    return agg_min(
        struct(
            kind != "director", kind.alias("cluster_kind"), role_id.alias("cluster_id")
        )
    )


def person_clusters(roles: DataFrame) -> DataFrame:
    """Cluster the roles that belong to the same person. ``roles`` must include `PERSON_COLUMNS`.

    Roles are linked transitively by person id, or by name plus birth year and month. Each name
    maps to its minimum person id, so only the few names with multiple ids need the connected
    components step.
    """
    has_birth_date = isnotnull("birth_year") & isnotnull("birth_month")
    name_and_birth = struct("name_key", "birth_year", "birth_month")
    match_key = when(has_birth_date & (col("name_key") != ""), name_and_birth)
    keyed_roles = (
        roles.withColumn("name_key", person_name_key("full_name")).select(
            *ROLE_KEY, "status", "person_id", match_key.alias("name")
        )
        # A role without a match key forms its own group.
        .withColumn("nameless", when(isnull("name"), struct(*ROLE_KEY)))
    )
    role_nodes = with_group_aggregates(
        keyed_roles, ["name", "nameless"], node=agg_min("person_id")
    ).checkpoint()
    alias_edges = role_nodes.filter(col("person_id") != col("node")).select(
        "person_id", "node"
    )
    components = connected_components(alias_edges.toDF("src", "dst"))

    resolved_id = coalesce("component", "node")
    cluster_key = struct(
        resolved_id, when(resolved_id.isNull(), struct("name", "nameless"))
    )
    clustered = with_group_aggregates(
        skew_join(role_nodes, components, ["node"], "left").withColumn(
            "cluster", cluster_key
        ),
        ["cluster"],
        first=first_role(),
        cluster_size=agg_count(),
        verified=agg_count(is_verified()),
    )
    return clustered.select(
        *ROLE_KEY,
        "first.cluster_kind",
        "first.cluster_id",
        "cluster_size",
        (col("verified") > is_verified().cast("int")).alias("verified_elsewhere"),
    )


def match_owner_names(
    statements: DataFrame, profiles: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Return all companies whose name fuzzy-matches a corporate controller's ``full_name``."""
    owners = statements.select(
        "control_id", company_name_key("full_name").alias("text")
    )
    companies = profiles.select(
        "company_number", company_name_key("company_name").alias("text")
    )
    owners = owners.checkpoint()
    companies = companies.checkpoint()
    pairs = find_similar_texts(owners, companies, threshold)
    for df, text_col in ((owners, "left_text"), (companies, "right_text")):
        pairs = skew_join(
            pairs, df.withColumnRenamed("text", text_col), [text_col], "inner"
        )
    return pairs.select(
        "control_id", col("company_number").alias("matched_number"), "similarity"
    )


def check_owner_links(
    statements: DataFrame, profiles: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Validate each corporate controller's registration number against similarly named companies.

    The ``verdict`` is ``confirmed`` if a matching company has that number and ``unmatched`` if no
    name matches. Otherwise it is ``ambiguous`` if the best match is tied. A unique best match is
    the ``suggested_number``, with the verdict ``mends`` if the declared number is missing or
    malformed and ``contradicts`` if it is well formed. Matches are aggregated once per name, so a
    controller is never joined to every company that shares a name.
    """
    parent_number = normal_company_number("registration_number").alias("parent_number")
    name_key = company_name_key("full_name").alias("text")
    owners = statements.select(
        "control_id", "company_number", parent_number, name_key
    ).checkpoint()
    companies = profiles.select(
        "company_number", company_name_key("company_name").alias("text")
    )
    companies = companies.checkpoint()
    pairs = find_similar_texts(owners, companies, threshold).checkpoint()

    company_lookup = companies.toDF("parent_number", "right_text")
    name_stats = company_lookup.groupBy("right_text").agg(
        count("*").alias("ties"), F.min("parent_number").alias("best")
    )
    matches_by_score = (
        skew_join(pairs, name_stats, ["right_text"], "inner")
        .groupBy("left_text", "similarity")
        .agg(F.sum("ties").alias("ties"), F.min("best").alias("best"))
    )
    best = get_latest_rows(matches_by_score, ["left_text"], ["similarity"]).drop(
        "similarity"
    )
    joined = skew_join(
        owners.withColumnRenamed("text", "left_text"), best, ["left_text"], "left"
    )
    joined = skew_join(joined, company_lookup, ["parent_number"], "left")
    joined = skew_join(joined, pairs, ["left_text", "right_text"], "left")
    verdict = (
        when(isnotnull("similarity"), "confirmed")
        .when(isnull("best"), "unmatched")
        .when(col("ties") > 1, "ambiguous")
        .when(isnull("parent_number"), "mends")
        .otherwise("contradicts")
    )
    suggestion = when(verdict.isin("mends", "contradicts"), col("best"))
    id_cols = owners.drop("text").columns
    return joined.select(
        *id_cols, verdict.alias("verdict"), suggestion.alias("suggested_number")
    )
