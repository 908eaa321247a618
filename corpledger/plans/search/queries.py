"""Queries over the paginated company searches in the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpledger.functions.documents import as_text, get_variant_at_path
from corpledger.operators import search
from corpledger.operators.attempts import deduplicate_attempts
from corpledger.operators.fetches import extract_observations
from corpledger.plans.inputs import load_listed_keys, resolve_output_dir
from corpledger.runtime import run_concurrently
from corpledger.sources.raw import load_table
from corpledger.storage.tables import publish


def select_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages in each search's result list and the reason pagination stopped."""
    pages = search.select_search_pages(load_table(spark, data_dir, "responses"))
    return pages.drop("received_at", "complete")


def explode_search_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every logged page into one row per item, with its position and company number."""
    pages = search.get_successful_search_responses(
        load_table(spark, data_dir, "responses")
    )
    company_number = as_text(get_variant_at_path("item", "$.company_number")).alias(
        "company_number"
    )
    return deduplicate_attempts(
        search.explode_search_items(pages), "item_index", "position", company_number
    )


def validate_search_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the items of every logged page and write invalid ones to ``quarantine`` as JSON."""
    items = search.check_search_items(
        load_table(spark, data_dir, "responses")
    ).checkpoint()
    publish(
        search.get_rejected_items(items),
        f"{resolve_output_dir(spark, output_dir)}/quarantine",
    )
    return items.drop("item")


def search_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return each search's ordered, valid results; write rejects to ``quarantine``."""
    output_dir = resolve_output_dir(spark, output_dir)
    items = _load_pages_and_items(spark, data_dir)[1].checkpoint()
    results, _ = run_concurrently(
        spark,
        lambda: publish(search.get_valid_results(items), f"{output_dir}/results"),
        lambda: publish(search.get_rejected_items(items), f"{output_dir}/quarantine"),
    )
    return results


def search_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each logged search ended, with counts of its usable pages and items."""
    responses = load_table(spark, data_dir, "responses")
    return search.search_completeness(
        responses, *_load_pages_and_results(spark, data_dir)
    )


def search_profile_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find search results whose name or status differs from the profile known at search time."""
    _, results = _load_pages_and_results(spark, data_dir)
    responses = load_table(spark, data_dir, "responses")
    profiles = extract_observations(responses, "company_name", "company_status")
    return search.find_profile_mismatches(results, profiles)


def search_result_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect companies that entered, left or moved in a search's results from run to run."""
    return search.detect_result_changes(*_load_pages_and_results(spark, data_dir))


def _load_pages_and_items(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pages = search.select_search_pages(load_table(spark, data_dir, "responses"))
    return pages, search.extract_page_items(
        pages, load_table(spark, data_dir, "responses")
    )


def _load_pages_and_results(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pages, items = _load_pages_and_items(spark, data_dir)
    return pages, search.get_valid_results(items)
