"""Reconstruct paginated company searches from the request log and analyse their results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    to_json,
    unix_micros,
    when,
)

from corpledger.functions.documents import (
    variant_to_document,
    variant_to_double,
    with_column_evaluated_once,
    with_document,
)
from corpledger.operators.attempts import (
    deduplicate_attempts,
    resolve_attempts,
    get_all_request_attempts,
)
from corpledger.operators.chains import follow_chain
from corpledger.operators.contracts import SEARCH_RESULT_CONTRACT
from corpledger.operators.fetches import FETCH_ORDER
from corpledger.operators.grouping import (
    repartition_for_fan_out,
    get_latest_rows,
    disable_broadcast,
    skew_join,
    union_all,
)
from corpledger.operators.ordered import order_by_time, with_lag
from corpledger.operators.temporal import as_of_join
from corpledger.policy import DEFAULT_POLICY, FetchPolicy

SEARCH_KEY = ["run_id", "search_text"]


def get_successful_search_responses(responses: DataFrame) -> DataFrame:
    """Return the ID, offset and body of each search response with an HTTP status below 400."""
    is_page = isnotnull("search_text") & (col("http_status") < 400)
    return responses.filter(is_page).select("response_id", "start_index", "body")


def explode_search_items(pages: DataFrame) -> DataFrame:
    """Explode each page's ``body`` into one row per ``item`` (a variant), with its ``position``."""
    elements = col("document.items").try_cast("array<variant>")
    items = posexplode(elements).alias("item_index", "item")
    return (
        with_document(pages, "body", ["items"])
        .select(*(name for name in pages.columns if name != "body"), items)
        .withColumn("position", col("start_index").cast("bigint") + col("item_index"))
    )


def check_search_items(responses: DataFrame) -> DataFrame:
    """Deduplicate the logged pages and validate each item against the search-result contract.

    Valid items have typed fields; invalid items keep their JSON text in ``item``.
    """
    return _validate_items(_get_distinct_pages(responses)).drop("start_index")


def select_search_pages(
    responses: DataFrame, policy: FetchPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Select the pages that make up each search's result list.

    Pagination starts at offset 0 and advances by the number of items received. It ends after a page
    that is empty, reaches the reported total or is short; that page has a ``stop_reason`` and the
    search is ``complete``. It also ends, incomplete, before a page that is missing or unusable.
    """
    items = col("document.items")
    item_count = when(isnotnull("document") & items.isNull(), 0).otherwise(
        array_size(items.try_cast("array<boolean>"))
    )
    total = variant_to_double(col("document.total_results"))
    parsed = with_document(
        get_successful_search_responses(responses), "body", ["items", "total_results"]
    )
    page_stats = deduplicate_attempts(
        parsed, item_count.alias("item_count"), total.alias("total")
    )
    search_attempts = get_all_request_attempts(
        responses, responses.filter(isnotnull("search_text"))
    )
    requests = resolve_attempts(
        search_attempts, policy, carry=("search_text", "start_index", "page_size")
    )
    page_key = [*SEARCH_KEY, "start_index"]
    latest_requests = get_latest_rows(
        requests.dropna(subset=page_key), page_key, FETCH_ORDER
    )
    valid_pages = latest_requests.join(
        page_stats.filter(isnotnull("item_count")), "response_id"
    )

    start = col("start_index").cast("bigint")
    count = col("item_count")
    stop_reason = (
        when(count == 0, "empty")
        .when(col("total") <= start + count, "total_reached")
        .when(count < coalesce("page_size", lit(policy.page_size)), "short")
    )
    pages = valid_pages.select(
        *page_key,
        "response_id",
        "item_count",
        stop_reason.alias("stop_reason"),
        "received_at",
    )
    return follow_chain(
        pages, SEARCH_KEY, start, when(isnull("stop_reason"), start + count)
    )


def extract_page_items(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Extract and validate the items on the selected ``pages``. Other pages are not exploded."""
    bodies = disable_broadcast(_get_distinct_pages(responses).drop("start_index"))
    return _validate_items(bodies.join(pages, "response_id"))


def get_valid_results(items: DataFrame) -> DataFrame:
    """Return the valid items from `extract_page_items`. Invalid items leave gaps in ``position``."""
    return items.filter("valid").select(
        *SEARCH_KEY,
        "position",
        *SEARCH_RESULT_CONTRACT.columns,
        "received_at",
        "complete",
    )


def get_rejected_items(items: DataFrame) -> DataFrame:
    """Return the items that failed validation, as JSON text with their violations."""
    return items.filter(~col("valid")).select(
        "response_id", "item_index", "position", "violations", "item"
    )


def search_completeness(
    responses: DataFrame, pages: DataFrame, results: DataFrame
) -> DataFrame:
    """Report the end reason and the page, item and company counts of every logged search."""
    logged_stats = (
        responses.filter(isnotnull("search_text"))
        .groupBy(SEARCH_KEY)
        .agg(count_distinct("start_index").alias("pages_logged"))
    )
    page_stats = pages.groupBy(SEARCH_KEY).agg(
        F.count("*").alias("pages_kept"),
        F.sum("item_count").alias("items"),
        F.max("stop_reason").alias("end_reason"),
    )
    result_stats = results.groupBy(SEARCH_KEY).agg(
        F.count("*").alias("valid_items"),
        count_distinct("company_number").alias("companies"),
    )
    count_cols = ["pages_logged", "pages_kept", "items", "valid_items", "companies"]
    return (
        logged_stats.join(page_stats, SEARCH_KEY, "left")
        .join(result_stats, SEARCH_KEY, "left")
        .fillna({**dict.fromkeys(count_cols, 0), "end_reason": "incomplete"})
        .select(*SEARCH_KEY, *count_cols, "end_reason")
    )


def find_new_companies(results: DataFrame, *known_dfs: DataFrame) -> DataFrame:
    """Find companies in the search results whose number is not in any of ``known_dfs``."""
    newest_first = struct(-unix_micros("received_at"), "title")
    companies = results.groupBy("company_number").agg(
        min_by("title", newest_first).alias("title"),
        F.count("*").alias("hits"),
        count_distinct("search_text").alias("search_texts"),
        F.min("position").alias("best_position"),
        F.min("received_at").alias("first_seen_at"),
    )
    known_numbers = union_all(
        *(df.select("company_number") for df in known_dfs)
    ).distinct()
    return companies.join(known_numbers, "company_number", "left_anti")


def find_profile_mismatches(results: DataFrame, observations: DataFrame) -> DataFrame:
    """Find results whose name or status differs from the latest profile as of ``received_at``."""
    profiles = observations.select(
        "company_number", *FETCH_ORDER, "company_name", "company_status"
    )
    search_results = results.drop("company_type", "complete")
    joined = as_of_join(
        search_results, profiles, ["company_number"], "received_at", FETCH_ORDER
    )
    status_differs = col("company_status") != col("match.company_status")
    return joined.select(
        *SEARCH_KEY,
        "position",
        "company_number",
        col("match.response_id").alias("profile_response_id"),
        "title",
        "match.company_name",
        col("company_status").alias("search_status"),
        col("match.company_status").alias("profile_status"),
        (col("title") != col("match.company_name")).alias("name_differs"),
        coalesce(status_differs, lit(False)).alias("status_differs"),
    ).filter("name_differs OR status_differs")


def detect_result_changes(pages: DataFrame, results: DataFrame) -> DataFrame:
    """Find companies that entered, left or moved between consecutive complete runs of a search."""
    complete_runs = pages.filter("complete AND start_index = 0").select(
        *SEARCH_KEY, "received_at"
    )
    run_pairs = with_lag(
        complete_runs,
        order_by_time(["search_text"], "received_at", "run_id"),
        previous_run_id="run_id",
    ).filter(isnotnull("previous_run_id"))
    pair_sides = run_pairs.withColumn(
        "side", explode(array("previous_run_id", "run_id"))
    )
    positions = results.select(
        "search_text", col("run_id").alias("side"), "company_number", "position"
    )
    is_current_run = col("side") == col("run_id")
    old_position = col("old_position")
    new_position = col("new_position")
    change = (
        when(old_position.isNull(), "entered")
        .when(new_position.isNull(), "left")
        .otherwise("moved")
    )
    comparison_key = ["search_text", "run_id", "company_number", "previous_run_id"]
    return (
        skew_join(positions, pair_sides, ["search_text", "side"], "inner")
        .groupBy(comparison_key)
        .agg(
            F.min(when(~is_current_run, col("position"))).alias("old_position"),
            F.min(when(is_current_run, col("position"))).alias("new_position"),
        )
        .filter(~old_position.eqNullSafe(new_position))
        .select(*comparison_key, change.alias("change"), old_position, new_position)
    )


def _get_distinct_pages(responses: DataFrame) -> DataFrame:
    return repartition_for_fan_out(
        get_successful_search_responses(responses), "response_id"
    ).distinct()


def _validate_items(pages: DataFrame) -> DataFrame:
    items = explode_search_items(pages)
    document = variant_to_document(col("item"), SEARCH_RESULT_CONTRACT.names)
    return SEARCH_RESULT_CONTRACT.check(
        with_column_evaluated_once(items, "document", document)
    ).select(
        *items.drop("item").columns,
        "valid",
        "violations",
        *SEARCH_RESULT_CONTRACT.columns,
        when(~col("valid"), to_json("item")).alias("item"),
    )
