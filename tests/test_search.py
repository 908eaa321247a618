"""Tests for search pagination stop conditions."""

import json
import random

from pyspark.sql.functions import col

from corpledger.operators import search
from corpledger.operators.chains import follow_chain
from tests.support import make_df, raw, collect_sorted_rows


def pages(search_text, item_counts, total=None):
    """Yield search responses with page size 2 at offsets 0, 2, 4, ...; a None count omits the page."""
    for page_index, item_count in enumerate(item_counts):
        if item_count is not None:
            items = [
                {"company_number": str(2 * page_index + n), "title": "T"}
                for n in range(item_count)
            ]
            body = json.dumps({"items": items, "total_results": total})
            yield {
                "search_text": search_text,
                "start_index": 2 * page_index,
                "page_size": 2,
                "body": body,
            }


def test_pagination_stop_conditions(spark):
    responses = raw(
        spark,
        "responses",
        *pages("whole", [2, 2, 1], total=5),
        *pages("nothing", [0], total=0),
        *pages("short", [2, 1, 2], total=99),
        *pages("overshoot", [2, 2, 2], total=3),
        *pages("hole", [2, None, 2], total=6),
        *pages("endless", [2, 2], total="2"),
        *pages("no start", [None, 1]),
    )
    selected_pages = search.select_search_pages(responses)
    results = search.get_valid_results(
        search.extract_page_items(selected_pages, responses)
    )
    report = search.search_completeness(responses, selected_pages, results)
    assert collect_sorted_rows(
        report, "search_text", "pages_kept", "valid_items", "end_reason"
    ) == [
        ("endless", 2, 4, "incomplete"),
        ("hole", 1, 2, "incomplete"),
        ("no start", 0, 0, "incomplete"),
        ("nothing", 1, 0, "empty"),
        ("overshoot", 2, 4, "total_reached"),
        ("short", 2, 3, "short"),
        ("whole", 3, 5, "total_reached"),
    ]
    complete_df = results.filter("search_text = 'whole' AND complete")
    assert collect_sorted_rows(complete_df, "position", "company_number") == [
        (n, str(n)) for n in range(5)
    ]


def test_follow_chain_across_blocks_matches_sequential_traversal(spark):
    rng = random.Random(3)
    links = {
        (group, offset): (
            None if rng.random() < 0.02 else offset + rng.choice([1, 2, 3, 20])
        )
        for group in range(40)
        for offset in range(-2, 150)
        if rng.random() < 0.98
    }
    expected = []
    for group in range(40):
        offset, visited = 0, []
        while (group, offset) in links:
            visited.append(offset)
            offset = links[group, offset]
        expected += [
            (group, visited_offset, offset is None) for visited_offset in visited
        ]

    df = make_df(
        spark,
        "g int, at int, next int",
        *((*key, next_offset) for key, next_offset in links.items()),
    )
    reachable_df = follow_chain(df, ["g"], col("at"), col("next"), block_size=8)
    assert collect_sorted_rows(reachable_df, "g", "at", "complete") == expected
