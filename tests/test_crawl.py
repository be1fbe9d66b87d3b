import re
import tracemalloc
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.kernels.markup import Field, PageReader, Selector
from tastemill.operators.extraction import (
    CATEGORY_PLACEHOLDERS,
    PLACEHOLDERS,
    RECIPE_LAYOUT,
    RECORD_FIELDS,
    format_for_export,
    extract,
    select_fields,
)
from tastemill.plans import crawl, reports
from tests import awkward
from tests.brute_force import (
    FIELDS,
    Catalogue,
    first_text,
    good_pages,
    extract_page_fields,
    parse_html,
    select_columns,
    stop_words,
)
from tests.support import assert_same_rows, parametrize_jobs

# Synthetic HTML fragments that can be concatenated in any order.
_HTML_FRAGMENTS = [
    *(
        awkward.HEADING_TAG,
        awkward.LIST_TAG,
        awkward.LINK_TAG,
        "<li>",
        "<LI class='x'>",
        "<dd>",
        "<div>",
        "<ul>",
        "<br>",
    ),
    *(
        "</h1>",
        "</ul>",
        "</a>",
        "</li>",
        "</dd>",
        "</div>",
        "</br>",
        "<!-- <dd> -->",
        "<script>'<li>'</script>",
    ),
    *("salt", " ", "\n", "&amp;", "&nbsp;", " < "),
]


def _latest_by_url(tables):
    return {page["url"]: page for page in good_pages(tables)}


@parametrize_jobs(
    crawl.extract_recipes,
    crawl.page_text_fields,
    crawl.page_jsonld_category,
    crawl.page_diet_flags,
    crawl.page_ratings,
)
def test_extracted_fields_match_dom_reference(tables, outcome):
    assert_same_rows(outcome.rows, select_columns(good_pages(tables), *outcome.columns))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=30).map("".join))
def test_page_reader_matches_dom_reference_on_malformed_html(html):
    parsed = dict(
        zip(
            (field.name for field in RECIPE_LAYOUT),
            PageReader(RECIPE_LAYOUT).read(html),
        )
    )
    columns = ("title", "total_time", "items", "tags")
    assert select_columns([parsed], *columns) == select_columns(
        [extract_page_fields(html)], *columns
    )


@pytest.mark.parametrize(
    "scrap", ["<a ", '<a b="', "<!--", "<script>", "<script ", "</x>", "<b>", "<"]
)
def test_parses_pathological_markup_in_linear_time(scrap):
    assert PageReader([Field("text", Selector("dd"))]).read(
        "<dd>x</dd>" + scrap * 200_000
    ) == ["x"]


@parametrize_jobs(crawl.page_ingredient_items)
def test_ingredient_items(tables, outcome):
    expected = [
        (page["page_id"], *item)
        for page in good_pages(tables)
        for item in enumerate(page["items"], 1)
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(crawl.select_from_pages)
def test_selects_fields_from_generic_pages(tables, outcome):
    expected = []
    for row in tables.rows("pages"):
        page = parse_html(row["html"])
        items, links = (
            [e for e in page.find(tag) if e.is_inside("nav")] for tag in ("li", "a")
        )
        texts = first_text(page.find("h1")), first_text(page.find("div", "ad"))
        nav_text = ", ".join(item.text() for item in items) if items else None
        link = links[0].attributes.get("href") if links else None
        expected.append((row["page_id"], *texts, nav_text, len(items), link))
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(crawl.extraction_field_coverage)
def test_field_coverage(tables, outcome):
    counts = defaultdict(Counter)
    for page in good_pages(tables):
        host = re.split("[/?#]", page["url"].partition("://")[2])[0].lower()
        populated = [
            f"n_{name}" for name in RECORD_FIELDS if page[name] not in (None, "")
        ]
        counts[host, page["fetched_at"].date()].update(["n_pages", *populated])
    expected = [
        (*key, *(counter[name] for name in outcome.columns[2:]))
        for key, counter in counts.items()
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(crawl.page_rating_changes)
def test_rating_changes(tables, outcome):
    expected, last_rating_by_url = [], {}
    for page in good_pages(tables):
        current = (page["stars"], page["rating_count"])
        previous = last_rating_by_url.get(page["url"])
        if None not in current and current != previous:
            change = (
                (previous[0], current[1] - previous[1]) if previous else (None, None)
            )
            expected.append(
                (page["page_id"], page["url"], page["fetched_at"], *current, *change)
            )
            last_rating_by_url[page["url"]] = current
    assert_same_rows(outcome.rows, expected)


def _scraped_recipes(tables):
    first_ids, expected = {}, []
    for page in sorted(good_pages(tables), key=lambda page: page["page_id"]):
        first_ids.setdefault(page["url"], page["page_id"])
    for url, page in _latest_by_url(tables).items():
        duration_text = (page["total_time"] or "").lower()
        hours, minutes = (
            re.findall(f"([0-9]+) *{unit}", duration_text) for unit in ("hour", "min")
        )
        total = int([*hours, 0][0]) * 60 + int([*minutes, 0][0])
        (values,) = select_columns(
            [page],
            "title",
            "ingredients",
            "category",
            "cuisine",
            "stars",
            "rating_count",
        )
        expected.append(
            (
                first_ids[url],
                url,
                *values,
                total if (hours or minutes) and total < 2**63 else None,
            )
        )
    return expected


@parametrize_jobs(crawl.scraped_to_recipes)
def test_converts_scraped_pages_to_recipes(tables, outcome):
    assert_same_rows(outcome.rows, _scraped_recipes(tables))


@parametrize_jobs(reports.scraped_recommendations)
def test_recommendations_from_scraped_pages(tables, outcome):
    recipes = [
        dict(zip(("id", "url", *FIELDS), recipe)) for recipe in _scraped_recipes(tables)
    ]
    hits = Catalogue.hybrid(recipes, stop_words(tables)).lists(
        tables.rows("user_likes")
    )
    assert_same_rows(
        outcome.rows,
        select_columns(hits, "user_id", "rank", "id", "title", "url", "score"),
    )


@parametrize_jobs(crawl.top_rated_by_diet)
def test_top_rated_by_diet(tables, outcome):
    pages_by_tag = defaultdict(lambda: defaultdict(list))
    for page in _latest_by_url(tables).values():
        if page["title"] and page["stars"] and (page["rating_count"] or 0) >= 5:
            for tag in set(page["tags"]) - {""}:
                pages_by_tag[tag][page["title"]].append(page)
    expected = []
    for tag, by_title in pages_by_tag.items():
        totals = [
            (t, fmean(p["stars"] for p in ps), sum(p["rating_count"] for p in ps))
            for t, ps in by_title.items()
        ]
        totals.sort(key=lambda total: (-round(total[1], 9), -total[2], total[0]))
        expected += [(tag, rank, *total) for rank, total in enumerate(totals[:10], 1)]
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(crawl.scrape_recipes_to_csv)
def test_exports_scraped_recipes_to_csv(tables, outcome):
    def format_field(page, name):
        value = None if name == "cuisine" else page[name]
        if value is None:
            return (
                PLACEHOLDERS.get(name) or CATEGORY_PLACEHOLDERS[page["category_status"]]
            )
        return (
            format(Decimal(repr(value)).normalize(), "f")
            if isinstance(value, float)
            else str(value)
        )

    latest = _latest_by_url(tables)
    pages = [
        latest[row["url"]] for row in tables.rows("crawl_urls") if row["url"] in latest
    ]
    expected = [
        [format_field(page, name) for name in (*RECORD_FIELDS, "url")] for page in pages
    ]
    assert_same_rows(outcome.rows, expected)


def test_export_uses_placeholders_when_only_cuisine_is_present(spark):
    page_df = spark.createDataFrame(
        [("u", '<div class="ssrcss-1if1xbo-TagList">Thai</div>')],
        "url string, html string",
    )
    record_df = extract(page_df, [*RECORD_FIELDS, "category_status"], keep=["url"])
    assert ",".join(format_for_export(record_df, keep_cuisine=True).first()) == (
        "Title Not Found,Time Not Found,Image Not Found,Ingredients Not Found,N/A,N/A,"
        "Not Found (No JSON-LD detected),Thai,Diet Info Not Found,False,False,u"
    )


def test_large_page_batch_is_not_materialized_as_python_strings(spark, monkeypatch):
    class MemoryTracingReader:
        """Stub reader that returns Python's traced memory usage in bytes as the field value."""

        def __init__(self, _):
            tracemalloc.start()

        def __del__(self):
            tracemalloc.stop()

        def read(self, _):
            return [str(tracemalloc.get_traced_memory()[0])]

    def make_reader(fields):
        return (MemoryTracingReader if fields[0].name == "held" else PageReader)(fields)

    monkeypatch.setattr("tastemill.operators.extraction.PageReader", make_reader)
    pages_df = spark.range(5000, numPartitions=1).selectExpr(
        "id AS page_id", "repeat('x', 2000) AS html"
    )
    traced_bytes = [
        int(row.held)
        for row in select_fields(pages_df, [Field("held", Selector("p"))]).collect()
    ]
    # The batch itself accounts for one copy of the page data.
    assert len(traced_bytes) == 5000 and max(traced_bytes) < 1.5 * 5000 * 2000
