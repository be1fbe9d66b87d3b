import pytest

from tastemill.operators.extraction import RECORD_FIELDS
from tastemill.session import STATE_SETTING, clone_session
from tastemill.sources.tables import SCHEMAS, literal_table, read_table
from tastemill.streaming.crawl import FetchOutcomes
from tests.awkward import timestamp_at
from tests.brute_force import good_pages, select_columns


def latest_records(tables):
    first_fetched_at, latest_by_url = {}, {}
    for page in good_pages(tables):
        latest_by_url[page["url"]] = page | {
            "first_fetched_at": first_fetched_at.setdefault(
                page["url"], page["fetched_at"]
            )
        }
    return select_columns(
        latest_by_url.values(),
        "url",
        "page_id",
        "fetched_at",
        "first_fetched_at",
        *RECORD_FIELDS
    )


def test_repeated_backfill_processes_rows_with_equal_or_earlier_arrival_exactly_once(
    spark, tmp_path
):
    session = clone_session(spark, {STATE_SETTING: 2})
    fetches = [
        (n, "url", timestamp_at(0), timestamp_at(hour), 200, None, "")
        for n, hour in enumerate([1, 5, 4, 5, 6, 0])
    ]
    for n_fetches in (2, 6, 6):
        job = FetchOutcomes(session, str(tmp_path))
        job.backfill(
            literal_table(session, SCHEMAS["recipe_pages"], fetches[:n_fetches]),
            batches=2,
        )
        assert job.result().first().n_fetches == n_fetches
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 2
