from collections import Counter, defaultdict

import numpy as np
from tastemill.plans import recommendations
from tests.brute_force import hybrid_catalogue, select_columns
from tests.support import assert_same_rows, parametrize_jobs


def _top_k_by_mean_cosine(cosines, seed_rows, k):
    """Return the top k (rank, row, score) tuples by mean cosine similarity across requests, excluding seed rows."""
    scores = np.mean(cosines, axis=0)
    ranked_rows = [
        row
        for row in np.argsort((-scores).round(9), kind="stable").tolist()
        if row not in seed_rows
    ]
    return [
        (rank + 1, row, float(scores[row])) for rank, row in enumerate(ranked_rows[:k])
    ]


@parametrize_jobs(recommendations.recommend_from_history)
def test_recommendations_are_ranked_by_mean_cosine_over_all_requests(tables, outcome):
    catalogue = hybrid_catalogue(tables)
    histories = defaultdict(list)
    unmatched_counts = Counter()
    for _, user, title in set(
        select_columns(
            tables.rows("title_requests"), "request_id", "user_id", "query_title"
        )
    ):
        if (seed := catalogue.seed(title)) is None:
            unmatched_counts[title] += 1
        elif user is not None:
            histories[user].append(catalogue.row_of[seed])
    expected = [
        (
            user,
            len(rows),
            rank,
            catalogue.recipes[row]["id"],
            catalogue.recipes[row]["title"],
            score,
        )
        for user, rows in histories.items()
        for rank, row, score in _top_k_by_mean_cosine(
            catalogue.unit[rows] @ catalogue.unit.T, set(rows), 10
        )
    ]
    assert_same_rows(outcome.rows, expected)
    assert_same_rows(outcome.stored("titles_not_found"), list(unmatched_counts.items()))
