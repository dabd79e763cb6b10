"""Names and prevalence of conditions, and sizes of genre branches."""

from __future__ import annotations

import pytest

from quarry.plans import conditions, genres
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_results_match_sql(spark, request, table):
    base = request.getfixturevalue(table)
    assert_matches_sql(conditions.condition_names(spark, base), conditions.CONDITION_NAMES_SQL, base)
    assert_matches_sql(conditions.condition_prevalence(spark, base), conditions.CONDITION_PREVALENCE_SQL, base)
    assert_matches_sql(genres.genre_tree(spark, base), genres.GENRE_TREE_SQL, base)


def test_branches_follow_circles_and_ignore_unknown_parents(spark):
    rows = [(1, 0), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6)]
    found = genres.genre_branches(spark.createDataFrame(rows, "genre_id int, parent int")).collect()
    below = {1: {1, 2, 3, 4}, 2: {2, 3, 4}, 3: {3, 4}, 4: {4}, 5: {5}, 6: {6, 7}, 7: {6, 7}}
    assert sorted(map(tuple, found)) == sorted((top, g) for top, ids in below.items() for g in ids)
