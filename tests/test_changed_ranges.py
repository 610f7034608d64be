"""Change capture by digests of key ranges against a comparison of all rows."""

import pytest

from tests.helpers import assert_same_rows
from touchline.operators import merge
from touchline.plans import cleaning
from touchline.plans.reference_sql import statement


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("width", [3, 1000])
def test_team_history_matches_sql(spark, request, which, width):
    root = request.getfixturevalue(which)
    assert_same_rows(cleaning.team_change_history(spark, root, width=width), root, statement("team_change_history"))


def test_only_changed_ranges_remain(spark):
    schema = "k long, a int, b int"
    before = {k: (k, None, k) for k in range(-20, 80)}
    # A value that moves to the next column, a lost key and a new one.
    after = {**before, 15: (15, 15, None), 90: (90, None, None)}
    del after[-3]
    stored, sent = merge.in_changed_ranges(*(spark.createDataFrame(list(rows.values()), schema) for rows in (before, after)), "k", 10)
    assert sorted(row["k"] for row in stored.collect()) == [*range(-10, 0), *range(10, 20)]
    assert sorted(row["k"] for row in sent.collect()) == [k for k in [*range(-10, 0), *range(10, 20), 90] if k != -3]
    nothing = spark.createDataFrame([], schema)
    assert [rows.count() for rows in merge.in_changed_ranges(nothing, nothing, "k")] == [0, 0]
