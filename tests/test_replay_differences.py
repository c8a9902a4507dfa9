"""Two publications are compared as bags, and only rows that may differ are moved."""

from collections import Counter

import pytest

from tarmac.plans.load import replay_differences

SCHEMA = "key string, left string, right string, clock int"
# made-up rows: copies, nulls on either side, and a clock that is not compared
SAME = [(f"k{i}", None, "x", i) for i in range(300)] + [("copy", "a", "b", 0)] * 3


def differences(spark, first, second):
    pair = tuple(spark.createDataFrame(rows, SCHEMA) for rows in (first, second))
    return replay_differences({"table": pair}, ignore=("clock",))


@pytest.mark.parametrize(
    "first, second",
    [
        ([("n", None, "v", 0)], [("n", "v", None, 0)]),
        ([("twice", "a", "b", 0)] * 2, [("other", "a", "b", 0)] * 2),
        ([("copy", "a", "b", 0)], []),
        ([], [(None, None, None, 0)]),
        ([("n", "v", "w", 1)], [("n", "v", "w", 2)]),
    ],
)
def test_every_difference_is_found_once_for_each_copy(spark, first, second):
    found = Counter((r.table_name, r.side) for r in differences(spark, SAME + first, second + SAME).collect())
    a, b = (Counter(row[:3] for row in rows) for rows in (first, second))
    expected = {("table", "first"): (a - b).total(), ("table", "second"): (b - a).total()}
    assert found == Counter({side: rows for side, rows in expected.items() if rows})


def test_equal_rows_are_not_moved(spark):
    compared = differences(spark, SAME, SAME[::-1])
    assert compared.count() == 0
    moved = compared._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in moved
