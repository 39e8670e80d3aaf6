"""Tests for deriving a change feed by diffing two snapshots of a table."""

from stepwell import changes_between
from tests.support import to_multiset, make_df


def test_matches_rows_by_key_with_null_safe_equality(spark):
    schema = "k INT, `part.no` INT, v STRING"
    old_rows = [
        (1, 1, "same"),
        (1, 2, None),
        (None, 1, "a"),
        (2, 1, "gone"),
        (4, None, None),
    ]
    new_rows = [
        (1, 1, "same"),
        (1, 2, ""),
        (None, 1, "A"),
        (None, None, None),
        (4, None, None),
    ]
    snapshots = [make_df(spark, schema, rows) for rows in (old_rows, new_rows)]
    changes_df = changes_between(*snapshots, key=["k", "part.no"])

    assert changes_df.columns == ["k", "part.no", "op", "old_row", "new_row"]
    assert set(to_multiset(changes_df.select("op", "old_row", "new_row"))) == {
        ("UPDATE", (1, 2, None), (1, 2, "")),
        ("UPDATE", (None, 1, "a"), (None, 1, "A")),
        ("DELETE", (2, 1, "gone"), None),
        ("INSERT", None, (None, None, None)),
    }
