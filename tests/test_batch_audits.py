from driftline.operators.batch_audits import find_dropped_values
from driftline.operators.conform import expected_columns
from tests.awkward_tables import SCHEMAS
from tests.support import create_batches, frame, collect_sorted_rows


def test_reports_every_dropped_value_with_reason(spark):
    expected = expected_columns(
        frame(spark, SCHEMAS["expected_columns"], [("fare", 1, "double", False)])
    )
    batches = create_batches(
        spark,
        {
            1: ("a", "Fare,,FARE,note", "$9,x,7.5,hi,more", "9.5,,,"),
            2: ("b", None, "1"),
        },
    )
    assert collect_sorted_rows(find_dropped_values(batches, expected)) == [
        (100, 1, 1, "Fare", "bad_value", "$9"),
        (100, 2, 1, None, "ignored_column", "x"),
        (100, 3, 1, "FARE", "ignored_column", "7.5"),
        (100, 4, 1, "note", "unexpected_column", "hi"),
        (100, 5, 1, None, "surplus_cell", "more"),
        (200, 1, 2, None, "surplus_cell", "1"),
    ]
