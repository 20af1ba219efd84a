import csv
import io

from hypothesis import given
from hypothesis import strategies as st

from driftline.functions.cells import split_cells
from tests.support import create_batches, evaluate, collect_sorted_rows

RECORDS = st.lists(
    st.text('a ,"\\\té🚕\N{LINE SEPARATOR}', max_size=6), min_size=1, max_size=6
)


def written(cells, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


@given(
    records=st.lists(RECORDS, min_size=40, max_size=40),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_cells_round_trips_csv_writer_output(spark, records, quoting):
    assert (
        evaluate(spark, split_cells, [written(cells, quoting) for cells in records])
        == records
    )


def test_long_quoted_cell_is_not_split(spark):
    cells = ["1", 'say "hi", ' * 50_000, ""]
    assert evaluate(spark, split_cells, [written(cells)]) == [cells]


def test_malformed_quotes_are_preserved(spark):
    assert evaluate(spark, split_cells, ['"open,b', '9" nail,"a"b']) == [
        ['"open', "b"],
        ['9" nail', '"a"b'],
    ]


def test_ignores_empty_and_duplicate_column_names(spark):
    batches = create_batches(
        spark, {1: ("f", "A,,a,b.c", "1,2,3,4,5", "  ", "6"), 2: ("g", None, "7")}
    )
    assert collect_sorted_rows(
        batches.columns()["batch_id", "column_no", "column_name"]
    ) == [(1, 1, "A"), (1, 4, "b.c")]
    values_df = batches.with_columns(["a", "B.C", "absent"]).select(
        "batch_id", "a", "`B.C`", "absent"
    )
    assert collect_sorted_rows(values_df) == [
        (1, "1", "4", None),
        (1, "6", None, None),
        (2, None, None, None),
    ]


def test_leftmost_column_takes_precedence_after_rename(spark):
    batches = create_batches(spark, {1: ("f", "tip,TIP,tip_amount", "1,2,3")}).renamed(
        {"tip": "tip_amount"}
    )
    assert collect_sorted_rows(
        batches.with_columns(["tip_amount", "tip"])["n_renamed", "tip_amount", "tip"]
    ) == [(1, "1", "2")]
