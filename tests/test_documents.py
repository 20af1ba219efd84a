import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from driftline.operators.document_repair import (
    backfill_features,
    drop_copies,
    merge_versions,
    migrate_fields,
)
from driftline.operators.documents import (
    explode_field_types,
    parse_documents,
    with_typed_fields,
)
from driftline.operators.features import DERIVED_TYPES
from driftline.sources.scratch import materialize
from driftline.sources.tables import read_table
from tests.awkward_tables import INVALID_DOCUMENTS, SCHEMAS
from tests.support import (
    create_json_bodies_df,
    frame,
    get_executed_plan,
    collect_sorted_rows,
)

TEXTS = st.text('a,:"\\{}[] é\n', max_size=4)
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=6,
)
NUMBERS = st.from_regex(
    r"-?(0|1[05]{0,2}|10{40})(\.[05]{1,2}|\.0{40}1?)?([eE][+-]?(0|1|2|40))?",
    fullmatch=True,
)
REPAIRS = [
    backfill_features,
    drop_copies,
    lambda df: migrate_fields(df, {"tip": "t", "a": "b"}, ["t", "b"]),
]


def collect_bodies(df):
    return [body for _, body in collect_sorted_rows(df["document_id", "body"])]


def get_duplicate_counts(spark, bodies):
    return dict(
        collect_sorted_rows(
            drop_copies(create_json_bodies_df(spark, bodies))["document_id", "n_copies"]
        )
    )


def test_parsing_accepts_only_single_json_objects(spark):
    assert collect_bodies(
        parse_documents(create_json_bodies_df(spark, [*INVALID_DOCUMENTS, " {} "]))
    ) == [" {} "]


def test_infers_numeric_type_from_literal_format(spark):
    cases = dict.fromkeys(["1", "-0", "9" * 50], "integer") | dict.fromkeys(
        ["1.0", "1e2", "9" * 30 + ".0"], "float"
    )
    field_types_df = explode_field_types(
        create_json_bodies_df(spark, (f'{{"{text}":{text}}}' for text in cases))
    )
    assert (
        dict(collect_sorted_rows(field_types_df["field_name", "value_type"])) == cases
    )


def test_large_ids_keep_full_precision(spark):
    bodies_df = create_json_bodies_df(
        spark, ['{"ID":9007199254740993.0}', '{"id":"9007199254740993"}']
    )
    assert (
        collect_sorted_rows(
            with_typed_fields(parse_documents(bodies_df), "id bigint").select("id")
        )
        == [(9007199254740993,)] * 2
    )


def test_parses_numbers_without_floating_point_rounding(spark):
    numbers = ["9007199254740993e0", "9007199254740992", f"2.{'0' * 40}1", "1e-400"]
    bodies_df = create_json_bodies_df(
        spark,
        (f'{{"a":[1,2],"trip_id": {number} ,"channel":1e5}}' for number in numbers),
    )
    typed_df = with_typed_fields(
        parse_documents(bodies_df), "trip_id bigint, channel string"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(typed_df["document_id", "trip_id", "channel"])
    ] == [
        (9007199254740993, None),
        (9007199254740992, None),
        (None, None),
        (None, None),
    ]
    assert collect_sorted_rows(merge_versions(bodies_df)["trip_id", "n_documents"]) == [
        (9007199254740992, 1),
        (9007199254740993, 1),
    ]


def test_detects_duplicates_by_content(spark):
    duplicates = [
        '{"a":1,"b":{"x":"é","y":[1.5]}}',
        ' { "b" : {"y":[15e-1],"x":"\\u00e9"}, "\\u0061" : 1.0 } ',
    ]
    distinct = [
        '{"a":"1"}',
        '{"a":1}',
        '{"A":1}',
        '{"a":1,"b":null}',
        '{"a":null}',
        '{"a":"null"}',
        '{"a":[1,2]}',
    ]
    distinct += ['{"a":[2,1]}', '{"a":"[1,2]"}', '{"a":"1e2"}', '{"a":"100"}']
    counts = get_duplicate_counts(spark, [*duplicates, *distinct, '{"a":01e0}'])
    assert counts == {0: 2} | dict.fromkeys(range(2, 2 + len(distinct)), 1) | {
        2 + len(distinct): None
    }


@given(numbers=st.lists(NUMBERS, min_size=80, max_size=80))
def test_deduplicates_numbers_by_exact_value(spark, numbers):
    values = [Decimal(text) for text in numbers]
    expected = {values.index(value): n for value, n in Counter(values).items()}
    assert (
        get_duplicate_counts(
            spark, (f'{{"a":{text},"b":[{text}]}}' for text in numbers)
        )
        == expected
    )


@given(
    documents=st.lists(
        st.dictionaries(TEXTS, VALUES, max_size=4), min_size=20, max_size=20
    ),
    indent=st.booleans(),
)
def test_backfill_preserves_values_and_types_of_other_fields(spark, documents, indent):
    bodies = (
        json.dumps({"Year": [1, 2], **document}, indent=indent or None)
        for document in documents
    )
    repaired = map(
        json.loads,
        collect_bodies(backfill_features(create_json_bodies_df(spark, bodies))),
    )
    assert [*map(repr, repaired)] == [
        repr(document | dict.fromkeys(DERIVED_TYPES)) for document in documents
    ]


def test_migration_does_not_overwrite_existing_fields(spark):
    bodies = [
        '{"tariff":"2.0","fare":1.50}',
        '{"tariff":1,"CODE":2.7}',
        '{"tariff":1.0,"rate":2}',
        "[1]",
    ]
    migrated_df = migrate_fields(
        create_json_bodies_df(spark, bodies),
        {"tariff": "code", "rate": "Code"},
        ["code"],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            migrated_df["document_id", "body", "n_renamed", "n_conflicts"]
        )
    ] == [
        ('{"code":2,"fare":1.50}', 1, 0),
        ('{"tariff":1,"CODE":null}', 0, 1),
        ('{"tariff":1.0,"rate":2}', 0, 2),
        ("[1]", None, None),
    ]


def test_merge_overwrites_only_fields_present_in_newer_version(spark):
    versions = [
        '{"trip_id":1,"a":1.0,"b":[1,2],"c":3}',
        '{"TRIP_ID":"1","C":null}',
        '{"a":9}',
    ]
    (merged_row,) = merge_versions(create_json_bodies_df(spark, versions)).collect()
    assert tuple(merged_row) == (1, 2, 1, '{"C":null,"TRIP_ID":"1","a":1.0,"b":[1,2]}')


def test_merge_handles_duplicate_ids_nulls_and_empty_input(spark):
    timestamp = datetime(2024, 1, 1)
    tied_rows = [
        (1, "load", timestamp, '{"trip_id":1,"a":1,"b":2}'),
        *[(1, "load", timestamp, '{"trip_id":1,"a":2,"b":1}')] * 2,
    ]
    rows_with_nulls = [
        (9, None, None, '{"trip_id":1,"a":9,"c":9}'),
        (None, None, None, '{"trip_id":2}'),
    ]
    rows_without_key = [
        (3, "load", timestamp, body)
        for body in (None, "", "{}", '{"trip_id":null}', *INVALID_DOCUMENTS)
    ]
    merged_df = merge_versions(
        frame(
            spark,
            SCHEMAS["trip_documents"],
            tied_rows + rows_with_nulls + rows_without_key,
        )
    )
    assert collect_sorted_rows(merged_df) == [
        (1, 4, 1, '{"a":2,"b":2,"c":9,"trip_id":1}'),
        (2, 1, None, '{"trip_id":2}'),
    ]
    assert collect_sorted_rows(merge_versions(create_json_bodies_df(spark, []))) == []


def test_skewed_key_is_merged_separately_without_losing_fields(spark):
    versions = [f'{{"trip_id":0,"f{i % 2}":{i}}}' for i in range(60_000)]
    merged_df = merge_versions(
        create_json_bodies_df(
            spark, ['{"trip_id":0,"old":1}', *versions, '{"trip_id":1}']
        )
    )
    assert "LeftAnti" in get_executed_plan(merged_df)
    assert collect_sorted_rows(merged_df) == [
        (0, 60_001, 60_000, '{"f0":59998,"f1":59999,"old":1,"trip_id":0}'),
        (1, 1, 60_001, '{"trip_id":1}'),
    ]


@pytest.mark.parametrize("repair", REPAIRS)
def test_repair_passes_through_invalid_documents(spark, repair):
    assert (
        collect_bodies(repair(create_json_bodies_df(spark, INVALID_DOCUMENTS)))
        == INVALID_DOCUMENTS
    )


@pytest.mark.parametrize("repair", REPAIRS)
def test_repair_is_idempotent(spark, awkward_dir, repair):
    repaired_df = materialize(repair(read_table(spark, awkward_dir, "trip_documents")))
    assert collect_bodies(materialize(repair(repaired_df))) == collect_bodies(
        repaired_df
    )
