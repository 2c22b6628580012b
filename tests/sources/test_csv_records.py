"""Tests for decoding CSV lines. The malformed lines are synthetic."""

import pytest
from pyspark.errors import PySparkException

from modelmill.sources import quarantine
from modelmill.sources.csv_records import (
    CsvSchema,
    Scalar,
    SparsePair,
    ValueList,
    decode_lines,
    decode_valid_records,
)
from modelmill.sources.tables import materialize
from tests.support import make_lines_df, get_physical_plan, collect_tuples

SCALAR_SCHEMA = CsvSchema(
    [
        Scalar("no", "long", required=True),
        Scalar("active", "boolean", required=True),
        Scalar("weight", "double", default=1.0),
        Scalar("note"),
    ]
)


def _decode(spark, schema, raw_lines):
    lines = make_lines_df(spark, list(raw_lines))
    return collect_tuples(decode_lines(lines, schema).drop(*lines.columns))


def test_reject_reason_reports_leftmost_error(spark):
    reasons = {
        "": "field_count",
        "1,True,2": "field_count",
        "1,True,2,a,b": "field_count",
        '1,True,2,"open': "field_count",
        '1,True,2,"a"b': "field_count",
        ",maybe,x,": "missing_value",
        "4.5,,x,": "bad_number",
        "1,true,x,": "bad_boolean",
        "1,True, ,": "bad_number",
    }
    expected = [(None, None, None, None, reason) for reason in reasons.values()]
    assert _decode(spark, SCALAR_SCHEMA, reasons) == expected


def test_valid_lines_are_cast_and_defaults_applied(spark):
    decoded = _decode(
        spark,
        SCALAR_SCHEMA,
        [' 7 ,"False","", a "b" ', '1,True,2.5,"x,""y"""', "1,True,0,"],
    )
    assert decoded == [
        (7, False, 1.0, ' a "b" ', None),
        (1, True, 2.5, 'x,"y"', None),
        (1, True, 0.0, None, None),
    ]


def test_supports_custom_delimiter_and_header(spark):
    schema = CsvSchema([Scalar("a"), Scalar("b", "long")], header=True, delimiter=";")
    assert _decode(spark, schema, ["a;b", "x,y;2"]) == [("x,y", 2, None)]


def test_blank_line_is_empty_field_in_single_column_schema(spark):
    assert _decode(spark, CsvSchema([Scalar("a", "long", default=3)]), [""]) == [
        (3, None)
    ]


def test_list_fields_are_parsed_and_reshaped(spark):
    schema = CsvSchema([ValueList("grid", "long", shape=(2, 1, 2)), ValueList("tags")])
    cases = {
        '1|2|3|4,"a||""b|c"""': ([[[1, 2]], [[3, 4]]], ["a", "", "b|c"], None),
        "1|2|3|4,": ([[[1, 2]], [[3, 4]]], [], None),
        'x,"""open"': (None, None, "bad_list"),
        "1||3,": (None, None, "bad_number"),
        ",": (None, None, "wrong_length"),
    }
    assert _decode(spark, schema, cases) == list(cases.values())


def test_sparse_pairs_are_validated(spark):
    schema = CsvSchema([SparsePair("s", "i", "v", size=10)], fields=["i", "v"])
    cases = {
        ",": ([], [], None),
        "9|0|9,0|1.5|2": ([9, 0, 9], [0, 1.5, 2], None),
        "10,x": (None, None, "bad_number"),
        "10|1,1": (None, None, "index_range"),
        "99999999999,1": (None, None, "index_range"),
        "1,": (None, None, "length_mismatch"),
    }
    assert _decode(spark, schema, cases) == list(cases.values())


def test_strict_mode_raises_on_rejected_line(spark):
    assert (
        len(
            collect_tuples(
                decode_lines(
                    make_lines_df(spark, ["1,True,,"]),
                    SCALAR_SCHEMA,
                    fail_on_reject=True,
                )
            )
        )
        == 1
    )
    with pytest.raises(PySparkException, match="bad_boolean"):
        decode_lines(
            make_lines_df(spark, ["1,yes,,"]), SCALAR_SCHEMA, fail_on_reject=True
        ).collect()


def test_filtering_does_not_reparse_lines(spark):
    records = decode_valid_records(
        materialize(make_lines_df(spark, ["1,True,,"]), "lines"), SCALAR_SCHEMA
    )
    assert get_physical_plan(records).count("regexp_extract_all") == 1


def test_output_is_partitioned_by_outcome_and_overwritten_on_rerun(spark, tmp_path):
    path = str(tmp_path / "out")
    written = quarantine.write_outcomes(
        decode_lines(make_lines_df(spark, ["1,True,,", "?"]), SCALAR_SCHEMA), path
    )
    assert collect_tuples(quarantine.accepted(written).select("no")) == [(1,)]
    assert collect_tuples(quarantine.quarantined(written)) == [
        (1, "feed/train-0.csv", "?", "field_count")
    ]
    assert (tmp_path / "out" / "outcome=quarantined").is_dir()

    rewritten = quarantine.write_outcomes(
        decode_lines(make_lines_df(spark, ["2,True,,"]), SCALAR_SCHEMA), path
    )
    assert collect_tuples(quarantine.accepted(rewritten).select("no")) == [(2,)]
    assert quarantine.quarantined(rewritten).count() == 0
