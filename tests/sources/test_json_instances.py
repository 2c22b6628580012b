"""Tests for decoding scoring requests. The malformed requests are synthetic."""

from modelmill.sources.json_instances import decode_instances
from tests.support import make_lines_df, collect_tuples


def _decode(spark, raw_lines):
    decoded = decode_instances(
        make_lines_df(spark, list(raw_lines)), {"x": "double", "name": "string"}
    )
    return collect_tuples(
        decoded.select("line_id", "instance_no", "x", "name", "reject_reason")
    )


def test_fields_are_cast_independently(spark):
    cases = {
        '{"x": 1, "name": 7}': (1.0, "7"),
        '{"x": " 1e2 ", "name": " a\\nb "}': (100.0, " a\nb "),
        '{"x": "far", "name": 1.0}': (None, None),
        '{"x": true, "name": true}': (None, None),
        '{"x": 1e999, "name": 123456789012345678901234}': (
            None,
            "123456789012345678901234",
        ),
        '{"x": [1], "name": {"instances": []}}': (None, None),
        '{"X": 1, "name": null, "other": 2}': (None, None),
        '{"x": "NaN", "name": ""}': (None, ""),
        " {} ": (None, None),
    }
    assert [row[2:4] for row in _decode(spark, cases)] == list(cases.values())


def test_envelopes_explode_to_one_row_per_instance(spark):
    decoded = _decode(
        spark, ['{"instances": []}', '{"instances": [{"x": 1}, {}], "x": 5}']
    )
    assert decoded == [(1, 0, 1.0, None, None), (1, 1, None, None, None)]


def test_malformed_requests_are_rejected_entirely(spark):
    raw_lines = [
        *["", "null", "5", '[{"x": 1}]', "{'x': 1}", '{"x": 1', '{"x": 1,}'],
        *['{"x": 1} more', '{"x": 1}]', '{"x": 1}, {"x": 2}'],
        *[
            '{"instances": null}',
            '{"instances": {"x": 1}}',
            '{"instances": [{"x": 1}, 2]}',
        ],
        *[
            '{"instances": [{"x": 1}, null]}',
            '{"instances": [{"x": 1}, {"x":',
            '{"\\u0069nstances": 1}',
        ],
    ]
    expected = [
        (line_id, None, None, None, "not_a_request")
        for line_id in range(len(raw_lines))
    ]
    assert _decode(spark, raw_lines) == expected
