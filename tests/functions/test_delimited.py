import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from modelmill.functions.delimited import join_quoted, split_quoted
from tests.support import table, values


def _reference_split(text, delimiter):
    fields, start = [], 0
    while True:
        if text.startswith('"', start):
            end = start + 1
            while end < len(text) and (text[end] != '"' or text.startswith('""', end)):
                end += 2 if text[end] == '"' else 1
            if end >= len(text) or text[end + 1 : end + 2] not in ("", delimiter):
                return None
            fields.append(text[start + 1 : end].replace('""', '"'))
            end += 1
        else:
            end = (text + delimiter).index(delimiter, start)
            fields.append(text[start:end])
        if end == len(text):
            return fields
        start = end + 1


@pytest.mark.parametrize("delimiter", [",", "|", "\t", "^"])
def test_split_quoted_matches_reference_for_all_short_strings(spark, delimiter):
    alphabet = ["a", "😀", '"', delimiter]
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    df = table(spark, "text string", [(text,) for text in texts])
    expected = [_reference_split(text, delimiter) for text in texts]
    assert values(df, split_quoted(col("text"), delimiter)) == expected


def test_very_long_lines_do_not_overflow_the_stack(spark):
    text = '"' + 'a""' * 50_000 + '"' + ',"x"' * 50_000
    (fields,) = values(
        table(spark, "text string", [(text,)]), split_quoted(col("text"))
    )
    assert fields == ['a"' * 50_000] + ["x"] * 50_000


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(' a,|"\\\r\n', max_size=6), min_size=1),
        min_size=10,
        max_size=50,
    )
)
def test_join_and_split_round_trip(spark, lists):
    df = table(spark, "items array<string>", [(items,) for items in lists])
    assert values(df, split_quoted(join_quoted(col("items"), "|"), "|")) == lists


def test_split_quoted_rejects_quote_as_delimiter(spark):
    with pytest.raises(ValueError, match="delimiter"):
        split_quoted(col("text"), '"')
