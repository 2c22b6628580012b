from pyspark.sql.functions import col

from modelmill.operators.subwords import (
    SubwordVocabulary,
    learn_vocabulary,
    count_pieces,
)
from tests.support import table, collect_tuples, values


def _words(spark, words):
    return table(spark, "word string", [(word,) for word in words])


def test_counts_overlapping_code_point_ngrams(spark):
    counts = count_pieces(_words(spark, ["aaa", "aaa", "😀a"]), max_length=2)
    assert dict(collect_tuples(counts)) == {"a": 7, "aa": 4, "😀": 1, "😀a": 1}


def test_long_word_is_counted_without_truncation(spark):
    assert (
        dict(collect_tuples(count_pieces(_words(spark, ["é" * 200_000]))))["éééé"]
        == 199_997
    )


def test_vocabulary_keeps_single_code_points_beyond_size_limit(spark):
    words = _words(spark, ["ab", "ab", "c"])
    assert collect_tuples(learn_vocabulary(words, size=1)) == [
        ("a", 0, 2),
        ("b", 1, 2),
        ("c", 2, 1),
    ]
    assert values(learn_vocabulary(words, size=4), "piece") == ["a", "ab", "b", "c"]


def test_encoding_uses_longest_match_and_marks_oov_code_points(spark, folder):
    SubwordVocabulary(["a", "b", "ab", "abab", "ba"]).save(spark, folder)
    vocabulary = SubwordVocabulary.load(spark, folder)
    texts = table(spark, "words array<string>", [(["ababa", "aba"],), ([],), (["b?"],)])
    encoded = texts.select(vocabulary.encode(col("words")).alias("ids"))
    assert values(encoded, "ids") == [[3, 0, 2, 0], [], [1, 5]]
    assert values(encoded, vocabulary.decode("ids")) == [
        ["abab", "a", "ab", "a"],
        [],
        ["b", None],
    ]
