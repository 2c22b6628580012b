"""Detect licences by the Dice coefficient of word bigrams, using only built-in Spark functions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    floor,
    from_json,
    get,
    inline,
    length,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
)

from modelmill.functions.columns import bind, evaluate_once
from modelmill.llm.corpus import Corpus
from modelmill.llm.license_templates import Template, standard_templates

MAX_TEMPLATE_BYTES = 16 << 20

_TEMPLATES_SCHEMA = "array<struct<license: string, category: string, text: string>>"
# Strip the copyright holder and year, which vary between copies of a licence; keep the rest of the line.
_COPYRIGHT_PATTERN = r"(?im)^[^\p{L}\n©]{0,8}(?:copyright|©)[ ©(c)]*\d{4}[^\n.]*"
_ROUNDING_TOLERANCE = 1e-9


def word_bigrams(text: Column) -> Column:
    """Extract lowercase word bigrams, ignoring punctuation and normalising 'licence' to 'license'."""
    normalized = replace(lower(text), lit("licence"), lit("license"))

    def build_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return transform(next_words, lambda word, i: concat(words[i], lit(" "), word))

    return bind(regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0), build_bigrams)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.75,
) -> DataFrame:
    """Find the licences whose templates match a line, a paragraph or the full text of each document.

    With copyright notices removed, a passage matches if the Dice coefficient `2|P ∩ T| / (|P| + |T|)` of
    the passage and template bigram sets is at least `threshold`. Only its best match is kept.
    With `r = threshold / (2 - threshold)`, a match requires `r|T| <= |P| <= |T| / r`, so other pairs
    are skipped (length filter). It also requires at least one of any `|T| - r|T| + 1` template
    bigrams, so texts with none of them are skipped before splitting (prefix filter). Neither filter
    causes false negatives. Templates are broadcast and limited to 16 MB.

    Adds `licenses`, an array of (`license`, `category`, `dice`) sorted by descending score and then by
    name, and the top match's fields as `license`, `license_category` and `license_dice`.

    Unmatched, null and empty texts get an empty array and nulls. Rows with duplicate or null ids are
    scanned normally, and existing output columns are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    corpus = Corpus.of(docs)
    ratio = threshold / (2 - threshold) - _ROUNDING_TOLERANCE
    templates_df = _prepare_templates(
        docs.sparkSession,
        standard_templates() if templates is None else templates,
        ratio,
    )
    prefix_bigrams = sorted(
        {
            bigram
            for (prefix,) in templates_df.select("cues").collect()
            for bigram in prefix
        }
    )
    candidates = corpus.texts().filter(
        exists(word_bigrams(col("text")), lambda bigram: bigram.isin(prefix_bigrams))
    )

    text = regexp_replace("text", _COPYRIGHT_PATTERN, "")
    passages = array_distinct(
        concat(split(text, r"\n"), split(text, r"\n[^\p{L}\p{N}\n]*\n"), array(text))
    )
    passages_df = candidates.select(
        "key", posexplode(passages).alias("passage", "text")
    )
    passage_bigrams = evaluate_once(
        passages_df, {"found": array_distinct(word_bigrams(col("text")))}
    )

    passage_size = F.size("found")
    template_size = F.size("wanted")
    size_buckets = sequence(
        _size_bucket(template_size * ratio), _size_bucket(template_size / ratio)
    )
    templates_by_size = templates_df.select(
        "license", "category", "wanted", explode(size_buckets).alias("size_class")
    )
    pairs = passage_bigrams.join(
        broadcast(templates_by_size), _size_bucket(passage_size) == col("size_class")
    )
    dice = (
        2 * F.size(array_intersect("found", "wanted")) / (passage_size + template_size)
    )
    scored = evaluate_once(
        pairs.filter(
            passage_size.between(template_size * ratio, template_size / ratio)
        ),
        {"dice": dice},
    )

    ranked = struct((-col("dice")).alias("rank"), "license", "category", "dice")
    best_per_passage = (
        scored.filter(col("dice") >= threshold)
        .groupBy("key", "passage")
        .agg(F.min(ranked).alias("best"))
    )
    license_matches = best_per_passage.filter(col("best.license").isNotNull())
    best_per_license = license_matches.groupBy("key", "best.license").agg(
        F.min("best").alias("best")
    )
    sorted_matches = transform(
        sort_array(collect_list("best")), lambda best: best.dropFields("rank")
    )
    annotated = corpus.attach(
        best_per_license.groupBy("key").agg(sorted_matches.alias("licenses"))
    )
    top_match = get("licenses", 0)
    return annotated.withColumns(
        {
            "licenses": coalesce("licenses", array()),
            "license": top_match["license"],
            "license_category": top_match["category"],
            "license_dice": top_match["dice"],
        }
    )


def _size_bucket(size: Column) -> Column:
    """Bucket sizes by powers of sqrt(2), turning the size range condition into an equi-join."""
    return floor(2 * log2(size))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[Template], ratio: float
) -> DataFrame:
    """Return templates with their bigrams as `wanted` and the longest ones, which tend to be rare, as `cues`."""
    templates_json = json.dumps([template._asdict() for template in templates])
    if len(templates_json) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates take {len(templates_json)} bytes; at most {MAX_TEMPLATE_BYTES} are broadcast"
        )
    df = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(templates_json), _TEMPLATES_SCHEMA))
    )
    df = evaluate_once(
        df, {"wanted": array_distinct(word_bigrams(col("text")))}
    ).filter(F.size("wanted") > 0)
    with_lengths = transform(
        "wanted", lambda bigram: struct(length(bigram), bigram.alias("bigram"))
    )
    prefix_size = F.size("wanted") - ceil(F.size("wanted") * ratio) + 1
    return df.withColumn(
        "cues",
        F.slice(
            sort_array(with_lengths, asc=False)["bigram"], 1, prefix_size.cast("int")
        ),
    )
