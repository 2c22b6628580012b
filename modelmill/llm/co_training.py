"""A quality classifier co-trained on two views of a document (Blum and Mitchell, 1998).

One classifier uses the text. The other uses only metadata: source, language, layout, and the
URL, title style and markup of the source page.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    exp,
    explode,
    floor,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
    try_parse_url,
)

from modelmill.functions.columns import column
from modelmill.llm.classifiers import (
    Classifier,
    SampleLimits,
    fit_classifiers,
    sample_labelled_documents,
    labels_by_key,
)
from modelmill.llm.corpus import (
    Corpus,
    Results,
    annotate,
    save_step,
    text_or_empty,
    words,
)
from modelmill.llm.ngram_features import HashedNgrams
from modelmill.operators.ordering import first_rows

VIEWS = {
    "content": HashedNgrams(),
    "metadata": HashedNgrams(word_sizes=[1], character_sizes=[]),
}

_TITLE_PATTERN = r"(?i)<title[^<>]*>([^<]*)"
_COUNTED_TAGS = ("a", "p", "br", "li", "div", "script")


def co_train_quality(
    docs: DataFrame,
    labels: DataFrame,
    pages: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang"),
    exchanges: int = 2,
    pseudo_labels_per_class: int = 150,
    confidence: float = 0.95,
    limits: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Score all documents with two co-trained classifiers.

    Both start from a sample, within `limits`, of the documents with a 0/1 `quality` in `labels`.
    In each of `exchanges` rounds, both score every unlabelled document, and each passes the other its
    most confident new pseudo-labels: up to `pseudo_labels_per_class` that meet the `confidence` threshold.
    Calibration uses true labels only. The views are assumed independent given the label, so their
    calibrated log-likelihood ratios are summed. `pages` has `doc_id`, `url` and `html`.

    Adds `content_probability`, `metadata_probability`, the combined `quality_probability`,
    `kept` (combined probability of at least 0.5) and `pseudo_labelled`.

    Null text is treated as empty and null metadata as a separate category. Pages are optional; if a
    document has several, the smallest URL is used. Null and conflicting labels are ignored, and with
    no valid labels all probabilities are 0.5. Ties go to the smaller id, duplicate rows get the same
    scores, and existing output columns are overwritten.
    """
    corpus = Corpus.of(docs)
    metadata = save_step(
        _build_metadata_view(corpus, pages, metadata_columns), "metadata"
    )
    views = {"content": corpus.texts(), "metadata": metadata.select("key", "text")}
    labelled = save_step(labels_by_key(corpus, labels, ["quality"]), "labelled")
    sample = sample_labelled_documents(labelled, limits).withColumnRenamed(
        "quality", "label"
    )
    examples = sample.withColumn("model", explode(lit(list(VIEWS))))

    # Cap the size of each pseudo-labelled text so that their total also stays within the byte limit.
    max_text_bytes = limits.text_bytes // max(
        1, 2 * exchanges * pseudo_labels_per_class
    )
    unlabelled = (
        metadata.filter(col("text_bytes") <= max_text_bytes)
        .select("key")
        .join(labelled, "key", "anti")
    )
    models, log_odds = _fit_and_score(views, examples)
    for _ in range(exchanges):
        new_labels = _select_pseudo_labels(
            log_odds.join(unlabelled, "key"),
            examples,
            pseudo_labels_per_class,
            confidence,
        ).toArrow()
        if not len(new_labels):
            break
        examples = examples.unionByName(
            docs.sparkSession.createDataFrame(new_labels), allowMissingColumns=True
        )
        models, log_odds = _fit_and_score(views, examples)

    pseudo_labelled = (
        examples.filter(col("fold").isNull())
        .select("key", lit(True).alias("taught"))
        .distinct()
    )
    combined = col("content") + col("metadata") - models["metadata"].prior
    return corpus.attach(
        log_odds.join(broadcast(pseudo_labelled), "key", "left").select(
            "key",
            _sigmoid(col("content")).alias("content_probability"),
            _sigmoid(col("metadata")).alias("metadata_probability"),
            _sigmoid(combined).alias("quality_probability"),
            (combined >= 0).alias("kept"),
            col("taught").isNotNull().alias("pseudo_labelled"),
        )
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_and_score(
    views: Mapping[str, DataFrame], examples: DataFrame
) -> tuple[dict[str, Classifier], DataFrame]:
    """Fit one classifier per view and return the models with a DataFrame of per-view log odds by `key`."""
    content, metadata = (
        df.join(broadcast(examples.filter(col("model") == name)), "key")
        for name, df in views.items()
    )
    models = fit_classifiers(content.unionByName(metadata), VIEWS)
    content, metadata = (
        annotate(
            df, partial(_score_view, name, models[name]), f"{name} double", "text"
        ).drop("text")
        for name, df in views.items()
    )
    return models, save_step(content.join(metadata, "key"), "view-scores")


def _score_view(name: str, model: Classifier, texts: pa.Array) -> Results:
    return {name: model.log_odds(model.features(texts))}


def _select_pseudo_labels(
    log_odds: DataFrame, examples: DataFrame, limit: int, confidence: float
) -> DataFrame:
    """Select the other view's most confident predictions per `model` and `label`, excluding existing examples."""
    swapped = log_odds.select(
        "key", col("metadata").alias("content"), col("content").alias("metadata")
    )
    scores = swapped.unpivot("key", list(VIEWS), "model", "log_odds").withColumns(
        {"label": col("log_odds") > 0, "sureness": _sigmoid(F.abs("log_odds"))}
    )
    candidates = scores.filter(col("sureness") >= confidence).join(
        broadcast(examples), ["key", "model"], "anti"
    )
    candidates, order = save_step(candidates, "offers"), [desc("sureness"), "key"]
    conditions = [
        (col("model") == model) & (col("label") == label)
        for model in VIEWS
        for label in (False, True)
    ]
    selected = [
        first_rows(candidates.filter(condition), order, limit)
        for condition in conditions
    ]
    return reduce(DataFrame.union, selected).select("key", "label", "model")


def _metadata_token(name: str, value: Column) -> Column:
    return concat_ws("=", lit(name), regexp_replace(value.cast("string"), r"\s", "_"))


def _log_bucket(count: Column) -> Column:
    return floor(2 * log2(count + 1))


def _count_occurrences(text: Column, substring: str) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit(substring)))) / len(
        substring
    )


def _build_metadata_view(
    corpus: Corpus, pages: DataFrame, metadata_columns: Sequence[str]
) -> DataFrame:
    """Return `key`, `text_bytes` and a `text` of metadata tokens such as `source=news` for each document."""
    size = octet_length(text_or_empty())
    line_count = _count_occurrences(text_or_empty(), "\n") + 1
    tokens = [
        _metadata_token(name, column(name))
        for name in metadata_columns
        if name in corpus.rows.columns
    ]
    tokens += [
        _metadata_token("size", _log_bucket(size)),
        _metadata_token("line_length", _log_bucket(size / line_count)),
    ]
    doc_metadata = corpus.select(
        "doc_id", size.alias("text_bytes"), concat_ws(" ", *tokens).alias("own")
    )

    page_metadata = pages.select(
        "doc_id", struct("url", _page_metadata_tokens().alias("tokens")).alias("page")
    )
    first_pages = page_metadata.groupBy("doc_id").agg(
        F.min("page")["tokens"].alias("page")
    )
    joined = doc_metadata.join(first_pages, "doc_id", "left")
    return joined.select(
        "key", "text_bytes", concat_ws(" ", "own", "page").alias("text")
    )


def _page_metadata_tokens() -> Column:
    url, html = col("url"), text_or_empty("html")
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    title = regexp_extract(html, _TITLE_PATTERN, 1)
    # Keep only the title's case pattern and punctuation so that words do not leak between views.
    title_style = regexp_replace(
        regexp_replace(title, r"[\p{L}&&\P{Lu}]+", "a"), r"\p{Lu}+", "A"
    )
    return concat_ws(
        " ",
        _metadata_token("scheme", try_parse_url(url, lit("PROTOCOL"))),
        _metadata_token("host", lower(host)),
        _metadata_token("suffix", lower(substring_index(host, ".", -1))),
        _metadata_token("depth", _count_occurrences(path, "/")),
        _metadata_token("has_query", url.contains("?")),
        _metadata_token("page_size", _log_bucket(octet_length(html))),
        *[
            _metadata_token(tag, _log_bucket(_count_occurrences(html, f"<{tag}")))
            for tag in _COUNTED_TAGS
        ],
        transform(words(title_style), lambda style: _metadata_token("title", style)),
    )
