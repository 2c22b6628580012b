"""Compare every SQL-expressible query against its DuckDB reference on tables with dirty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from modelmill.plans import duckdb_sql as plans_sql
from modelmill.plans import feature_files
from modelmill.plans import messages
from modelmill.plans import runs
from modelmill.plans.bikes import datasets as bike_datasets
from modelmill.plans.bikes import duckdb_sql as bike_sql
from modelmill.plans.bikes import rentals as bike_rentals
from modelmill.plans.bikes import reports as bike_reports
from modelmill.plans.bikes import statistics as bike_statistics
from modelmill.plans.census import duckdb_sql as census_sql
from modelmill.plans.census import features as census_features
from modelmill.plans.census import ingest as census_ingest
from modelmill.plans.images import duckdb_sql as image_sql
from modelmill.plans.images import evaluation as image_evaluation
from modelmill.plans.images import manifests as image_manifests
from modelmill.plans.images import pixels as image_pixels
from modelmill.plans.images import shards as image_shards
from modelmill.plans.issues import corpus as issue_corpus
from modelmill.plans.issues import duckdb_sql as issue_sql
from modelmill.plans.issues import requests as issue_requests
from modelmill.plans.taxi import duckdb_sql as taxi_sql
from modelmill.plans.taxi import evaluation as taxi_evaluation
from modelmill.plans.taxi import extract as taxi_extract
from modelmill.plans.taxi import features as taxi_features
from modelmill.plans.taxi import ingest as taxi_ingest
from modelmill.plans.taxi import preprocess as taxi_preprocess
from modelmill.plans.taxi import quality as taxi_quality
from modelmill.streaming import drift_monitor as stream_drift_monitor
from modelmill.streaming import duckdb_sql as stream_sql
from modelmill.streaming import file_events as stream_file_events
from modelmill.streaming import metrics as stream_metrics
from modelmill.streaming import replies as stream_replies
from tests.support import assert_matches_sql, get_physical_plan

REFERENCE_QUERIES = {
    bike_datasets.bike_csv_ingest: bike_sql.TYPED_RIDES,
    bike_datasets.bike_dataset_import: bike_sql.COLUMN_SPECS,
    bike_datasets.chronological_split: bike_sql.HALVES_BY_TIME,
    bike_rentals.daily_enrichment_join: bike_sql.RENTAL_WEATHER,
    bike_rentals.great_circle_distance: bike_sql.RENTAL_DISTANCES,
    bike_rentals.location_cross: bike_sql.RENTAL_ROUTES,
    bike_rentals.trailing_window_refresh: bike_sql.TRAILING_WINDOWS,
    bike_reports.nested_prediction: bike_sql.RESIDUALS,
    bike_reports.predicted_vs_actual: bike_sql.MEANS_BY_WEEKDAY,
    bike_reports.predicted_vs_actual_extremes: bike_sql.MEANS_BY_EXTREME_TEMPERATURE,
    bike_reports.residual_spread: bike_sql.RESIDUALS_BY_STATION,
    bike_reports.regression_metric_gate: bike_sql.REGRESSOR_DECISIONS,
    bike_statistics.bike_stats_snapshot: bike_sql.NUMERIC_STATISTICS,
    bike_statistics.feature_histograms: bike_sql.HISTOGRAMS,
    bike_statistics.facet_counts: bike_sql.DISTANCE_BY_TEMPERATURE,
    bike_statistics.infer_schema: bike_sql.INFERRED_SCHEMAS,
    bike_statistics.js_drift: bike_sql.DRIFT_BETWEEN_VERSIONS,
    bike_statistics.drift_gate: bike_sql.RETRAINING_DECISIONS,
    bike_statistics.validate_versions: bike_sql.VERSION_ANOMALIES,
    census_features.census_category_indexes: census_sql.CATEGORY_INDEXES,
    census_ingest.census_csv_ingest: census_sql.TYPED_RECORDS,
    feature_files.csv_decode_strict: plans_sql.DECODED_SCALARS,
    feature_files.csv_decode_multivalent: plans_sql.DECODED_LISTS,
    feature_files.csv_decode_sparse: plans_sql.DECODED_SPARSE_PAIRS,
    feature_files.json_instances_scan: plans_sql.REQUEST_INSTANCES,
    feature_files.embedding_lookup: plans_sql.USER_VECTORS,
    image_evaluation.multiclass_metrics: image_sql.ACCURACY_AND_CROSS_ENTROPY,
    image_evaluation.confusion_matrix: image_sql.CONFUSION_MATRICES,
    image_manifests.labeled_image_import: image_sql.IMPORT_REPORT,
    image_pixels.custom_model_score: image_sql.PROBE_SCORES,
    image_shards.tar_shard_scan: image_sql.SAMPLE_AUDIT,
    issue_corpus.text_pairs: issue_sql.TEXT_PAIRS,
    issue_corpus.subword_vocabulary: issue_sql.FREQUENT_SUBWORDS,
    issue_requests.base64_instances: issue_sql.BASE64_BODIES,
    issue_requests.url_rewrite: issue_sql.API_URLS,
    messages.media_type_filter: plans_sql.MEDIA_STATUSES,
    messages.annotation_summary: plans_sql.PHOTO_DESCRIPTIONS,
    messages.csv_encode_lists: plans_sql.ENCODED_LABEL_LINES,
    messages.likelihood_counts: plans_sql.FACE_COUNTS,
    messages.top_annotations: plans_sql.FILTERED_ANNOTATIONS,
    runs.last_epoch_gate: plans_sql.LAST_EPOCH_DECISIONS,
    runs.best_epoch: plans_sql.EARLY_STOPPING_EPOCHS,
    runs.top_trials: plans_sql.BEST_TRIALS,
    taxi_evaluation.taxi_sliced_evaluation: taxi_sql.SLICE_METRICS,
    taxi_evaluation.binary_metric_gate: taxi_sql.CLASSIFIER_DECISIONS,
    taxi_evaluation.sliced_auc_approx: taxi_sql.BINNED_ROC_AUC,
    taxi_evaluation.roc_pr_curve: taxi_sql.THRESHOLD_CURVES,
    taxi_evaluation.operating_point: taxi_sql.OPERATING_POINTS,
    taxi_evaluation.calibration_histogram: taxi_sql.CALIBRATION_BINS,
    taxi_evaluation.model_comparison: taxi_sql.MODEL_COMPARISON,
    taxi_evaluation.custom_metrics: taxi_sql.CUSTOM_METRICS,
    taxi_extract.csv_sink: taxi_sql.EXPORTED_TRIPS,
    taxi_extract.time_range_filter: taxi_sql.LAST_MONTH_TRIPS,
    taxi_extract.row_limit: taxi_sql.LOWEST_KEY_TRIPS,
    taxi_features.vocabulary_fit: taxi_sql.VOCABULARIES,
    taxi_features.identity_bucket: taxi_sql.CALENDAR_IDS,
    taxi_features.falsy_to_missing: taxi_sql.CONFORMED_TRIPS,
    taxi_features.fill_missing: taxi_sql.FILLED_TRIPS,
    taxi_features.zscore_scale: taxi_sql.SCALED_MEASURES,
    taxi_features.calendar_features: taxi_sql.CALENDAR_FIELDS,
    taxi_features.ratio_label: taxi_sql.TIP_LABELS,
    taxi_ingest.taxi_csv_ingest: taxi_sql.TYPED_TRIPS,
    taxi_ingest.validate_schema: taxi_sql.FILE_ANOMALIES,
    taxi_preprocess.custom_preprocess: taxi_sql.CARD_TIP_EXAMPLES,
    taxi_quality.numeric_profile: taxi_sql.NUMERIC_STATISTICS,
    taxi_quality.categorical_profile: taxi_sql.FREQUENT_VALUES,
    taxi_quality.validate_new_categories: taxi_sql.NEW_CATEGORIES,
    taxi_quality.categorical_drift: taxi_sql.MONTHLY_CATEGORY_DRIFT,
    stream_drift_monitor.stream_drift_monitor: stream_sql.TRIGGER_DECISIONS,
    stream_file_events.stream_file_arrivals: stream_sql.RUN_REQUESTS,
    stream_file_events.stream_file_catalog: stream_sql.CURRENT_FILES,
    stream_metrics.stream_sliced_metrics: stream_sql.DAILY_COMPANY_METRICS,
    stream_replies.stream_photo_replies: stream_sql.REPLIES,
}


def _assert_no_slow_operators(df):
    plan = get_physical_plan(df)
    for slow_operator in (
        "BatchEvalPython",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    ):
        assert slow_operator not in plan
    return df


def _compare(spark, tables, query):
    assert_matches_sql(
        _assert_no_slow_operators(query(spark, tables)),
        tables,
        REFERENCE_QUERIES[query],
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_tables):
    """Run the selected comparisons concurrently, since a single query leaves most cores idle.

    Queries that write data return only a scan of their output, so the physical plan of every write is also checked.
    """
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.path == request.path
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            DataFrame,
            "write",
            property(lambda df: DataFrameWriter(_assert_no_slow_operators(df))),
        )
        yield {
            query: pool.submit(_compare, spark, rough_tables, query)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
