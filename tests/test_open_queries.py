"""Tests for queries with implementation-dependent output: ID formats, file layouts or estimates."""

import json
from bisect import bisect_left, bisect_right

from siltflow.models.repo_languages import impute_languages
from siltflow.queries import (
    common_sql,
    marts,
    marts_sql,
    paging,
    paging_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from siltflow.sources.files import read_table
from tests.helpers import assert_matches_sql, to_multiset, run_sql


def test_page_records_preserve_full_json_element(spark, data_dir):
    records_df = paging.read_api_pages(spark, data_dir)
    assert_matches_sql(records_df.drop("body"), paging_sql.PAGE_RECORD_FIELDS, data_dir)
    _, expected_rows = run_sql(
        f"SELECT fetch_id, page, pos, doc FROM {common_sql.PAGE_RECORDS}", data_dir
    )
    assert {row[:3]: json.loads(row.body) for row in records_df.collect()} == {
        row[:3]: json.loads(row[3]) for row in expected_rows
    }


def test_layer_inventory_reports_row_counts_and_file_stats(spark, data_dir):
    inventory_df = upkeep.layer_inventory(spark, data_dir)
    assert_matches_sql(
        inventory_df.select("layer", "row_count"), upkeep_sql.LAYER_ROWS, data_dir
    )
    for layer in inventory_df.collect():
        assert (layer.file_count > 0) == (layer.size_mib > 0) == (layer.row_count > 0)


def test_stream_deduplication_emits_each_version_once(spark, data_dir):
    _, candidates = run_sql(streams_sql.VERSION_CANDIDATES, data_dir)
    versions_df = streams.stream_dedup_versions(spark, data_dir)
    assert to_multiset(versions_df, "id", "updated_at") == to_multiset(
        {row[:2] for row in candidates}
    )
    assert set(to_multiset(versions_df)) <= set(to_multiset(candidates))


def test_approx_active_repos_is_within_tolerance(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:] for row in run_sql(marts_sql.EXACT_ACTIVE_REPOS, data_dir)[1]
    }
    estimates = marts.approx_active_repos(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        row_count, repo_count = exact_counts[row[:2]]
        assert row.row_count == row_count
        assert abs(row.approx_repos - repo_count) <= max(2, 0.05 * repo_count)


def test_approx_star_quantiles_are_within_rank_tolerance(spark, data_dir):
    stars_by_language = dict(run_sql(marts_sql.SORTED_STARS, data_dir)[1])
    estimates = marts.approx_star_quantiles(spark, data_dir).collect()
    assert sorted(row.language for row in estimates) == sorted(stars_by_language)
    for row in estimates:
        stars = stars_by_language[row.language]
        assert (row.repo_count, row.max_stars) == (len(stars), stars[-1])
        for quantile, value in (
            (0.5, row.p50_stars),
            (0.9, row.p90_stars),
            (0.99, row.p99_stars),
        ):
            ranks = range(bisect_left(stars, value) + 1, bisect_right(stars, value) + 1)
            assert any(
                abs(rank - quantile * len(stars)) <= 0.001 * len(stars) + 1
                for rank in ranks
            )


def test_imputation_predicts_known_label_for_every_non_training_repo(spark, data_dir):
    _, repos = run_sql(
        f"SELECT id, language FROM {common_sql.current('raw_repos')}", data_dir
    )
    training_labels = {
        repo_id: language
        for repo_id, language in repos
        if language is not None and repo_id % 5
    }
    predictions_df = marts.impute_language(spark, data_dir)
    assert to_multiset(
        predictions_df, "id", "subset", "actual_language"
    ) == to_multiset(
        (repo_id, "unknown" if language is None else "holdout", language)
        for repo_id, language in repos
        if repo_id not in training_labels
    )
    assert {row.predicted_language for row in predictions_df.collect()} <= set(
        training_labels.values()
    )


def test_imputation_beats_majority_class_baseline_on_holdout(spark, sample_dir):
    raw_df, topics_df = (
        read_table(spark, sample_dir, name) for name in ("raw_repos", "raw_repo_topics")
    )
    result = impute_languages(raw_df, topics_df)
    holdout = result.predictions.filter("subset = 'holdout'").collect()
    assert result.holdout_rows == len(holdout) >= 200
    assert result.accuracy == sum(
        r.actual_language == r.predicted_language for r in holdout
    ) / len(holdout)
    assert result.accuracy >= result.baseline_accuracy + 0.10

    mask_sql = "if(id % 5 = 0 AND language IS NOT NULL, 'hidden', language) AS language"
    masked_result = impute_languages(
        raw_df.selectExpr("* EXCEPT (language)", mask_sql).repartition(5), topics_df
    )
    columns = ("id", "predicted_language")
    assert to_multiset(masked_result.predictions, *columns) == to_multiset(
        result.predictions, *columns
    )
