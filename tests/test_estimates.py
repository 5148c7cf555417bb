"""Validate results with no SQL equivalent using brute force, error bounds and holdout accuracy."""

import json
import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.analytics.sketches import TickerSketches
from quotelake.functions.dates import capture_date
from quotelake.models import anomalies, forecasts, segments
from quotelake.plans import audits, learning, reports
from quotelake.plans.learning import TRAINING_CUTOFF
from quotelake.plans.sql import has_sql_statement
from quotelake.schema import QUOTE_COLUMNS
from quotelake.sources.tables import read_table
from tests.comparison import assert_rows, collect_rows, run_statement


@pytest.fixture(params=["sample_lake", "odd_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def raw(spark, sample_lake):
    return read_table(spark, sample_lake, "raw_quotes")


def run_statement_to_pandas(name, data_dir):
    return run_statement(name, data_dir).to_arrow_table().to_pandas()


def build_return_matrix(data_dir, min_returns):
    returns = run_statement_to_pandas("daily_returns", data_dir)
    matrix = returns.pivot(index="ticker", columns="ref_date", values="daily_return")
    return matrix.dropna(thresh=min_returns)


def index_by_ticker(df):
    return df.toPandas().set_index("ticker").sort_index()


def get_sorted_keys(pdf):
    return sorted(zip(pdf.ticker, pdf.ref_date, strict=True))


def test_preview_returns_eleventh_quote_with_all_columns(spark, lake):
    def to_json_value(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    quotes_by_date = {}
    for row in run_statement("daily_quotes", lake).to_arrow_table().to_pylist():
        quotes_by_date.setdefault(row["ref_date"], []).append(
            [(c, to_json_value(row[c])) for c in QUOTE_COLUMNS]
        )
    expected = {
        day: sorted(quotes)[10]
        for day, quotes in quotes_by_date.items()
        if len(quotes) > 10
    }
    previews = audits.snapshot_preview(spark, lake).collect()
    assert {
        row.ref_date: list(json.loads(row.record).items()) for row in previews
    } == expected


def test_market_factor_matches_numpy_svd(spark, lake):
    matrix = build_return_matrix(lake, 40)
    demeaned = matrix.sub(matrix.mean(axis=1), axis=0).fillna(0)
    loading = demeaned @ np.linalg.svd(demeaned).Vh[0]
    loading *= np.sign(loading.sum())
    result = index_by_ticker(reports.market_factor(spark, lake))
    assert result.return_count.to_dict() == matrix.count(axis=1).to_dict()
    np.testing.assert_allclose(result.loading, loading, atol=1e-10)
    explained_share = loading**2 / (demeaned**2).sum(axis=1)
    np.testing.assert_allclose(result.explained_share, explained_share, atol=1e-9)


def test_correlated_pairs_match_brute_force_search(spark, lake):
    matrix = build_return_matrix(lake, 60)
    expected = [
        (a, b, len(matrix.loc[[a, b]].dropna(axis=1).columns), correlation)
        for (a, b), correlation in matrix.T.corr(min_periods=60).stack().items()
        if a < b and correlation >= 0.95
    ]
    assert_rows(reports.correlated_pairs(spark, lake), expected)


def test_return_quantiles_are_observed_values_within_rank_tolerance(spark, lake):
    returns = run_statement_to_pandas("daily_returns", lake).fillna({"sector": "None"})
    returns = returns.groupby("sector").daily_return
    estimates = reports.approx_return_quantiles(spark, lake).collect()
    assert len(estimates) == 5 * returns.ngroups
    for sector, percentile, count, estimate in estimates:
        values = returns.get_group(sector)
        rank = count * percentile / 100
        tolerance = 0.002 * count + 1
        assert count == len(values) and (values == estimate).any()
        assert (
            (values < estimate).sum() + 1 - tolerance
            <= rank
            <= (values <= estimate).sum() + tolerance
        )


def test_small_distinct_counts_are_exact(spark, lake):
    captures = run_statement_to_pandas("priced_captures", lake).fillna(
        {"sector": "None"}
    )
    captures["month"] = captures.captured_at.dt.strftime("%Y-%m")
    levels = {
        "sector_month": captures,
        "sector": captures.assign(month="ALL"),
        "month": captures.assign(sector="ALL"),
        "total": captures.assign(sector="ALL", month="ALL"),
    }
    expected = [
        (level, *group, ticker_count)
        for level, level_rows in levels.items()
        for group, ticker_count in level_rows.groupby(["sector", "month"])
        .ticker.nunique()
        .items()
    ]
    assert_rows(reports.approx_distinct_tickers(spark, lake), expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    raw_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS ticker",
        "'Ores' AS sector",
        "1D AS regularMarketPrice",
        "make_timestamp_ntz(2025, 1, 1 + int(id % 7), 12, 0, 0) AS captured_at",
    )
    sketches = TickerSketches(spark, str(tmp_path / "sketches"))
    sketches.add(raw_df)
    estimates = collect_rows(sketches.distinct_tickers())
    assert all(
        ticker_count == pytest.approx(100_000, rel=0.03)
        for *_, ticker_count in estimates
    )
    sketches.add(raw_df.repartition(3))
    assert_rows(sketches.distinct_tickers(), estimates)


def test_direction_forecast_meets_auc_threshold(spark, sample_lake):
    def compute_auc(day_rows):
        up, down = (
            day_rows.probability[day_rows.went_up == label].to_numpy()
            for label in (True, False)
        )
        return (np.sign(up[:, None] - down).mean() + 1) / 2

    result = learning.direction_forecast(spark, sample_lake).toPandas()
    days_with_both_classes = [
        day_rows
        for _, day_rows in result.groupby("ref_date")
        if day_rows.went_up.nunique() == 2
    ]
    assert (
        np.mean([compute_auc(day_rows) for day_rows in days_with_both_classes]) >= 0.57
    )


def test_range_forecast_outperforms_median_baseline(spark, sample_lake):
    ranges = run_statement_to_pandas("daily_ranges", sample_lake)
    median = ranges.relative_range[ranges.ref_date < TRAINING_CUTOFF].median()
    result = learning.range_forecast(spark, sample_lake).toPandas()
    mae = (result.actual_range - result.predicted_range).abs().mean()
    assert mae <= 0.85 * (result.actual_range - median).abs().mean()


def test_forecasts_cover_every_row_with_values_in_range(spark, lake):
    returns = run_statement_to_pandas("daily_returns", lake)
    ranges = run_statement_to_pandas("daily_ranges", lake)
    baseline_keys = returns[["ticker", "ref_date"]].rename(
        columns={"ref_date": "baseline_date"}
    )
    directions = learning.direction_forecast(spark, lake).toPandas()
    assert get_sorted_keys(directions) == get_sorted_keys(
        returns[returns.ref_date >= TRAINING_CUTOFF].merge(baseline_keys)
    )
    assert directions.probability.between(0, 1).all()
    predicted_ranges = learning.range_forecast(spark, lake).toPandas()
    assert get_sorted_keys(predicted_ranges) == get_sorted_keys(
        ranges[ranges.ref_date >= TRAINING_CUTOFF]
    )
    assert predicted_ranges.predicted_range.between(0, 1).all()


@pytest.mark.parametrize(
    "forecast", [forecasts.direction_forecast, forecasts.range_forecast]
)
def test_forecast_has_no_lookahead_bias(raw, forecast):
    day = TRAINING_CUTOFF + timedelta(days=6)
    price = F.col("regularMarketPrice")
    perturbed_price = F.when(capture_date() >= day, price * 1.01).otherwise(price)
    before, after = (
        index_by_ticker(
            forecast(df, TRAINING_CUTOFF).where(F.col("ref_date") == day)
        ).iloc[:, -1]
        for df in (raw, raw.withColumn("regularMarketPrice", perturbed_price))
    )
    differences = (before - after).dropna()
    assert len(differences) > 100 and differences.abs().max() < 1e-6


def test_forecasts_handle_empty_training_set(raw):
    holdout_df = raw.where(capture_date() >= TRAINING_CUTOFF)
    directions_df = forecasts.direction_forecast(holdout_df, TRAINING_CUTOFF)
    assert_rows(directions_df.select("probability").distinct(), [(0.5,)])
    assert (
        forecasts.range_forecast(holdout_df, TRAINING_CUTOFF)
        .where("predicted_range IS NULL")
        .isEmpty()
    )


def test_sector_imputation_is_accurate_without_label_leakage(sample_lake, raw):
    result = index_by_ticker(segments.impute_sectors(raw))
    labelled = result.dropna()
    assert list(result.index) == list(build_return_matrix(sample_lake, 40).index)
    assert (labelled.known_sector == labelled.predicted_sector).mean() >= 0.75
    assert set(result.predicted_sector) <= set(labelled.known_sector)

    mislabelled_ticker = labelled.index[0]
    modified_sector = F.when(
        F.col("ticker") == mislabelled_ticker, "Alchemy"
    ).otherwise(F.col("sector"))
    modified_result = index_by_ticker(
        segments.impute_sectors(raw.withColumn("sector", modified_sector))
    )
    assert tuple(modified_result.loc[mislabelled_ticker]) == (
        "Alchemy",
        result.predicted_sector[mislabelled_ticker],
    )


def test_single_known_sector_is_predicted_for_all_other_tickers(spark, odd_lake):
    raw_df = read_table(spark, odd_lake, "raw_quotes")
    single_label_df = raw_df.withColumn(
        "sector", F.when(F.col("ticker") == "T03", "Ores")
    )
    predicted = index_by_ticker(
        segments.impute_sectors(single_label_df)
    ).predicted_sector
    assert predicted["T03"] is None and set(predicted.drop("T03")) == {"Ores"}


def test_clusters_are_compact_and_non_empty(spark, lake):
    result = index_by_ticker(learning.ticker_clusters(spark, lake))
    matrix = build_return_matrix(lake, 40)
    points = result[["mean_return", "volatility"]]
    np.testing.assert_allclose(points, matrix.agg(["mean", "std"], axis=1), atol=1e-12)
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(result.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.98
    assert (
        distances[np.arange(len(points)), result.cluster].sum()
        <= 0.4 * (points**2).sum().sum()
    )


def test_injected_anomalies_are_flagged_with_few_false_positives(sample_lake, raw):
    ranges = run_statement_to_pandas("daily_ranges", sample_lake).dropna(
        subset=["market_cap", "volume"]
    )
    day = TRAINING_CUTOFF + timedelta(days=6)
    traded_tickers = ranges[(ranges.ref_date == day) & (ranges.volume > 0)].ticker
    target_tickers = (
        build_return_matrix(sample_lake, 90)
        .index.intersection(traded_tickers)
        .sort_values()
    )
    # Synthetic anomalies: map each column to inflate to its acceptable main_cause values.
    causes_by_column = {
        "regularMarketPrice": {"price_move", "share_count_move"},
        "dayHigh": {"day_range"},
        "volume": {"volume"},
        "marketCap": {"share_count_move"},
    }
    for ticker, column in zip(target_tickers, causes_by_column, strict=False):
        is_target = (F.col("ticker") == ticker) & (capture_date() == day)
        raw = raw.withColumn(
            column, F.col(column) * F.when(is_target, 1000).otherwise(1)
        )
    scores = anomalies.score_quote_anomalies(raw, TRAINING_CUTOFF).toPandas()
    day_scores = scores[scores.ref_date == day].set_index("ticker")
    for ticker, causes in zip(target_tickers, causes_by_column.values(), strict=False):
        assert day_scores.held[ticker] and day_scores.main_cause[ticker] in causes
    assert scores.held.mean() < 0.05


def test_every_new_quote_has_finite_anomaly_score(spark, lake):
    quotes = run_statement_to_pandas("daily_quotes", lake)
    scores = learning.quote_anomaly_scores(spark, lake).toPandas()
    assert get_sorted_keys(scores) == get_sorted_keys(
        quotes[quotes.ref_date >= TRAINING_CUTOFF]
    )
    assert np.isfinite(scores.score).all()
