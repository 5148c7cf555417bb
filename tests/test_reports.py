"""Example-based tests for the reports with the most error-prone business rules."""

import math
from datetime import date, datetime, timedelta

from quotelake.analytics import issuers, market, prices, risk, sectors
from quotelake.quality import corrections, snapshots
from tests.builders import make_df, make_quote
from tests.comparison import assert_rows

ABSENT = object()


def day(snapshot_index):
    """Return a snapshot's date. Dates are two days apart to catch logic that assumes consecutive days."""
    return date(2025, 1, 1) + timedelta(days=2 * snapshot_index)


def on_day(snapshot_index, ticker, price, **attributes):
    return make_quote(
        ticker,
        datetime.combine(day(snapshot_index), datetime.min.time()),
        price,
        **attributes,
    )


def make_price_history_df(spark, **prices_by_ticker):
    quotes = [
        on_day(snapshot_index, ticker, price)
        for ticker, series in prices_by_ticker.items()
        for snapshot_index, price in enumerate(series)
        if price is not ABSENT
    ]
    return make_df(spark, "raw_quotes", quotes)


def test_daily_return_requires_previous_snapshot_and_plausible_magnitude(spark):
    raw_df = make_price_history_df(
        spark, A3=[8, 10, 9], BACK3=[8, ABSENT, 9], JUMP3=[8, 16, 16]
    )
    movers_df = market.top_movers(raw_df).select(
        "ref_date", "side", "ticker", "daily_return"
    )
    assert_rows(movers_df, [(day(1), "gain", "A3", 0.25), (day(2), "loss", "A3", -0.1)])


def test_zero_changes_are_classified_by_cause(spark):
    raw_df = make_price_history_df(
        spark, A3=[5, None, 6, 6, 7], B3=[ABSENT, 2, ABSENT, 3, 4]
    )
    expected = [
        (day(0), "A3", "first_load", None, None),
        (day(1), "A3", "no_price", day(0), None),
        (day(2), "A3", "no_baseline_price", day(0), 1.0),
        (day(3), "A3", "flat", day(2), 0.0),
        (day(1), "B3", "new_ticker", None, None),
        (day(3), "B3", "absent", day(1), 1.0),
    ]
    assert_rows(snapshots.classify_zero_changes(raw_df), expected)


def test_gaps_are_measured_in_snapshots_and_can_be_open_ended(spark):
    raw_df = make_price_history_df(
        spark, A3=[1] * 6, B3=[ABSENT, None, ABSENT, ABSENT, 1, ABSENT]
    )
    expected = [
        ("B3", day(2), day(3), 2, day(1), day(4)),
        ("B3", day(5), day(5), 1, day(4), None),
    ]
    assert_rows(snapshots.find_ticker_gaps(raw_df), expected)


def test_max_drawdown_uses_earliest_peak_and_trough(spark):
    raw_df = make_price_history_df(spark, A3=[10, 10, 5, 7, 5, 10], UP3=[1, 1, 2])
    expected = [("A3", -0.5, day(0), day(2), day(5)), ("UP3", 0.0, None, None, None)]
    assert_rows(risk.compute_max_drawdown(raw_df), expected)


def test_prices_are_back_adjusted_for_splits_but_not_crashes(spark):
    history = [(40, 400), (20, 400), (5, 100), (50, 100)]
    quotes = [
        on_day(n, "A3", price, marketCap=cap) for n, (price, cap) in enumerate(history)
    ]
    adjusted_df = prices.adjust_prices_for_splits(make_df(spark, "raw_quotes", quotes))
    expected = [
        (40.0, False, 200.0),
        (20.0, True, 200.0),
        (5.0, False, 50.0),
        (50.0, True, 50.0),
    ]
    assert_rows(adjusted_df.select("price", "is_split", "adjusted_price"), expected)


def test_scale_error_is_distinguished_from_ten_for_one_split(spark):
    raw_df = make_price_history_df(
        spark, CENTS3=[10, 1050, 11], SPLIT3=[100, 10, 10], LAST3=[10, 10, 1000]
    )
    errors_df = corrections.find_price_scale_errors(raw_df).select(
        "ticker", "scale", "corrected_price"
    )
    assert_rows(errors_df, [("CENTS3", 100.0, 10.5)])


def test_ticker_change_requires_unambiguous_match(spark):
    listings = [
        (0, "OLD3", "A"),
        (1, "NEW3", "A"),
        (0, "B3", "B"),
        (0, "B4", "B"),
        (1, "C3", "B"),
    ]
    quotes = [on_day(n, ticker, 10 + n, longName=name) for n, ticker, name in listings]
    changes_df = issuers.detect_ticker_changes(make_df(spark, "raw_quotes", quotes))
    assert_rows(changes_df, [("OLD3", "NEW3", day(1), "A", 1.0)])


def test_excess_weight_is_redistributed_until_no_constituent_exceeds_cap(spark):
    market_caps = {"A3": 1000, "B3": 100, "C3": 2, "D3": 1, "E3": 1}
    quotes = [
        on_day(0, ticker, 1, marketCap=cap) for ticker, cap in market_caps.items()
    ]
    quotes.append(on_day(0, "LONE3", 1, marketCap=5, sector="Ores"))
    weights_df = sectors.compute_capped_index_weights(
        make_df(spark, "raw_quotes", quotes)
    )
    expected = {"A3": 0.4, "B3": 0.4, "C3": 0.1, "D3": 0.05, "E3": 0.05, "LONE3": 1.0}
    assert_rows(weights_df.select("ticker", "weight"), expected.items())


def test_iterative_clipping_removes_outlier_masked_by_larger_one(spark):
    raw_df = make_price_history_df(spark, A3=[*[1] * 21, 2, 2000])
    clipped_df = risk.compute_clipped_volatility(raw_df).drop("raw_volatility")
    assert_rows(clipped_df, [("A3", 22, 20, 2, 0.0)])


def test_beta_for_scaled_benchmark_returns_and_constant_price(spark):
    def make_price_series(scale):
        return [
            math.prod(1 + scale * 0.01 * (-1) ** k for k in range(n)) for n in range(21)
        ]

    raw_df = make_price_history_df(
        spark,
        FUND11=make_price_series(1),
        TWICE3=make_price_series(2),
        FROZEN3=make_price_series(0),
    )
    expected = [("TWICE3", 20, 2.0, 0.0, 1.0), ("FROZEN3", 20, 0.0, 0.0, None)]
    assert_rows(risk.compute_ticker_beta(raw_df, "FUND11"), expected)


def test_issuer_groups_span_name_and_ticker_changes(spark):
    listings = [
        ("D3", "Old"),
        ("C3", "Old"),
        ("C3", "New"),
        ("B3", "New"),
        ("A3", ""),
        ("B3", ""),
    ]
    quotes = [
        on_day(n, ticker, 1, longName=name) for n, (ticker, name) in enumerate(listings)
    ]
    linked_rows = [
        (ticker, "B3", 3, 2, day(0), day(5)) for ticker in ("B3", "C3", "D3")
    ]
    groups_df = issuers.group_tickers_by_issuer(make_df(spark, "raw_quotes", quotes))
    assert_rows(groups_df, [("A3", "A3", 1, 0, day(4), day(4)), *linked_rows])


def test_sector_index_is_weighted_by_previous_market_caps(spark):
    history = {
        "A3": [(10, 300), (11, 100), (11, 1)],
        "B3": [(10, 100), (8, 100), (10, 1)],
    }
    quotes = [
        on_day(snapshot_index, ticker, price, marketCap=cap, sector="Ores")
        for ticker, series in history.items()
        for snapshot_index, (price, cap) in enumerate(series)
    ]
    expected = [("Ores", day(1), 2, 0.025, 102.5), ("Ores", day(2), 2, 0.125, 115.3125)]
    assert_rows(
        sectors.compute_sector_index(make_df(spark, "raw_quotes", quotes)), expected
    )


def test_correlation_is_null_for_zero_variance_sector(spark):
    history = {"Down": [8, 6, 6, 4.5], "Flat": [1, 1, 1, 1], "Up": [8, 10, 10, 12.5]}
    quotes = [
        on_day(n, s, price, sector=s)
        for s in history
        for n, price in enumerate(history[s])
    ]
    expected = [
        ("Down", "Flat", 3, None),
        ("Down", "Up", 3, -1.0),
        ("Flat", "Up", 3, None),
    ]
    assert_rows(
        sectors.compute_sector_correlation(make_df(spark, "raw_quotes", quotes), 3),
        expected,
    )


def test_six_tickers_are_bucketed_into_momentum_quintiles(spark):
    # Ticker n is priced at 1 in January, n in February and 6 in March.
    quotes = [
        make_quote(f"T{n}", f"2025-0{month}-15", float(price))
        for n in range(1, 7)
        for month, price in enumerate([1, n, 6], 1)
    ]
    quintiles_df = market.compute_momentum_quintiles(
        make_df(spark, "raw_quotes", quotes)
    )
    single_ticker_quintiles = [
        (2, 1, 2.0, 1.0),
        (3, 1, 3.0, 0.5),
        (4, 1, 4.0, 0.2),
        (5, 1, 5.0, 0.0),
    ]
    assert_rows(
        quintiles_df,
        [
            (date(2025, 3, 1), *row)
            for row in [(1, 2, 0.5, 3.5), *single_ticker_quintiles]
        ],
    )
