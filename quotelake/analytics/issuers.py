"""Issuer analytics: share class spreads, ticker changes and entity resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.dates import capture_date
from quotelake.operators.components import find_connected_components
from quotelake.operators.daily import (
    get_daily_prices,
    build_snapshot_calendar,
    ticker_history_window,
)
from quotelake.operators.joins import look_up
from quotelake.sources.scratch import materialize


def compute_share_class_spreads(raw_df: DataFrame) -> DataFrame:
    """Compute the daily premium of a company's other share classes over its most traded class."""
    group_keys = ["company_name", "ref_date"]
    company_name = F.col("longName").alias("company_name")
    # Most companies only ever have one ticker, so filter them out before the daily ranking.
    multi_ticker_companies = (
        raw_df.filter(F.col("longName") != "")
        .groupBy(company_name)
        .agg(F.count_distinct("ticker").alias("tickers"))
        .filter(F.col("tickers") > 1)
    )
    quotes = get_daily_prices(raw_df, company_name, "volume")
    quotes = materialize(
        look_up(quotes, multi_ticker_companies, ["company_name"], "left_semi")
    )
    # The minimum struct has the highest volume. Unlike negation, bitwise NOT cannot overflow.
    most_traded = F.min(
        F.struct(F.isnull("volume"), F.bitwise_not("volume"), "ticker", "price")
    )
    main_classes = (
        quotes.groupBy(*group_keys)
        .agg(most_traded.alias("main"), F.count("*").alias("classes"))
        .filter(F.col("classes") > 1)
    )
    return (
        look_up(quotes, main_classes, group_keys)
        .filter(F.col("ticker") != F.col("main.ticker"))
        .select(
            "ref_date",
            "ticker",
            "company_name",
            F.col("main.ticker").alias("main_ticker"),
            "price",
            F.col("main.price").alias("main_price"),
            (F.col("price") / F.col("main.price") - 1).alias("premium"),
        )
    )


def detect_ticker_changes(raw_df: DataFrame) -> DataFrame:
    """Detect symbol changes, where a company's ticker ends and another starts in the next snapshot.

    Only quotes with a price and a company name are considered. If several of a company's tickers
    end or start together, the mapping is ambiguous and no change is reported.
    """
    ticker_window = ticker_history_window()
    old = F.col("old")
    new = F.col("new")
    is_first, is_last = (
        offset_fn("ref_date").over(ticker_window).isNull()
        for offset_fn in (F.lag, F.lead)
    )
    listing_events = (
        get_daily_prices(raw_df, F.col("longName").alias("company_name"))
        .filter(F.col("company_name") != "")
        .join(build_snapshot_calendar(raw_df), "ref_date", "left")
        .withColumn("new_on", F.when(is_first, F.col("ref_date")))
        .withColumn("gone_on", F.when(is_last, F.col("next_date")))
        .unpivot(
            ["company_name", "ticker", "price"],
            ["new_on", "gone_on"],
            "edge",
            "changed_on",
        )
        .filter(F.col("changed_on").isNotNull())
    )

    def get_event_quote(event_type: str) -> Column:
        return F.max(F.when(F.col("edge") == event_type, F.struct("ticker", "price")))

    return (
        listing_events.groupBy("company_name", "changed_on")
        .agg(
            get_event_quote("gone_on").alias("old"),
            get_event_quote("new_on").alias("new"),
            F.count("*").alias("edges"),
        )
        .filter(old.isNotNull() & new.isNotNull() & (F.col("edges") == 2))
        .select(
            old["ticker"].alias("old_ticker"),
            new["ticker"].alias("new_ticker"),
            "changed_on",
            "company_name",
            (new["price"] - old["price"]).alias("price_change"),
        )
    )


def group_tickers_by_issuer(raw_df: DataFrame) -> DataFrame:
    """Group tickers that ever shared a company name, directly or transitively, into issuers.

    Each issuer is identified by its lexicographically smallest ticker.
    """
    company_name = F.nullif(F.col("longName"), F.lit("")).alias("name")
    name_history = materialize(
        raw_df.groupBy("ticker", company_name).agg(
            F.min(capture_date()).alias("first_date"),
            F.max(capture_date()).alias("last_date"),
        )
    )
    # Linking to each name's minimum ticker gives the same connected components as linking all pairs.
    hubs = name_history.groupBy("name").agg(F.min("ticker").alias("hub"))
    components = find_connected_components(
        look_up(name_history, hubs, ["name"]).select("ticker", "hub")
    )
    assignments = name_history.join(
        components.withColumnRenamed("node", "ticker"), "ticker", "left"
    )
    assignments = assignments.withColumn("issuer", F.coalesce("root", "ticker"))
    issuers = assignments.groupBy("issuer").agg(
        F.count_distinct("ticker").alias("tickers"),
        F.count_distinct("name").alias("company_names"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    members = assignments.select("ticker", "issuer").distinct()
    return look_up(members, issuers, ["issuer"]).select("ticker", *issuers.columns)
