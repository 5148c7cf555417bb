"""Live tables that monitor the feed: provider replies, landed files and their notifications."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import period_number, seconds_between
from quotelake.functions.paths import bucket_of
from quotelake.functions.payloads import json_object
from quotelake.operators.arrivals import announced_objects, triggered_objects
from quotelake.operators.joins import look_up
from quotelake.operators.ordering import with_previous
from quotelake.schema import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from quotelake.sources.scratch import cached
from quotelake.streaming.live_table import (
    KeyedSink,
    LiveTable,
    collect_distinct_time_values,
)


class NewObjects(LiveTable):
    """One event per object write, deduplicated across notification redeliveries."""

    schema = build_schema(
        object_uri=TEXT,
        event_time=TEXT,
        first_received_at=TIMESTAMP,
        deliveries=LONG,
        ref_date=DATE,
    )
    keys = ("event_time", "object_uri")

    def prepare(self, notifications_df: DataFrame) -> DataFrame:
        records_df = announced_objects(notifications_df).select(
            *self.keys, "delivery_id", "received_at"
        )
        deliveries_df = records_df.dropna().dropDuplicates(["delivery_id", *self.keys])
        events_df = deliveries_df.groupBy(*self.keys).agg(
            F.min("received_at").alias("first_received_at"),
            F.count("*").alias("deliveries"),
        )
        return events_df.withColumn("ref_date", F.col("first_received_at").cast("date"))


class TriggerLatency(LiveTable):
    """Latency from each file landing to its first load-triggering notification within ``deadline``.

    A stream-stream join would drop late rows and withhold the newest unmatched files indefinitely.
    Instead, both streams are stored by the landing time slots that each row can affect, and each
    micro-batch recomputes matches only for its own URIs and slots.
    """

    schema = build_schema(
        file_id=LONG,
        landed_at=TIMESTAMP,
        delivery_id=LONG,
        latency_seconds=DOUBLE,
        ref_date=DATE,
    )
    keys = ("file_id",)
    deadline = timedelta(minutes=15)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        event_schema = build_schema(
            slot=LONG,
            uri=TEXT,
            file_id=LONG,
            delivery_id=LONG,
            at=TIMESTAMP,
            ref_date=DATE,
        )
        self._events = KeyedSink(
            spark, f"{self.root}/events", event_schema, event_schema.names[:4]
        )

    def prepare(
        self, landed_files_df: DataFrame, notifications_df: DataFrame
    ) -> DataFrame:
        event_ts = F.col("at")
        landings_df = landed_files_df.select(
            "uri", F.col("landed_at").alias("at"), "file_id"
        )
        triggers_df = triggered_objects(notifications_df)
        triggers_df = triggers_df.withColumnsRenamed(
            {"object_uri": "uri", "received_at": "at"}
        )
        is_trigger = F.col("file_id").isNull()
        landing_times = F.when(
            is_trigger, F.array(event_ts - self.deadline, event_ts)
        ).otherwise(F.array(event_ts))
        events_df = landings_df.unionByName(triggers_df, allowMissingColumns=True)
        landing_ts = F.col("landing")
        time_columns = {
            "slot": period_number(landing_ts, self.deadline),
            "ref_date": landing_ts.cast("date"),
        }
        return events_df.withColumn("landing", F.explode(landing_times)).withColumns(
            time_columns
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.dropna(subset="uri")) as new_events_df:
            self._events.write(new_events_df, batch_id)
            candidates_df = self._events.read(
                **collect_distinct_time_values(new_events_df, "ref_date", "slot")
            )
            batch_keys_df = new_events_df.select("slot", "uri").distinct()
            self.table.write(
                self._match(
                    look_up(candidates_df, batch_keys_df, batch_keys_df.columns)
                ),
                batch_id,
            )

    def _match(self, df: DataFrame) -> DataFrame:
        # In descending time order, the notification preceding a file is the first after it landed.
        # This as-of join avoids a many-to-many join of each URI's landings and notifications.
        descending_order = [
            F.desc("at"),
            F.desc_nulls_last("delivery_id"),
            F.desc("file_id"),
        ]
        notification = F.when(F.col("file_id").isNull(), F.struct("at", "delivery_id"))
        events_df = with_previous(df, ["slot", "uri"], descending_order, notification)
        trigger = F.when(
            F.col("previous.at") <= F.col("at") + self.deadline, F.col("previous")
        )
        return events_df.filter(F.col("file_id").isNotNull()).select(
            "file_id",
            F.col("at").alias("landed_at"),
            trigger["delivery_id"].alias("delivery_id"),
            seconds_between(F.col("at"), trigger["at"]).alias("latency_seconds"),
            "ref_date",
        )


class ProviderHealth(LiveTable):
    """Provider failure rate over five-minute windows that slide every minute.

    The state store holds one row per minute, regardless of the number of replies.
    """

    schema = build_schema(
        window_start=TIMESTAMP,
        replies=LONG,
        failures=LONG,
        throttled=LONG,
        failure_rate=DOUBLE,
        ref_date=DATE,
    )
    keys = ("window_start",)

    def prepare(self, replies_df: DataFrame) -> DataFrame:
        return (
            replies_df.withColumn("failed", json_object(F.col("body")).isNull())
            .groupBy(F.window("received_at", "5 minutes", "1 minute"))
            .agg(
                F.count("*").alias("replies"),
                F.count_if("failed").alias("failures"),
                F.count_if(F.col("error").startswith("429")).alias("throttled"),
            )
            .withColumn("window_start", F.col("window.start"))
            .withColumn("failure_rate", F.col("failures") / F.col("replies"))
            .withColumn("ref_date", F.col("window_start").cast("date"))
        )


class LandingSessions(LiveTable):
    """File arrival sessions per bucket, with at most ``gap`` between consecutive files.

    The stream pre-aggregates files by bucket and time slot of length ``gap``, which spreads a hot
    bucket across tasks and lets a micro-batch write only the slots it changes. Files in one slot
    always belong to the same session, so only adjacent slots need to be merged on read.
    """

    schema = build_schema(
        bucket=TEXT,
        first_landed_at=TIMESTAMP,
        last_landed_at=TIMESTAMP,
        files=LONG,
        total_bytes=LONG,
        slot=LONG,
        ref_date=DATE,
    )
    keys = ("slot", "bucket")
    gap = timedelta(minutes=10)

    def prepare(self, landed_files_df: DataFrame) -> DataFrame:
        slot = period_number(F.col("landed_at"), self.gap).alias("slot")
        return landed_files_df.groupBy(
            bucket_of(F.col("uri")).alias("bucket"), slot
        ).agg(
            F.min("landed_at").cast("date").alias("ref_date"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.count("*").alias("files"),
            F.sum(F.coalesce("size_bytes", F.lit(0))).alias("total_bytes"),
        )

    def read(self) -> DataFrame:
        bucket_window = Window.partitionBy("bucket").orderBy("first_landed_at")
        is_new_session = (
            F.col("first_landed_at")
            > F.lag("last_landed_at").over(bucket_window) + self.gap
        )
        return (
            self.table.read()
            .withColumn("after_pause", is_new_session)
            .withColumn("session_no", F.count_if("after_pause").over(bucket_window))
            .groupBy("bucket", "session_no")
            .agg(
                F.min("first_landed_at").alias("first_landed_at"),
                F.max("last_landed_at").alias("last_landed_at"),
                F.sum("files").alias("files"),
                F.sum("total_bytes").alias("total_bytes"),
            )
            .drop("session_no")
        )
