"""Totals and checks that are updated incrementally as rows arrive.

Billing data can arrive months late and must still be counted, so no watermark could safely evict a running total.
These streams therefore keep no state on the executors. Each micro-batch is aggregated independently and committed
under its batch ID, and the partial aggregates are merged on read or during compaction.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.dates import SECONDS_PER_DAY, utc_day
from ledgerloom.functions.money import money_sum
from ledgerloom.operators.checks import check_vouchers, build_voucher_checks
from ledgerloom.operators.cleaning import (
    debit_count,
    filter_eligible_records,
    record_charge,
)
from ledgerloom.operators.joins import broadcast_if_small
from ledgerloom.operators.vouchers import vouchers_needed
from ledgerloom.sinks.store import Store
from ledgerloom.streaming.runner import start_stream


def total_invoices(records: DataFrame) -> DataFrame:
    """Aggregate eligible records by month and invoice, including the credit total and required voucher count."""
    debit_lines = F.sum(debit_count())
    return (
        filter_eligible_records(records)
        .groupBy("billing_month", "invoice_no")
        .agg(
            F.count("*").alias("record_count"),
            debit_lines.alias("debit_lines"),
            vouchers_needed(debit_lines).alias("vouchers"),
            money_sum(record_charge()).alias("credit"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def add_invoice_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("billing_month", "invoice_no").agg(
        *_sum_columns("record_count", "debit_lines"),
        vouchers_needed(F.sum("debit_lines")).alias("vouchers"),
        money_sum("credit").alias("credit"),
        F.max("last_received_at").alias("last_received_at"),
    )


def count_daily_corrections(changes: DataFrame) -> DataFrame:
    """Count deduplicated changes per UTC day. A change is late if it took more than a day to arrive."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return (
        changes.dropDuplicates(["change_id"])
        .groupBy(utc_day(F.col("changed_at")).alias("change_day"))
        .agg(
            F.count("*").alias("changes"),
            F.count_if("is_delete").alias("deletions"),
            F.count_if(delay_micros > SECONDS_PER_DAY * 1_000_000).alias(
                "late_changes"
            ),
        )
    )


def add_daily_corrections(counts: DataFrame) -> DataFrame:
    return counts.groupBy("change_day").agg(
        *_sum_columns("changes", "deletions", "late_changes")
    )


def add_voucher_checks(checks: DataFrame) -> DataFrame:
    return checks.groupBy("upload_id", "serial_no").agg(
        *build_voucher_checks(F.sum("line_count"), money_sum("diff"))
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate table that is maintained incrementally from a stream.

    Attributes:
        total: computes the partial aggregate for one micro-batch.
        add_up: merges the partial aggregates of multiple micro-batches.
        once_per: a deduplication key for rows that may be redelivered. Each ID counts only in its first batch.
    """

    total: Callable[[DataFrame], DataFrame]
    add_up: Callable[[DataFrame], DataFrame]
    once_per: str | None = None

    def start(
        self, stream: DataFrame, output_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the stream, resuming from the checkpoint in ``output_dir`` if there is one."""
        return start_stream(
            stream,
            output_dir,
            partial(self._add_batch, Store(stream.sparkSession, output_dir)),
            trigger_interval,
        )

    def catch_up(self, stream: DataFrame, output_dir: str) -> DataFrame:
        """Process all available data and return the aggregate table."""
        spark = stream.sparkSession
        self.start(stream, output_dir).awaitTermination()
        if Store(spark, output_dir).latest():
            return self.read(spark, output_dir)
        return self.total(spark.createDataFrame([], stream.schema))

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        store = Store(spark, output_dir)
        return (
            self.add_up(store.read("rows"))
            if len(store.commits()) > 1
            else store.read("rows")
        )

    def _add_batch(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < store.next_number():
            return
        with store.commit(number=batch_id) as commit:
            if self.once_per:
                batch_df = self._unseen(store, batch_df.dropDuplicates([self.once_per]))
                commit.write("seen", batch_df.select(self.once_per))
            commit.write("rows", self.total(batch_df))
        store.fold_tables(*(["seen"] if self.once_per else []), rows=self.add_up)

    def _unseen(self, store: Store, batch_df: DataFrame) -> DataFrame:
        """Drop rows already processed. Stored IDs are semi-joined first so a small batch does not shuffle them all."""
        if not store.latest():
            return batch_df
        duplicate_ids = store.read("seen").join(
            broadcast_if_small(batch_df.select(self.once_per)), self.once_per, "semi"
        )
        return batch_df.join(duplicate_ids, self.once_per, "anti")


INVOICE_TOTALS = IncrementalAggregate(total_invoices, add_invoice_totals)
DAILY_CORRECTIONS = IncrementalAggregate(
    count_daily_corrections, add_daily_corrections, once_per="change_id"
)
VOUCHER_CHECKS = IncrementalAggregate(check_vouchers, add_voucher_checks)
