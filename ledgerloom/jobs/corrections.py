"""Merge corrections into billing records and compute the resulting adjustment postings.

A change is either a full-row upsert or a delete. The latest change per record, ordered by ``changed_at``
and then ``change_id``, takes effect regardless of out-of-order or duplicate delivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.billing import AMOUNTS, FIELDS
from ledgerloom.functions.money import MONEY_SUM_TYPE, money_sum
from ledgerloom.operators.cleaning import filter_eligible_records, unpivot_charges
from ledgerloom.operators.ordering import latest_per_key
from ledgerloom.session import materialize
from ledgerloom.sinks.store import KeyedTable, Store

CHANGE_KEY = ("record_id",)
CHANGE_VERSION = ("changed_at", "change_id")

_RECORD_COLUMNS = ("record_id", "billing_month", *FIELDS, *AMOUNTS)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, CHANGE_KEY, CHANGE_VERSION)


def apply_changes(records: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the latest changes to the raw records, setting ``last_change_id`` on the upserted rows."""
    unchanged = records.join(latest_changes, "record_id", "anti").select(
        *_RECORD_COLUMNS
    )
    upserts = latest_changes.filter(~F.col("is_delete")).select(
        *_RECORD_COLUMNS, F.col("change_id").alias("last_change_id")
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


class BillingTable:
    """A merge-on-read billing table that stores the base records and the latest change per record separately.

    A merge writes only the changes, so its cost does not depend on the size of the table. Deletes are
    retained as tombstones so that an older, late-arriving change cannot restore a deleted record.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._loaded = Store(spark, f"{path}/records")
        self.changes = KeyedTable(
            Store(spark, f"{path}/changes"), CHANGE_KEY, CHANGE_VERSION
        )

    def is_loaded(self) -> bool:
        return bool(self._loaded.commits())

    def load(self, records: DataFrame) -> None:
        """Append base records. Their ids must not already exist in the table."""
        with self._loaded.commit() as commit:
            commit.write("records", records)

    def merge(self, changes: DataFrame) -> None:
        self.changes.upsert(get_latest_changes(changes))

    def read(self) -> DataFrame:
        records = self._loaded.read("records")
        if self.changes.store.commits():
            return apply_changes(records, self.changes.read())
        return records.select(
            *_RECORD_COLUMNS, F.lit(None).cast("bigint").alias("last_change_id")
        )


def write_adjustments(records: DataFrame, changes: DataFrame, output: str) -> DataFrame:
    """Write the adjustments needed to correct the posted debits, per invoice and account."""
    adjustments = find_adjustments(build_before_after_records(records, changes))
    with Store(records.sparkSession, output).commit(replace=True) as commit:
        return commit.write("adjustments", adjustments)


def build_before_after_records(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return eligible records, flagged as present before (``was_posted``) and/or after (``stands``) the changes."""
    latest_changes = materialize(get_latest_changes(changes))
    originals = records.join(
        latest_changes.select("record_id", "change_id"), "record_id", "left"
    ).select(
        *_RECORD_COLUMNS,
        F.lit(True).alias("was_posted"),
        F.isnull("change_id").alias("stands"),
    )
    upserts = latest_changes.filter(~F.col("is_delete")).select(
        *_RECORD_COLUMNS, F.lit(False).alias("was_posted"), F.lit(True).alias("stands")
    )
    return filter_eligible_records(originals.unionByName(upserts))


def find_adjustments(before_after_records: DataFrame) -> DataFrame:
    """Return the invoices and accounts whose debits changed, computing both totals in a single pass."""
    posted, corrected = (
        money_sum(-F.col("charge"), F.col(flag)) for flag in ("was_posted", "stands")
    )
    return (
        unpivot_charges(before_after_records)
        .groupBy("invoice_no", "account")
        .agg(posted.alias("posted"), corrected.alias("corrected"))
        .withColumn(
            "adjustment", (F.col("corrected") - F.col("posted")).cast(MONEY_SUM_TYPE)
        )
        .filter(F.col("adjustment") != 0)
    )
