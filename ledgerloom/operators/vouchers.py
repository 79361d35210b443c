"""Post billing records as balanced vouchers with gap-free serial numbers.

Debits are ordered by invoice, employee and input order. Each invoice is split into vouchers that fit
the ledger's line limit, and each voucher gets one balancing credit. All numbering and aggregation runs
on records, before they are exploded into lines, and within slices of the posting order (see ``ordering``),
so neither a very large invoice nor the global serial sequence is processed by a single task. Lines are never
shuffled: when a voucher spans a slice boundary, only the sum of its later debits is joined back to its credit.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.billing import AMOUNTS
from ledgerloom.functions.money import MONEY_TYPE, from_cents, money_sum
from ledgerloom.operators.cleaning import (
    debit_count,
    filter_eligible_records,
    is_postable,
    unpivot_charges,
)
from ledgerloom.operators.ordering import (
    SLICE,
    SlicedRows,
    add_carry,
    preceding_rows_window,
    preceding_slices_window,
    top_n_per_group,
    assign_range_slices,
)
from ledgerloom.rules import ENGINE_RULES, PostingRules
from ledgerloom.session import materialize
from ledgerloom.template import CREDIT_ACCOUNT, CREDIT_KEY, DEBIT_KEY, LINE_COLUMNS


@dataclass(frozen=True)
class Posting:
    """The result of one posting run, or of multiple runs keyed by the ``run_by`` columns.

    Attributes:
        sliced: the records, tagged with their slice of the posting order.
        carries: each slice's offsets from the preceding slices, if runs span slices.
        part_no: the output part expression passed to ``dealt_by``, if any.

    See ``assign_debit_lines`` for the other attributes.
    """

    sliced: SlicedRows
    carries: DataFrame | None
    order_by: Sequence[str]
    record_key: str
    max_debits: int
    as_debits: Callable[[DataFrame], DataFrame]
    share_amount: Column | str
    part_no: Column | None = None

    @property
    def run_by(self) -> Sequence[str]:
        return self.sliced.group_by

    @property
    def debits(self) -> DataFrame:
        """One row per debit, with its cleaned record's columns, its line columns and its position.

        The position columns are ``serial_no``, ``line_no``, ``batch_no``, ``invoice_line_no`` and ``run_line_no``.
        """
        return self._of_own_parts(
            self.as_debits(self._numbered()).withColumns(
                _debit_position(self.max_debits)
            )
        )

    def vouchers(self, *extra_aggregates: Column) -> DataFrame:
        """Return one row per voucher with its invoice, ``ic_code``, ``debit_lines`` and ``credit``."""
        ic_code = F.col("invoice_ic_code").alias("ic_code")
        return self.debits.groupBy(
            *self.run_by, "serial_no", "invoice_no", "batch_no", ic_code
        ).agg(
            F.count("*").alias("debit_lines"),
            from_cents(-F.sum("cents")).alias("credit"),
            *extra_aggregates,
        )

    def lines(self, keep: Sequence[str] = (), reused: bool = False) -> DataFrame:
        """Return all lines, with each run in upload order across partitions. Debits include their source record key.

        Args:
            keep: record columns to retain. They must be constant within a run, such as its settings.
            reused: eagerly materialize the numbered and summed records, so each use only has to explode them.
        """
        lines = self.with_credits(F.col("invoice_ic_code"), reused)
        return lines.select(
            *self.run_by, "serial_no", "line_no", *LINE_COLUMNS, *keep, self.record_key
        )

    def dealt_by(self, part_no: Column) -> "Posting":
        """Return this posting with slice boundaries realigned so vouchers with the same ``part_no`` share a slice.

        Each part is assigned to the slice it starts in, reusing the shuffle that numbering already requires. If it ends
        mid-invoice, that invoice's records in the slice are copied to both slices, and each keeps its parts' debits.

        Args:
            part_no: a non-decreasing expression that depends only on ``serial_no``.
        """
        if not self.sliced.cuts_groups:
            return self
        slice_keys = [SLICE, *self.run_by]
        rows = self.sliced.rows
        boundary_parts = F.broadcast(materialize(self._cut_parts(part_no)))
        is_retained = F.isnull("cut_part") | (
            F.col("invoice_no") >= F.col("first_kept.invoice_no")
        )
        is_reassigned = F.col("is_sent")
        realigned_rows = (
            rows.join(boundary_parts, slice_keys, "left")
            .withColumn("is_sent", F.explode(F.lit([False, True])))
            .filter(
                F.when(
                    is_reassigned, F.col("invoice_no") <= F.col("last_sent")
                ).otherwise(is_retained)
            )
            .withColumn(
                SLICE, F.when(is_reassigned, F.col("begins_in")).otherwise(F.col(SLICE))
            )
            .select(*rows.columns, "is_sent", "cut_part")
        )
        offsets = self.carries.join(boundary_parts, slice_keys, "left").select(
            *slice_keys,
            "open_invoice",
            *[
                F.coalesce(f"first_kept.{name}", name).alias(name)
                for name in ("run_lines", "run_vouchers")
            ],
        )
        invoice_keys = [*slice_keys, "invoice_no"]
        # Break ties on all columns: slices that share an invoice must number it identically, even with duplicate keys.
        order_by = [
            name
            for name in dict.fromkeys([*self.order_by, *rows.columns])
            if name not in invoice_keys
        ]
        sliced = replace(self.sliced, rows=realigned_rows)
        return replace(
            self, sliced=sliced, carries=offsets, order_by=order_by, part_no=part_no
        )

    def with_credits(self, ic_code: Column, reused: bool = False) -> DataFrame:
        """Return the debits with each voucher's balancing credit prepended as line 0. See ``lines`` for ``reused``.

        A credit copies the voucher's first debit, except for the line-specific columns and the record key.
        """
        shares = materialize(self._summed_shares()) if reused else self._summed_shares()
        line_no = _line_no(F.col("debits_before"))
        debits = (
            self.as_debits(shares)
            .filter(line_no.between(1, self.max_debits))
            .withColumn("line_no", line_no)
        )
        credit_values = {
            "line_no": 0,
            "posting_key": CREDIT_KEY,
            "account": CREDIT_ACCOUNT,
            "amount": -F.col("debited").cast(debits.schema["amount"].dataType),
            "ref_key_1": ic_code,
            **dict.fromkeys(["ref_key_2", "ref_key_3", self.record_key]),
        }
        credit_flags = F.expr("if(line_no = 1, array(true, false), array(false))")
        is_credit = F.col("is_credit")
        return debits.withColumn(
            "is_credit", F.explode_outer(credit_flags)
        ).withColumns(
            {
                name: F.when(is_credit, value).otherwise(F.col(name))
                for name, value in credit_values.items()
            }
        )

    def stray_debits(self) -> DataFrame:
        """Return the few debits in a later slice than their voucher's first debit. Requires runs that span slices."""
        max_debits = self.max_debits
        invoice_keys = [*self.run_by, "invoice_no"]
        open_invoices = self.carries.select(
            SLICE, *self.run_by, "open_invoice.*"
        ).filter(F.col("lines") % max_debits > 0)
        open_invoices = F.broadcast(
            open_invoices.withColumnRenamed("ic_code", "invoice_ic_code")
        )
        continuation_rows = self.sliced.rows.filter(F.col("debit_count") > 0).join(
            open_invoices, [SLICE, *invoice_keys]
        )
        leading = top_n_per_group(
            continuation_rows,
            max_debits,
            "place_in_slice",
            [SLICE, *invoice_keys],
            self.order_by,
        )
        debits_in_slice = F.sum("debit_count").over(
            preceding_rows_window(invoice_keys, self.order_by)
        )
        leading = leading.withColumn(
            "invoice_lines_before", add_carry(F.col("lines"), debits_in_slice)
        )
        leading = self.as_debits(leading).withColumn(
            "batch_no", _debit_position(max_debits)["batch_no"]
        )
        return leading.filter(
            F.col("batch_no") == vouchers_needed(F.col("lines"), max_debits)
        )

    def _numbered(self) -> DataFrame:
        return _number_records(
            self.sliced, self.carries, self.order_by, self.max_debits
        )

    def _summed_shares(self) -> DataFrame:
        """Return one row per record and voucher it has debits in, with the voucher's debit total as ``debited``."""
        shares = self._of_own_parts(
            _split_by_voucher(self._numbered(), self.max_debits)
        )
        voucher_window = Window.partitionBy(SLICE, *self.run_by, "serial_no").orderBy(
            "voucher_lines_before"
        )
        unbounded_window = voucher_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        shares = shares.withColumn(
            "debited", F.sum(self.share_amount).over(unbounded_window)
        )
        if self.sliced.cuts_groups and self.part_no is None:
            # At most one voucher spans each slice boundary, so these totals are small enough to broadcast.
            voucher_keys = [*self.run_by, "invoice_no", "batch_no"]
            cross_slice_totals = (
                self.stray_debits()
                .groupBy(*voucher_keys)
                .agg(F.sum("amount").alias("stray"))
            )
            shares = shares.join(F.broadcast(cross_slice_totals), voucher_keys, "left")
            shares = shares.withColumn(
                "debited", F.coalesce(F.col("debited") + F.col("stray"), "debited")
            )
        added_columns = [
            "invoice_ic_code",
            "serial_no",
            "voucher_lines_before",
            "debited",
        ]
        return shares.select(
            *dict.fromkeys([*self.sliced.rows.columns, *added_columns])
        )

    def _cut_parts(self, part_no: Column) -> DataFrame:
        """Return one row per slice that starts mid-part, with the part (``cut_part``) and the slice it ``begins_in``.

        ``last_sent`` is the slice's last invoice in that part. ``first_kept`` is the first invoice extending past it,
        if any, with the preceding run totals. Both are computed from invoice sizes, without shuffling any records.
        """
        slice_keys = [SLICE, *self.run_by]
        max_debits = self.max_debits
        sizes = self.sliced.rows.groupBy(*slice_keys, "invoice_no").agg(
            F.sum("debit_count").alias("debit_count")
        )
        sliced_invoices = replace(
            self.sliced, rows=sizes.withColumn("ic_code", F.lit(""))
        )
        invoices = _number_records(sliced_invoices, self.carries, [], max_debits)
        line_offset = F.col("invoice_lines_before")
        serials_before = F.col("serials_before")
        # Use the next debit's position as the end, so records with no debits are also assigned to a part.
        for name, line_count in {
            "first_part": line_offset,
            "last_part": line_offset + F.col("debit_count"),
        }.items():
            serial_no = serials_before + vouchers_needed(line_count + 1, max_debits)
            invoices = invoices.withColumn("serial_no", serial_no).withColumn(
                name, part_no
            )

        run_vouchers = (
            serials_before + vouchers_needed(line_offset, max_debits)
        ).alias("run_vouchers")
        invoice_start = F.struct(
            "invoice_no", F.col("run_lines_before").alias("run_lines"), run_vouchers
        )
        boundary_part = F.col("cut_part")
        last_part = F.col("last_part")
        slices = (
            invoices.withColumn(
                "cut_part", F.min("first_part").over(Window.partitionBy(*slice_keys))
            )
            .groupBy(*slice_keys, boundary_part)
            .agg(
                F.max(
                    F.when(F.col("first_part") == boundary_part, F.col("invoice_no"))
                ).alias("last_sent"),
                F.min(F.when(last_part > boundary_part, invoice_start)).alias(
                    "first_kept"
                ),
                F.max(last_part).alias("last_part"),
            )
        )
        # Find the earliest preceding slice that reaches the part spanning this boundary.
        start_slice = F.max_by(
            F.struct(SLICE, last_part), F.struct(last_part, -F.col(SLICE))
        )
        return (
            slices.withColumn(
                "opener", start_slice.over(preceding_slices_window(self.run_by))
            )
            .filter(F.col("opener.last_part") == boundary_part)
            .select(
                *slice_keys,
                boundary_part,
                F.col("opener")[SLICE].alias("begins_in"),
                "last_sent",
                "first_kept",
            )
        )

    def _of_own_parts(self, rows: DataFrame) -> DataFrame:
        """Drop rows whose part ``dealt_by`` assigned to another slice. Requires a ``serial_no`` column."""
        if self.part_no is None:
            return rows
        return rows.filter(
            self.part_no.eqNullSafe(F.col("cut_part")) == F.col("is_sent")
        )


def post(
    records: DataFrame,
    rules: PostingRules = ENGINE_RULES,
    run_by: Sequence[str] = (),
    record_key: str = "record_id",
) -> Posting:
    """Clean, filter and post billing records.

    Args:
        records: the nine fields, the six amounts, ``record_key`` and the ``run_by`` columns.
        run_by: non-null columns that identify a run; each run's serial numbers start at 1.
        record_key: identifies a record within its run and defines the input order.
    """
    return post_eligible(
        filter_eligible_records(records, rules),
        rules,
        run_by,
        record_key,
        superset=records,
    )


def post_eligible(
    eligible_records: DataFrame,
    rules: PostingRules,
    run_by: Sequence[str],
    record_key: str,
    superset: DataFrame | int | None = None,
) -> Posting:
    """Like ``post``, for already cleaned and filtered records. See ``assign_range_slices`` for ``superset``."""

    def explode_debits(records: DataFrame) -> DataFrame:
        charges = unpivot_charges(
            records.withColumn("posted_bits", _posted_bitmask(rules)), rules
        )
        return charges.withColumns(_debit_columns(rules)).withColumn(
            "amount", from_cents(F.col("cents"))
        )

    counted = eligible_records.withColumn("debit_count", debit_count(rules))
    order_by = [rules.sort_field, record_key]
    return assign_debit_lines(
        counted,
        run_by,
        order_by,
        rules.max_debits,
        explode_debits,
        superset,
        _share_amount(rules),
    )


@cache
def _posted_bitmask(rules: PostingRules) -> Column:
    """Return a bitmask of a record's postable amounts, with the first amount in the least significant bit."""
    return sum(
        F.when(is_postable(F.col(name), rules), 1 << bit).otherwise(0)
        for bit, name in enumerate(AMOUNTS)
    )


@cache
def _debit_columns(rules: PostingRules) -> dict[str, Column]:
    debits_before = F.expr("bit_count(posted_bits & (shiftleft(1, amount_no) - 1))")
    return {
        "debits_before": debits_before,
        "posting_key": F.lit(DEBIT_KEY),
        "cents": F.col("charge_cents") * _debit_sign(F.col("source_amount"), rules),
        "ref_key_1": F.col("ic_code" if rules.own_ic_code else "invoice_ic_code"),
        "ref_key_2": F.col("cap_center_ref"),
        "ref_key_3": F.col("emp_no_ref"),
    }


def _debit_sign(amount: Column, rules: PostingRules) -> Column | int:
    return -F.signum(amount).cast("int") if rules.keep_sign else -1


@cache
def _share_amount(rules: PostingRules) -> Column:
    """Return the sum of a cleaned record's debits within one voucher."""
    cents, debits_before = F.lit(0), F.lit(0)
    for amount in map(F.col, AMOUNTS):
        is_posted = is_postable(amount, rules)
        in_voucher = is_posted & _line_no(debits_before).between(1, rules.max_debits)
        cents += F.when(
            in_voucher, rules.to_cents(F.abs(amount)) * _debit_sign(amount, rules)
        ).otherwise(0)
        debits_before += is_posted.cast("int")
    return from_cents(cents)


def vouchers_needed(
    debit_lines: Column, max_debits: int = ENGINE_RULES.max_debits
) -> Column:
    return F.ceil(debit_lines / max_debits)


def first_record(order_by: Sequence[str] = ("workday_id", "record_id")) -> Column:
    """Return an aggregate for the first record's sort key and ``ic_code``, whether or not it has debits."""
    return F.min(F.struct(*order_by, "ic_code"))


def assign_debit_lines(
    records: DataFrame,
    run_by: Sequence[str],
    order_by: Sequence[str],
    max_debits: int,
    as_debits: Callable[[DataFrame], DataFrame],
    superset: DataFrame | int | None = None,
    share_amount: Column | str = "amount",
) -> Posting:
    """Assign each debit a voucher and line number. Requires ``invoice_no``, ``ic_code`` and ``debit_count`` columns.

    Args:
        order_by: sort columns for the records within an invoice. The last one must be the record key.
        as_debits: explodes records, which already have ``invoice_ic_code``, into one row per debit with its
            ``amount`` and its index within the record (``debits_before``), in index order.
        share_amount: the sum of a record's debits within one voucher, starting at the offset
            ``voucher_lines_before``. The default assumes one debit per record.
    """
    sliced = assign_range_slices(records, run_by, ["invoice_no", *order_by], superset)
    offsets = (
        materialize(_compute_slice_offsets(sliced.rows, run_by, order_by, max_debits))
        if sliced.cuts_groups
        else None
    )
    return Posting(
        sliced, offsets, order_by, order_by[-1], max_debits, as_debits, share_amount
    )


def _number_records(
    sliced: SlicedRows,
    offsets: DataFrame | None,
    order_by: Sequence[str],
    max_debits: int,
) -> DataFrame:
    """Shuffle records into their slices and add ``invoice_ic_code`` and their line and serial number offsets."""
    run_by = sliced.group_by
    shuffled = sliced.shuffled(lambda _: offsets)

    def get_open_invoice_field(name: str) -> Column:
        is_continuation = sliced.carry("open_invoice.invoice_no") == F.col("invoice_no")
        return F.when(is_continuation, sliced.carry(f"open_invoice.{name}"))

    invoice_window = preceding_rows_window([*run_by, "invoice_no"], order_by)
    debits_in_slice = F.sum("debit_count").over(invoice_window)
    local_ic_code = F.first("ic_code").over(
        invoice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_invoice_offsets = shuffled.withColumns(
        {
            "invoice_lines_before": add_carry(
                get_open_invoice_field("lines"), debits_in_slice
            ),
            "invoice_ic_code": F.coalesce(
                get_open_invoice_field("ic_code"), local_ic_code
            ),
        }
    )

    run_window = preceding_rows_window(run_by, ["invoice_no", *order_by])
    vouchers_before = add_carry(
        sliced.carry("run_vouchers"),
        F.sum(_vouchers_opened(max_debits)).over(run_window),
    )
    return with_invoice_offsets.withColumns(
        {
            "run_lines_before": add_carry(
                sliced.carry("run_lines"), F.sum("debit_count").over(run_window)
            ),
            "serials_before": vouchers_before
            - vouchers_needed(F.col("invoice_lines_before"), max_debits),
        }
    )


def _split_by_voucher(numbered: DataFrame, max_debits: int) -> DataFrame:
    """Explode each record into one row, called a *share*, per voucher it has debits in.

    ``voucher_lines_before`` is negative when the record's first debits belong to an earlier voucher.
    """
    line_offset = F.col("invoice_lines_before")
    count = F.col("debit_count")
    batch_no = F.col("batch_no")
    batches = F.sequence(
        vouchers_needed(line_offset + 1, max_debits),
        vouchers_needed(line_offset + count, max_debits),
    )
    position_columns = {
        "serial_no": F.col("serials_before") + batch_no,
        "voucher_lines_before": (line_offset - (batch_no - 1) * max_debits).cast("int"),
    }
    return (
        numbered.filter(count > 0)
        .withColumn("batch_no", F.explode(batches))
        .withColumns(position_columns)
    )


def _line_no(debits_before: Column) -> Column:
    """Return a debit's line number within a share's voucher. It is out of range for debits of other vouchers."""
    return F.col("voucher_lines_before") + debits_before + 1


def _vouchers_opened(max_debits: int) -> Column:
    """Count the vouchers that start within the ``debit_count`` debits following ``invoice_lines_before``."""
    line_offset = F.col("invoice_lines_before")
    return vouchers_needed(
        line_offset + F.col("debit_count"), max_debits
    ) - vouchers_needed(line_offset, max_debits)


def _compute_slice_offsets(
    sliced: DataFrame, run_by: Sequence[str], order_by: Sequence[str], max_debits: int
) -> DataFrame:
    """Return the preceding run totals and the invoice spanning the boundary for each slice that starts mid-run."""
    invoice_keys = [*run_by, "invoice_no"]
    invoice_window = preceding_slices_window(invoice_keys)
    run_window = preceding_slices_window(run_by)
    line_offset = F.sum("debit_count").over(invoice_window)
    open_invoice = F.struct(
        "invoice_no",
        line_offset.alias("lines"),
        F.first("ic_code").over(invoice_window).alias("ic_code"),
    )
    invoice_subtotals = (
        sliced.groupBy(SLICE, *invoice_keys)
        .agg(
            F.sum("debit_count").alias("debit_count"),
            first_record(order_by)["ic_code"].alias("ic_code"),
        )
        .withColumn("open_invoice", F.when(line_offset.isNotNull(), open_invoice))
        .withColumn("invoice_lines_before", F.coalesce("open_invoice.lines", F.lit(0)))
    )
    run_subtotals = invoice_subtotals.groupBy(SLICE, *run_by).agg(
        F.sum("debit_count").alias("lines"),
        F.sum(_vouchers_opened(max_debits)).alias("vouchers"),
        F.max("open_invoice").alias("open_invoice"),
    )
    return run_subtotals.select(
        SLICE,
        *run_by,
        "open_invoice",
        F.sum("lines").over(run_window).alias("run_lines"),
        F.sum("vouchers").over(run_window).alias("run_vouchers"),
    ).filter(F.isnotnull("run_lines"))


@cache
def _debit_position(max_debits: int) -> dict[str, Column]:
    """Return a debit's position columns, computed from its record's line and serial number offsets."""
    debits_before = F.col("debits_before")
    index = F.col("invoice_lines_before") + debits_before
    batch_no = F.floor(index / max_debits) + 1
    return {
        "invoice_line_no": index + 1,
        "run_line_no": F.col("run_lines_before") + debits_before + 1,
        "batch_no": batch_no,
        "serial_no": F.col("serials_before") + batch_no,
        "line_no": (index % max_debits + 1).cast("int"),
    }


def summarize_vouchers(
    lines: DataFrame, run_by: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Aggregate stored lines to one row per voucher, taking ``ic_code`` and ``credit`` from its credit line."""
    is_credit = F.col("posting_key") == CREDIT_KEY
    return lines.groupBy(*run_by, "serial_no", "invoice_no").agg(
        F.max(F.when(is_credit, F.col("ref_key_1"))).alias("ic_code"),
        F.count_if(~is_credit).alias("debit_lines"),
        money_sum("amount", where=is_credit, as_type=MONEY_TYPE).alias("credit"),
        *extra_aggregates,
    )
