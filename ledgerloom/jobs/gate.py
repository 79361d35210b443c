"""Validation checks applied to every run before an upload is written."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.operators.checks import is_invalid_voucher, voucher_checks
from ledgerloom.operators.vouchers import summarize_vouchers
from ledgerloom.session import new_work_dir

log = logging.getLogger(__name__)

_MAX_FAILURES_SHOWN = 10


class EmptyRunError(ValueError):
    """No billing record produced a voucher line."""


class FaultyVouchersError(ValueError):
    """Some vouchers are unbalanced or too long, so the ledger would reject the upload."""


def validate_vouchers(lines: DataFrame, run_keys: Sequence[str] = ()) -> DataFrame:
    """Return each voucher's invoice, ic_code and credit, with the results of the ledger's validation checks."""
    return summarize_vouchers(lines, run_keys, *voucher_checks())


def report_invalid_vouchers(vouchers: DataFrame, strict: bool = True) -> None:
    """Write any invalid vouchers to Parquet and report the path: raise if ``strict``, otherwise log a warning."""
    invalid_vouchers = vouchers.filter(is_invalid_voucher())
    if examples := [
        voucher.asDict() for voucher in invalid_vouchers.take(_MAX_FAILURES_SHOWN)
    ]:
        path = new_work_dir(vouchers.sparkSession, "faulty-vouchers")
        invalid_vouchers.write.parquet(path)
        message = f"{invalid_vouchers.count()} vouchers are unbalanced or too long, all listed in {path}, among them {examples}"
        if strict:
            raise FaultyVouchersError(message)
        log.warning(message)
