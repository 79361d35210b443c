"""Rule sets for converting billing records into voucher lines."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from ledgerloom.functions.money import cents_half_even, cents_half_up
from ledgerloom.template import MAX_VOUCHER_LINES


@dataclass(frozen=True)
class PostingRules:
    """Options that control posting. Use ``dataclasses.replace`` to derive custom rule sets.

    Attributes:
        derive_amounts: sum the component columns when a sheet lacks the amount columns; if false, reject the sheet.
        strip_amounts: strip amount cells like text fields before parsing them as numbers.
        missing_text: the fill value for missing text fields.
        blank_texts: values treated as a blank employee ID or invoice number.
        require_invoice: drop records without an invoice number; if false, group them into one invoice.
        employee_fallback: fall back to workday_id when emp_no_ref holds no employee number.
        sort_field: the field that orders records within an invoice.
        smallest_line: the minimum absolute amount, before rounding, that produces a line.
        to_cents: the function that rounds a non-negative amount to whole cents.
        keep_sign: post negative amounts as reversals; by default they are posted as charges.
        own_ic_code: use each record's own ic_code on its debits instead of the invoice's first ic_code.
        max_lines: the maximum number of lines per voucher, including the credit line.
        label_style: the format of an upload's label row and file name.
    """

    derive_amounts: bool = True
    strip_amounts: bool = False
    missing_text: str = ""
    blank_texts: tuple[str, ...] = ("",)
    require_invoice: bool = False
    employee_fallback: bool = False
    sort_field: str = "workday_id"
    smallest_line: float = 0.01
    to_cents: Callable[[Column], Column] = cents_half_up
    keep_sign: bool = False
    own_ic_code: bool = False
    max_lines: int = MAX_VOUCHER_LINES
    label_style: str = "engine"

    def __post_init__(self) -> None:
        if not 2 <= self.max_lines <= MAX_VOUCHER_LINES:
            raise ValueError(
                f"max_lines must be from 2 to {MAX_VOUCHER_LINES}, not {self.max_lines}"
            )

    @property
    def max_debits(self) -> int:
        return self.max_lines - 1

    @property
    def file_label(self) -> str:
        """The name of the resolved settings column used in upload file names."""
        return "script_file_label" if self.label_style == "script" else "file_label"


ENGINE_RULES = PostingRules()

SCRIPT_RULES = PostingRules(
    derive_amounts=False,
    strip_amounts=True,
    missing_text="nan",
    blank_texts=("", "nan", "None"),
    require_invoice=True,
    employee_fallback=True,
    sort_field="emp_no_ref",
    smallest_line=0.0,
    to_cents=cents_half_even,
    own_ic_code=True,
    label_style="script",
)

RULE_SETS = {"engine": ENGINE_RULES, "script": SCRIPT_RULES}
