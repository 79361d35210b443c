"""The ledger's upload template: its 37 columns, its header rows and the limits it enforces."""

from collections.abc import Mapping
from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Posting keys, the account for the balancing credit, and the ledger's per-voucher limits.
CREDIT_KEY = "40"
DEBIT_KEY = "50"
CREDIT_ACCOUNT = 500003
MAX_VOUCHER_LINES = 999
BALANCE_TOLERANCE = Decimal("0.05")

UPLOAD_SHEET_NAME = "JV"
HEADER_ROW_KINDS = ("label", "blank", "captions")
HEADER_ROW_COUNT = len(HEADER_ROW_KINDS)
LABEL_STYLES = ("engine", "script")

# The template's columns in order, with their captions spelled as the ledger expects them.
CAPTIONS = {
    "serial_no": "Reference",
    "document_date": "Document Date",
    "doc_type": "Document Type",
    "company_code": "Company Code",
    "posting_date": "Posting Date",
    "invoice_no": "Reference.1",
    "header_text": "Document Header Text",
    "currency": "Currency",
    "exchange_rate": "Exchange rate",
    "amount": "Amount",
    "posting_key": "Posting Key",
    "account": "Account",
    "special_gl_ind": "Special G/L ind.",
    "cost_center": "Cost Center",
    "internal_order": "Internal Order",
    "profit_center": "Profit Center",
    "business_area": "Business Area",
    "assignment_no": "Assignment Number (20)",
    "item_text": "Item Text (50)",
    "ref_key_1": "Ref Key 1",
    "ref_key_2": "Ref Key 2",
    "ref_key_3": "Ref Key 3 (20)",
    "material": "Material",
    "trading_partner": "Trading Partner",
    "tax_code": "Tax Code",
    "wt_code": "Withholding tax code",
    "wt_base_amount": "Withholding tax base amount in document currency",
    "customer_no": "Customer",
    "contracts": "Contracts",
    "revenue_period": "Revenue Period",
    "core_consultant": "Core Consultant",
    "revenue_month": "Revenue Month",
    "reversal_date": "Reversal Date",
    "ledger": "LEDGER",
    "wt_code1": "WT CODE1",
    "wt_amount": "WT Amount",
    "receipt_date": "Inovice Receipt Date",
}
TEMPLATE_COLUMNS = tuple(CAPTIONS)

# Data types of the non-string columns.
NUMERIC_TYPES = {
    "serial_no": "bigint",
    "company_code": "int",
    "amount": "decimal(18,2)",
    "account": "int",
}

# Maximum string lengths that the ledger accepts, as stated in the captions.
MAX_LENGTHS = {"assignment_no": 20, "item_text": 50, "ref_key_3": 20}

LINE_COLUMNS = (
    "invoice_no",
    "posting_key",
    "account",
    "amount",
    "ref_key_1",
    "ref_key_2",
    "ref_key_3",
)
SETTING_COLUMNS = (
    "posting_date",
    "doc_type",
    "company_code",
    "currency",
    "header_text",
    "cost_center",
    "profit_center",
)

# Maps each populated template column to its source line or setting column. All others are left empty.
SOURCE_COLUMN_MAP = {
    **{name: name for name in ("serial_no", *LINE_COLUMNS, *SETTING_COLUMNS)},
    "document_date": "posting_date",
    "assignment_no": "invoice_no",
    "item_text": "header_text",
    "receipt_date": "posting_date",
}

# Static text for the label row, spelled to match the uploads that the ledger team is used to.
_LABELS = {
    "serial_no": "Unique S.No.",
    "invoice_no": "Invoice No.",
    "amount": "Amount",
    "posting_key": "Based on the formula",
    "account": "GL Codes",
    "cost_center": "Standard",
    "profit_center": "Standard",
    "ref_key_1": "IC Code",
    "ref_key_2": "Capablity Center",
    "ref_key_3": "EmpNo.",
}
_SETTINGS_IN_LABEL_ROW = ("posting_date", "doc_type", "company_code", "header_text")
_LABELS_BY_STYLE = {
    "engine": _LABELS,
    "script": {**_LABELS, "posting_date": "End of Month date", "doc_type": "SA"},
}


@cache
def template_columns() -> tuple[Column, ...]:
    """Return the 37 template column expressions for voucher lines that include their run settings."""
    null_string = F.lit(None).cast("string")
    return tuple(
        (
            F.col(SOURCE_COLUMN_MAP[name]) if name in SOURCE_COLUMN_MAP else null_string
        ).alias(name)
        for name in CAPTIONS
    )


def build_header_cells[T](
    label_style: str, settings: Mapping[str, T]
) -> list[Mapping[str, T | str]]:
    """Return the populated cells of the label, blank and caption rows, keyed by template column.

    Each label is either static text or one of the run's ``settings``, which may be values or columns.
    """
    labels = {
        name: settings[name] for name in _SETTINGS_IN_LABEL_ROW
    } | _LABELS_BY_STYLE[label_style]
    return [
        {
            name: labels[source]
            for name, source in SOURCE_COLUMN_MAP.items()
            if source in labels
        },
        {},
        CAPTIONS,
    ]
