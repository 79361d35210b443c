"""Run settings shared by every line of an upload."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_label
from ledgerloom.functions.text import stripped

HEADER_TEXT_PREFIX = "Revenue Reclass "
UPLOAD_NAME_PREFIX = "JV_Upload"


@dataclass(frozen=True)
class RunSettings:
    """Settings for a single run, also used as defaults for missing workbook settings.

    ``month_end_date`` is a DDMMYYYY string and is passed to the ledger unchanged.
    """

    month_label: str = "Feb'26"
    month_end_date: str = "28022026"
    company_code: int = 6000
    currency: str = "INR"
    doc_type: str = "SA"
    cost_center: str = "682490C510"
    profit_center: str = "682490C5"

    def __post_init__(self) -> None:
        if not isinstance(self.company_code, int) or abs(self.company_code) >= 10**9:
            raise ValueError(
                f"company_code must be an integer of up to nine digits: {self.company_code!r}"
            )

    def columns(self, **overrides: Column) -> dict[str, Column]:
        """Return the resolved settings keyed by column name. Non-null ``overrides`` take precedence."""
        values = {name: F.lit(str(value)) for name, value in asdict(self).items()}
        values |= {
            name: F.coalesce(value, values[name]) for name, value in overrides.items()
        }
        company_code = stripped(values["company_code"])
        plain_label = F.translate(values["month_label"], "'", "")
        return {
            "posting_date": values["month_end_date"],
            "doc_type": values["doc_type"],
            "company_code": F.when(
                company_code.rlike(r"\A[+-]?[0-9]{1,9}\z"), company_code.try_cast("int")
            ),
            "currency": values["currency"],
            "header_text": F.concat(F.lit(HEADER_TEXT_PREFIX), values["month_label"]),
            "cost_center": values["cost_center"],
            "profit_center": values["profit_center"],
            "file_label": F.translate(plain_label, " ", "_"),
            "script_file_label": plain_label,
        }


DEFAULT_SETTINGS = RunSettings()


def resolve_settings(
    workbooks: DataFrame, defaults: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace each workbook's raw settings with their resolved values and add a ``status`` column.

    Null or missing settings fall back to ``defaults``. The status is 'bad_company_code' if the
    company code is not a valid integer, otherwise 'ok'. All other columns pass through unchanged.
    """
    overrides = {
        name: F.col(name) for name in asdict(defaults) if name in workbooks.columns
    }
    resolved = defaults.columns(**overrides)
    return workbooks.select(
        *[name for name in workbooks.columns if name not in overrides],
        F.when(resolved["company_code"].isNull(), "bad_company_code")
        .otherwise("ok")
        .alias("status"),
        *[value.alias(name) for name, value in resolved.items()],
    )


def month_settings(
    month: Column, defaults: RunSettings = DEFAULT_SETTINGS
) -> dict[str, Column]:
    """Return settings with the label (e.g. Feb'26) and posting date derived from a billing month."""
    return defaults.columns(
        month_label=month_label(month),
        month_end_date=F.date_format(F.last_day(month), "ddMMyyyy"),
    )
