"""DuckDB reference queries for ``sheets``."""

from ledgerloom.billing import (
    ACCOUNTS,
    AMOUNT_POSITIONS,
    AMOUNTS,
    EXTRACT_POSITIONS,
    FIELD_POSITIONS,
)
from ledgerloom.plans.terms_sql import (
    ENGINE_FILTER,
    SHEET_AMOUNTS,
    SHEET_CTES,
    cell_at,
    derived,
    engine_charges_ctes,
    comma_join,
    number_at,
    try_parse_number,
    rounded,
    strip,
    clean_cell_text,
    total,
    null_if_missing,
)
from ledgerloom.template import CAPTIONS

_STANDARD_FIELDS = comma_join(
    f"{clean_cell_text(cell_at(position))} AS {field}"
    for field, position in FIELD_POSITIONS.items()
)
_STATED_AMOUNTS = [number_at(position) for position in AMOUNT_POSITIONS.values()]
_CODE_SETTINGS = ("currency", "doc_type", "cost_center", "profit_center")

CLEAN_SHEET_ROWS = f"""WITH {SHEET_CTES}
SELECT workbook_id, row_no, (row_number() OVER (PARTITION BY workbook_id ORDER BY row_no) - 1)::INT AS data_row_no,
       [{clean_cell_text(cell_at("i"))} FOR i IN range(width)] AS cell_texts,
       len([i FOR i IN range(width) IF {null_if_missing(cell_at("i"))} IS NULL])::INT AS missing_cells,
       len([c FOR c IN cells IF {null_if_missing("c")} <> {strip("c")}])::INT AS padded_cells
FROM data"""

PROMOTE_SHEET_HEADERS = f"""WITH {SHEET_CTES}
SELECT workbook_id, row_no, column_no, caption, cell AS cell_value
FROM data_cells JOIN columns USING (workbook_id, column_no) WHERE {null_if_missing("cell")} IS NOT NULL"""

POSITIONAL_EXTRACT = f"""WITH {SHEET_CTES}
SELECT workbook_id, row_no,
       {comma_join(f"{null_if_missing(cell_at(position))} AS {name}" for name, position in EXTRACT_POSITIONS.items())}
FROM data WHERE width >= 91"""

LAYOUT_DISPATCH = """
SELECT workbook_id, coalesce(max(len(cells)), 0)::INT AS width, count(*) FILTER (row_no > 2) AS data_rows,
       CASE WHEN count(row_no) = 0 THEN 'no_sheet' WHEN NOT bool_or(row_no = 2) THEN 'no_header'
            WHEN width < 85 THEN 'needs_mapping' WHEN width = 85 THEN 'derived'
            WHEN width <= 90 THEN 'incomplete' ELSE 'direct' END AS layout
FROM workbooks FULL JOIN sheet_rows USING (workbook_id) GROUP BY workbook_id"""

DERIVED_GL_AMOUNTS = f"""WITH {SHEET_CTES}
SELECT workbook_id, row_no, {comma_join(f"{derived(name)} AS {name}" for name in AMOUNTS)} FROM data"""

SHEET_BILLING_RECORDS = f"""WITH {SHEET_CTES},
named AS (
    SELECT workbook_id, row_no, if(width = 85, 'derived', 'direct') AS amount_source,
           {_STANDARD_FIELDS}, {SHEET_AMOUNTS}
    FROM data WHERE width = 85 OR width >= 91)
SELECT * FROM named WHERE amount_source = 'direct'
UNION ALL
SELECT * REPLACE ('Billed' AS billed_status, workday_id AS emp_no_ref, cap_center AS cap_center_ref)
FROM named WHERE amount_source = 'derived'"""

RUN_SETTINGS = f"""WITH
typed AS (
    SELECT * EXCLUDE (company_code), coalesce(month_label, 'Feb''26') AS label,
           {strip("coalesce(company_code, '6000')")} AS code
    FROM workbooks)
SELECT workbook_id, if(regexp_full_match(code, '[+-]?[0-9]{{1,9}}'), 'ok', 'bad_company_code') AS status,
       coalesce(month_end_date, '28022026') AS posting_date, coalesce(doc_type, 'SA') AS doc_type,
       if(status = 'ok', try_cast(code AS INT), NULL) AS company_code, coalesce(currency, 'INR') AS currency,
       'Revenue Reclass ' || label AS header_text, coalesce(cost_center, '682490C510') AS cost_center,
       coalesce(profit_center, '682490C5') AS profit_center,
       replace(replace(label, '''', ''), ' ', '_') AS file_label, replace(label, '''', '') AS script_file_label
FROM typed"""

VALID_RUN_SETTINGS = f"(SELECT * FROM ({RUN_SETTINGS}) WHERE status = 'ok')"

RUN_SETTING_FAULTS = f"""WITH
dated AS (
    SELECT *, if(regexp_full_match(posting_date, '[0-9]{{8}}') AND posting_date[5:] >= '1900',
                 try_strptime(posting_date, '%d%m%Y')::DATE, NULL) AS day
    FROM ({RUN_SETTINGS})),
judged AS (
    SELECT workbook_id,
           unnest([nullif(status, 'ok'), if(day IS NULL, 'bad_posting_date', NULL),
                   if(day <> last_day(day), 'not_month_end', NULL),
                   if(header_text <> strftime(day, 'Revenue Reclass %b''%y'), 'label_mismatch', NULL),
                   if(length(header_text) > 50, 'long_label', NULL),
                   {comma_join(f"if({strip(name)} = '', 'blank_{name}', NULL)" for name in _CODE_SETTINGS)}]) AS fault,
           posting_date, header_text
    FROM dated)
SELECT * FROM judged WHERE fault IS NOT NULL"""

UPLOAD_HEADER_ROWS = f"""WITH
styled AS (SELECT *, unnest(['engine', 'script']) AS label_style FROM {VALID_RUN_SETTINGS}),
worded AS (
    SELECT *, if(label_style = 'script', 'End of Month date', posting_date) AS dated,
           if(label_style = 'script', 'SA', doc_type) AS typed
    FROM styled)
SELECT workbook_id, label_style, unnest([1, 2, 3]) AS sheet_row,
       unnest([
           ['Unique S.No.', dated, typed, company_code::VARCHAR, dated, 'Invoice No.', header_text, NULL, NULL,
            'Amount', 'Based on the formula', 'GL Codes', NULL, 'Standard', NULL, 'Standard', NULL, 'Invoice No.',
            header_text, 'IC Code', 'Capablity Center', 'EmpNo.'] || [NULL::VARCHAR FOR i IN range(14)] || [dated],
           [NULL::VARCHAR FOR i IN range(37)],
           [{comma_join(map(repr, CAPTIONS.values()))}]
       ]) AS cells
FROM worded"""

UNREADABLE_AMOUNT_CELLS = f"""WITH {SHEET_CTES},
read AS (SELECT *, {try_parse_number("cell")} AS number FROM data_cells WHERE cell_text <> '')
SELECT workbook_id, row_no, column_no, cell AS raw_value, if(number IS NULL, 'not_numeral', 'too_large') AS reason
FROM read
WHERE (number IS NULL OR abs(number) >= 1e13)
  AND (width >= 91 AND column_no BETWEEN 85 AND 90
       OR width <= 85 AND (column_no IN (14, 25, 26, 30, 34, 35, 36) OR column_no BETWEEN 16 AND 23))"""

STATED_VS_DERIVED_AMOUNTS = f"""WITH {SHEET_CTES},
pairs AS (
    SELECT workbook_id, row_no, unnest([{comma_join(ACCOUNTS)}]) AS account, unnest([{comma_join(_STATED_AMOUNTS)}]) AS written,
           unnest([{comma_join(map(derived, AMOUNTS))}]) AS summed
    FROM data WHERE width >= 91)
SELECT workbook_id, row_no, account, {rounded("written")} AS stated, {rounded("summed")} AS derived,
       (stated - derived)::DECIMAL(18,2) AS diff
FROM pairs WHERE abs(diff) > 0.05"""

TOTAL_BILLABLE_TIE_OUT = f"""WITH {SHEET_CTES},
named AS (
    SELECT workbook_id, {_STANDARD_FIELDS}, {rounded(number_at(37))} AS stated,
           {" + ".join(map(rounded, _STATED_AMOUNTS))} AS ledger
    FROM data WHERE width >= 91)
SELECT workbook_id, invoice_no, count(*) AS row_count, {total("stated")} AS stated_total,
       {total("ledger")} AS ledger_total, {total("stated - ledger")} AS diff,
       count(*) FILTER (abs(stated - ledger) > 0.05) AS rows_off
FROM named WHERE {ENGINE_FILTER} GROUP BY ALL"""

RESUBMISSION_DIFF = f"""WITH
records AS (SELECT * FROM ({SHEET_BILLING_RECORDS}) JOIN {VALID_RUN_SETTINGS} USING (workbook_id)),
{engine_charges_ctes("records")},
versions AS (
    SELECT workbook_id AS later,
           lag(workbook_id) OVER (PARTITION BY folder, file_label ORDER BY received_at, workbook_id) AS earlier
    FROM (SELECT DISTINCT workbook_id, file_label FROM charges) JOIN workbooks USING (workbook_id)
    QUALIFY earlier IS NOT NULL),
sides AS (SELECT *, unnest([later, earlier]) AS workbook_id FROM versions)
SELECT later AS workbook_id, workday_id, earlier AS previous_workbook_id,
       {total("charge", "sides.workbook_id = earlier")} AS old_charge,
       {total("charge", "sides.workbook_id = later")} AS new_charge,
       CASE WHEN old_charge = 0 THEN 'added' WHEN new_charge = 0 THEN 'removed' ELSE 'changed' END AS change_kind
FROM sides JOIN charges USING (workbook_id) GROUP BY later, workday_id, earlier HAVING old_charge <> new_charge"""
