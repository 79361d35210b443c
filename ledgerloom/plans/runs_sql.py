"""DuckDB reference queries for the ``runs`` queries that can be expressed in SQL."""

from ledgerloom.billing import (
    ACCOUNTS,
    AMOUNT_POSITIONS,
    AMOUNTS,
    FIELD_POSITIONS,
    FIELDS,
    REQUIRED_FIELDS,
)
from ledgerloom.plans.mapping_sql import RULE_BASED_MAPPING
from ledgerloom.plans.sheets_sql import (
    LAYOUT_DISPATCH,
    RUN_SETTINGS,
    VALID_RUN_SETTINGS,
    SHEET_BILLING_RECORDS,
)
from ledgerloom.plans.terms_sql import (
    SHEET_AMOUNTS,
    SHEET_CTES,
    cell_at,
    engine_charges_ctes,
    comma_join,
    try_parse_number,
    posted,
    script_charges_ctes,
    strip,
    clean_cell_text,
    total,
    sanitize_amount,
    null_if_missing,
)
from ledgerloom.plans.uploads_sql import REBUILD_FAULTY_UPLOADS
from ledgerloom.template import LINE_COLUMNS, SETTING_COLUMNS, TEMPLATE_COLUMNS

_POSTED_BY_WORKBOOK_CTES = posted("workbook_id", record_key="row_no")
_RECORD_COLUMNS = comma_join(["record_id", "billing_month", *FIELDS, *AMOUNTS])
_MAPPED_FIELDS = {field: clean_cell_text(cell_at(f"{field}_col")) for field in FIELDS}
_DEFAULT_TEMPLATE = {
    **{name: name for name in ("serial_no", *LINE_COLUMNS)},
    **dict.fromkeys(("document_date", "posting_date", "receipt_date"), "'28022026'"),
    **dict.fromkeys(("header_text", "item_text"), "'Revenue Reclass Feb''26'"),
    "doc_type": "'SA'",
    "company_code": "6000",
    "currency": "'INR'",
    "cost_center": "'682490C510'",
    "profit_center": "'682490C5'",
    "assignment_no": "invoice_no",
}

ENGINE_WORKBOOK_RUN = f"""WITH records AS ({SHEET_BILLING_RECORDS}), {engine_charges_ctes("records")}, {_POSTED_BY_WORKBOOK_CTES}
SELECT lines.*, {comma_join(SETTING_COLUMNS)} FROM lines JOIN {VALID_RUN_SETTINGS} USING (workbook_id)"""

SCRIPT_WORKBOOK_RUN = f"""WITH {SHEET_CTES},
records AS (
    SELECT workbook_id, row_no,
           {comma_join(f"{null_if_missing(cell_at(position))} AS {field}" for field, position in FIELD_POSITIONS.items())},
           {comma_join(f"{sanitize_amount(try_parse_number(clean_cell_text(cell_at(position))))} AS {name}" for name, position in AMOUNT_POSITIONS.items())}
    FROM data WHERE width >= 91),
{script_charges_ctes("records")}, {_POSTED_BY_WORKBOOK_CTES}
SELECT * FROM lines"""

SELF_MAPPED_WORKBOOK_RUN = f"""WITH {SHEET_CTES},
mappings AS (
    SELECT workbook_id, {comma_join(f"max(column_no) FILTER (field_name = '{name}') AS {name}_col" for name in FIELDS)}
    FROM ({RULE_BASED_MAPPING}) GROUP BY ALL),
records AS (
    SELECT workbook_id, row_no, {comma_join(f"{_MAPPED_FIELDS[field]} AS {field}" for field in REQUIRED_FIELDS)},
           if(width > 85, {_MAPPED_FIELDS["billed_status"]}, 'Billed') AS billed_status,
           if(width > 85, {_MAPPED_FIELDS["ic_code"]}, if(width > 80, {clean_cell_text(cell_at(80))}, 'UNKNOWN')) AS ic_code,
           if(width > 85, {_MAPPED_FIELDS["invoice_no"]}, {clean_cell_text(cell_at(82))}) AS invoice_no,
           if(width > 85, {_MAPPED_FIELDS["emp_no_ref"]}, workday_id) AS emp_no_ref,
           if(width > 85, {_MAPPED_FIELDS["cap_center_ref"]}, cap_center) AS cap_center_ref, {SHEET_AMOUNTS}
    FROM data JOIN mappings USING (workbook_id)
    WHERE width NOT BETWEEN 86 AND 90 AND {" AND ".join(f"{name}_col IS NOT NULL" for name in REQUIRED_FIELDS)}),
{engine_charges_ctes("records")}, {_POSTED_BY_WORKBOOK_CTES}
SELECT * EXCLUDE (batch_no) FROM vouchers"""

RERUN_REPLACES_UPLOAD = f"""
SELECT folder, file_label, serial_no, workbook_id, invoice_no, count(*) - 1 AS debit_lines,
       max(amount) FILTER (line_no = 0) AS credit
FROM ({ENGINE_WORKBOOK_RUN}) JOIN {VALID_RUN_SETTINGS} USING (workbook_id) JOIN workbooks USING (workbook_id)
GROUP BY folder, file_label, serial_no, workbook_id, invoice_no, received_at
QUALIFY rank() OVER (PARTITION BY folder, file_label ORDER BY received_at DESC, workbook_id DESC) = 1"""

RESUMABLE_WORKBOOK_BATCH = f"""
SELECT workbook_id,
       CASE WHEN settings.status <> 'ok' THEN settings.status WHEN layout NOT IN ('direct', 'derived') THEN layout
            WHEN count(line_no) = 0 THEN 'no_lines' ELSE 'posted' END AS status,
       count(DISTINCT serial_no) AS vouchers, count(line_no) AS line_count,
       {total("amount", "line_no = 0")} AS credit_total
FROM ({RUN_SETTINGS}) settings JOIN ({LAYOUT_DISPATCH}) USING (workbook_id)
LEFT JOIN ({ENGINE_WORKBOOK_RUN}) USING (workbook_id)
GROUP BY workbook_id, settings.status, layout"""

CONSOLIDATED_ENGINE_RUN = f"""WITH {engine_charges_ctes()}, {posted()}
SELECT serial_no, line_no,
       {comma_join(f"{_DEFAULT_TEMPLATE.get(name, 'NULL::VARCHAR')} AS {name}" for name in TEMPLATE_COLUMNS[1:])}
FROM lines"""

CONSOLIDATED_SCRIPT_RUN = (
    f"WITH {script_charges_ctes()}, {posted()} SELECT * FROM lines"
)

EXPORT_UPLOAD_PACKAGES = f"""WITH {engine_charges_ctes()}, {posted()}
SELECT (serial_no - 1) // 1000 AS package_no, min(serial_no) AS first_serial_no, max(serial_no) AS last_serial_no,
       count(*) AS line_count, {total("amount", "line_no = 0")} AS credit_total, {total("amount")} AS control_total
FROM lines GROUP BY ALL"""

MONTHLY_LEDGER_BACKFILL = f"""WITH {engine_charges_ctes()}, {posted("billing_month")}
SELECT * EXCLUDE (batch_no), strftime(last_day(billing_month), '%d%m%Y') AS posting_date,
       'Revenue Reclass ' || strftime(billing_month, '%b''%y') AS header_text
FROM vouchers"""

LATE_BILLING_SUPPLEMENT = f"""WITH
records AS (
    SELECT *, if(epoch_us(received_at) < epoch_us(billing_month + INTERVAL 1 MONTH + INTERVAL 7 DAY),
                 'close', 'supplement') AS run_kind
    FROM billing_records),
{engine_charges_ctes("records")}, {posted("billing_month", "run_kind")}
SELECT billing_month, row_number() OVER (PARTITION BY billing_month ORDER BY run_kind, serial_no) AS serial_no,
       run_kind, invoice_no, debit_lines, credit
FROM vouchers"""

MERGE_BILLING_CHANGES = f"""WITH
winners AS (
    SELECT * FROM billing_changes
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT {_RECORD_COLUMNS}, change_id AS last_change_id FROM winners WHERE NOT is_delete
UNION ALL SELECT {_RECORD_COLUMNS}, NULL FROM billing_records ANTI JOIN winners USING (record_id)"""

_BEFORE_AFTER_CTES = f"""
states AS (
    SELECT {_RECORD_COLUMNS}, false AS is_corrected FROM billing_records
    UNION ALL SELECT {_RECORD_COLUMNS}, true FROM ({MERGE_BILLING_CHANGES})),
{engine_charges_ctes("states")}"""

CORRECTION_ADJUSTMENTS = f"""WITH {_BEFORE_AFTER_CTES}
SELECT invoice_no, account, {total("-charge", "NOT is_corrected")} AS posted,
       {total("-charge", "is_corrected")} AS corrected, (corrected - posted)::DECIMAL(28,2) AS adjustment
FROM charges GROUP BY invoice_no, account HAVING adjustment <> 0"""

CORRECTION_VOUCHERS = f"""WITH adjustments AS ({CORRECTION_ADJUSTMENTS}), {_BEFORE_AFTER_CTES},
codes AS (
    SELECT invoice_no, first(ic_code ORDER BY is_corrected DESC, workday_id, record_id) AS ref_key_1
    FROM eligible GROUP BY ALL),
lines AS (
    SELECT invoice_no, account, adjustment AS amount,
           row_number() OVER (PARTITION BY invoice_no ORDER BY list_position([{comma_join(ACCOUNTS)}], account)) AS line_no
    FROM adjustments
    UNION ALL SELECT invoice_no, 500003, {total("-adjustment")}, 0 FROM adjustments GROUP BY invoice_no)
SELECT dense_rank() OVER (ORDER BY invoice_no) AS serial_no, line_no::INT AS line_no, invoice_no,
       if(amount < 0, '50', '40') AS posting_key, account, amount, ref_key_1
FROM lines JOIN codes USING (invoice_no) WHERE amount <> 0"""

RUN_INVOICE_SUMMARY = f"""
SELECT workbook_id, serial_no, row_number() OVER (ORDER BY workbook_id, serial_no) AS summary_no, folder, file_name,
       invoice_no, ref_key_1 AS ic_code, amount AS total_credit,
       (sum(amount) OVER (PARTITION BY workbook_id, invoice_no))::DECIMAL(28,2) AS invoice_credit
FROM ({SCRIPT_WORKBOOK_RUN}) LEFT JOIN workbooks USING (workbook_id) WHERE line_no = 0"""

EXPORT_STORED_VOUCHERS = f"""WITH
rebuilt AS (
    SELECT upload_id, serial_no, invoice_no, count(*) - 1 AS debit_lines, {total("amount", "line_no = 0")} AS credit,
           max(source_row_no) FILTER (line_no = 1) AS row_no
    FROM ({REBUILD_FAULTY_UPLOADS}) GROUP BY upload_id, serial_no, invoice_no),
stored AS (
    SELECT 'ledger' AS store, * FROM ({MONTHLY_LEDGER_BACKFILL})
    UNION ALL BY NAME
    SELECT 'rebuilt' AS store, rebuilt.*, ref_key_1 AS ic_code, posting_date, header_text, company_code
    FROM rebuilt JOIN upload_lines USING (upload_id, row_no))
SELECT store, billing_month, upload_id, serial_no, (serial_no - 1) // 1000 AS package_no,
       (2 - debit_lines + sum(debit_lines + 2)
           OVER (PARTITION BY billing_month, upload_id, (serial_no - 1) // 1000 ORDER BY serial_no))::INT AS credit_row,
       invoice_no, {comma_join(f"coalesce({name}, '') AS {name}" for name in ("ic_code", "posting_date", "header_text"))},
       if(store = 'ledger', 6000, company_code) AS company_code, debit_lines, credit
FROM stored"""

MONTH_CLOSE_STATUS = f"""WITH
dated AS (
    SELECT workbook_id, folder,
           CASE WHEN regexp_full_match(day_text, '[0-9]{{8}}') AND day_text[5:] >= '1900'
                THEN date_trunc('month', try_strptime(day_text, '%d%m%Y'))::DATE END AS close_month,
           workbook_id IN (SELECT workbook_id FROM ({ENGINE_WORKBOOK_RUN})) AS is_posted,
           workbook_id IN (SELECT workbook_id FROM ({RERUN_REPLACES_UPLOAD})) AS stands
    FROM (SELECT *, coalesce(month_end_date, '28022026') AS day_text FROM workbooks)),
expected AS (
    SELECT folder, unnest(generate_series(min(close_month), (SELECT max(close_month) FROM dated), INTERVAL 1 MONTH))
           ::DATE AS close_month
    FROM dated GROUP BY folder)
SELECT folder, close_month, count(workbook_id) AS delivered, count(*) FILTER (is_posted) AS posted,
       count(*) FILTER (stands) AS standing,
       CASE WHEN close_month IS NULL THEN 'undated' WHEN delivered = 0 THEN 'missing' WHEN posted = 0 THEN 'failed'
            WHEN standing = 0 THEN 'overwritten' WHEN standing > 1 THEN 'doubled' ELSE 'ready' END AS status
FROM (FROM dated UNION ALL BY NAME FROM expected) GROUP BY folder, close_month"""

UPLOAD_BILLING_TIE_OUT = f"""WITH
run AS ({ENGINE_WORKBOOK_RUN}),
both_sides AS (
    SELECT upload_id, invoice_no, account, workbook_id, amount, true AS is_expected
    FROM run JOIN edited_uploads USING (workbook_id)
    UNION ALL
    SELECT upload_id, coalesce({strip("invoice_no")}, ''), account, workbook_id, amount, false
    FROM edited_upload_lines JOIN edited_uploads USING (upload_id)
    WHERE serial_no IS NOT NULL OR amount IS NOT NULL OR posting_key IS NOT NULL OR account IS NOT NULL)
SELECT upload_id, invoice_no, account, workbook_id,
       count(*) FILTER (is_expected) AS expected_lines, count(*) FILTER (NOT is_expected) AS uploaded_lines,
       {total("amount", "is_expected")} AS expected_amount, {total("amount", "NOT is_expected")} AS uploaded_amount,
       (uploaded_amount - expected_amount)::DECIMAL(28,2) AS difference,
       CASE WHEN workbook_id NOT IN (SELECT workbook_id FROM run) THEN 'no_source' WHEN expected_lines = 0 THEN 'added'
            WHEN uploaded_lines = 0 THEN 'removed' WHEN difference <> 0 THEN 'amount_changed'
            WHEN expected_lines <> uploaded_lines THEN 'lines_changed' ELSE 'tied' END AS status
FROM both_sides GROUP BY upload_id, invoice_no, account, workbook_id"""
