"""DuckDB SQL reference implementations of the queries in ``billing``."""

from ledgerloom.billing import AMOUNTS, FIELDS
from ledgerloom.plans.terms_sql import (
    BILLABLE_BILLED,
    ENGINE_FILTER,
    SCRIPT_EMPLOYEE_FILTER,
    SCRIPT_FILTER,
    engine_charges_ctes,
    comma_join,
    posted,
    rounded,
    rounded_in_binary,
    script_charges_ctes,
    total,
    select_unpivoted,
)

_CHARGES_CTES = f"WITH {engine_charges_ctes()}"
_POSTED_CTES = f"{_CHARGES_CTES}, {posted()}"
_IS_POSTED = "abs(source_amount) >= 0.01::DOUBLE"
_RECORD_CHARGE = " + ".join(
    f"if(abs({name}) >= 0.01::DOUBLE, {rounded(f'abs({name})')}, 0)" for name in AMOUNTS
)
_SORT_NO = "row_number() OVER (ORDER BY invoice_no, sort_key, record_id) AS sort_no"

ENGINE_CLEAN_BILLING = f"""{_CHARGES_CTES}
SELECT record_id, {_SORT_NO}, {comma_join(FIELDS)}, {comma_join(AMOUNTS)} FROM eligible"""

SCRIPT_CLEAN_BILLING = f"""WITH {script_charges_ctes()}
SELECT record_id, {_SORT_NO}, {comma_join(FIELDS)}, used_fallback, {comma_join(AMOUNTS)} FROM eligible"""

NUMBERED_DEBIT_LINES = f"""{_POSTED_CTES}
SELECT record_id, account, invoice_no, -charge AS amount, n AS invoice_line_no, batch_no, line_no FROM debits"""

INVOICE_DIRECTORY = f"""{_POSTED_CTES},
sizes AS (
    SELECT invoice_no, count(*) AS record_count, count(DISTINCT workday_id) AS employees FROM eligible GROUP BY ALL),
used AS (
    SELECT invoice_no, sum(debit_lines) AS debit_lines, count(*) AS vouchers, min(serial_no) AS first_serial_no
    FROM vouchers GROUP BY ALL)
SELECT invoice_no, row_number() OVER (ORDER BY invoice_no) AS invoice_seq, first_code AS ic_code, record_count,
       employees, coalesce(debit_lines, 0)::BIGINT AS debit_lines, coalesce(used.vouchers, 0) AS vouchers,
       first_serial_no
FROM sizes JOIN first_codes USING (invoice_no) LEFT JOIN used USING (invoice_no)"""

VOUCHER_REGISTER = f"{_POSTED_CTES} SELECT * FROM vouchers"

SIGNED_VOUCHER_REGISTER = f"""{_POSTED_CTES}
SELECT serial_no, invoice_no, count(*) AS debit_lines, count(*) FILTER (source_amount < 0) AS reversal_lines,
       sum({rounded("source_amount")})::DECIMAL(18,2) AS net_credit,
       {total("2 * charge", "source_amount < 0")} AS overstated_by
FROM debits GROUP BY ALL"""

RUN_TOTALS = f"""{_POSTED_CTES}
SELECT (SELECT count(*) FROM clean) AS loaded, (SELECT count(*) FROM eligible) AS eligible,
       (SELECT count(DISTINCT invoice_no) FROM eligible) AS invoices,
       count(*) FILTER (line_no > 0) AS debit_lines, count(*) FILTER (line_no = 0) AS vouchers,
       count(*) + count(*) FILTER (line_no = 0) AS rows_built,
       {total("amount", "line_no > 0")}::DECIMAL(38,2) AS debit_total,
       {total("amount", "line_no = 0")}::DECIMAL(38,2) AS credit_total,
       {total("amount")}::DECIMAL(38,2) AS control_total
FROM lines"""

UPLOAD_SHEET_LAYOUT = f"""{_POSTED_CTES},
parts AS (
    SELECT serial_no AS block, line_no, if(line_no = 0, 'credit', 'debit') AS row_kind,
           serial_no, invoice_no, account, amount
    FROM lines
    UNION ALL BY NAME SELECT serial_no AS block, 999 AS line_no, 'spacer' AS row_kind FROM vouchers
    UNION ALL BY NAME
    SELECT 0 AS block, unnest([1, 2, 3]) AS line_no, unnest(['label', 'blank', 'captions']) AS row_kind
    FROM vouchers WHERE serial_no = 1
    UNION ALL BY NAME
    SELECT max(serial_no) + 1 AS block, 'control' AS row_kind, sum(amount)::DECIMAL(18,2) AS amount
    FROM lines HAVING count(*) > 0)
SELECT row_number() OVER (ORDER BY block, line_no) AS sheet_row, row_kind, serial_no, invoice_no, account, amount
FROM parts"""

FILTER_FUNNEL = f"""{_CHARGES_CTES}
SELECT source_file, count(*) AS loaded, count(*) FILTER ({SCRIPT_EMPLOYEE_FILTER}) AS with_employee,
       count(*) FILTER ({SCRIPT_EMPLOYEE_FILTER} AND {BILLABLE_BILLED}) AS billable_billed,
       count(*) FILTER ({SCRIPT_FILTER}) AS with_invoice, with_employee - billable_billed AS excluded_by_status,
       count(*) FILTER ({ENGINE_FILTER}) AS engine_kept
FROM clean GROUP BY source_file"""

EXCLUDED_RECORDS = f"""{_CHARGES_CTES}
SELECT record_id, source_file, workday_id, invoice_no,
       CASE WHEN workday_id = '' THEN 'no_employee' WHEN classification <> 'Billable' THEN 'not_billable'
            WHEN billed_status <> 'Billed' THEN 'not_billed' ELSE 'no_amounts' END AS reason,
       ({_RECORD_CHARGE})::DECIMAL(18,2) AS unposted_amount
FROM clean ANTI JOIN charges USING (record_id)"""

STATUS_NEAR_MISSES = f"""{_CHARGES_CTES}
SELECT classification, billed_status, count(*) AS record_count, {total(_RECORD_CHARGE)} AS missed_credit
FROM clean
WHERE workday_id <> '' AND NOT ({BILLABLE_BILLED})
  AND lower(regexp_replace(classification, '[^a-zA-Z]', '', 'g')) = 'billable'
  AND lower(regexp_replace(billed_status, '[^a-zA-Z]', '', 'g')) = 'billed'
GROUP BY ALL"""

OVERLONG_BILLING_TEXTS = f"""{_CHARGES_CTES},
texts AS (
    SELECT *, unnest(['invoice_no', 'emp_no_ref']) AS field_name, unnest([invoice_no, emp_no_ref]) AS text
    FROM charges)
SELECT record_id, field_name, source_file, text, 20 AS max_length, sum(charge)::DECIMAL(18,2) AS charge
FROM texts WHERE length(text) > 20 GROUP BY ALL"""

VARIANT_DIFFERENCES = f"""WITH
both_runs AS (
    SELECT *, true AS is_engine FROM ({VOUCHER_REGISTER})
    UNION ALL SELECT *, false FROM (WITH {script_charges_ctes()}, {posted()} SELECT * FROM vouchers))
SELECT invoice_no, {total("debit_lines", "is_engine")}::BIGINT AS engine_lines,
       {total("debit_lines", "NOT is_engine")}::BIGINT AS script_lines,
       count(*) FILTER (is_engine) AS engine_vouchers, count(*) FILTER (NOT is_engine) AS script_vouchers,
       {total("credit", "is_engine")} AS engine_credit, {total("credit", "NOT is_engine")} AS script_credit,
       (script_credit - engine_credit)::DECIMAL(28,2) AS credit_diff
FROM both_runs GROUP BY invoice_no"""

ROUNDING_DISAGREEMENTS = f"""{_CHARGES_CTES}
SELECT record_id, account, source_amount, -charge AS engine_amount,
       -{rounded_in_binary("abs(source_amount)")} AS script_amount
FROM charges WHERE engine_amount <> script_amount"""

BILLING_TO_LEDGER_BRIDGE = f"""{_CHARGES_CTES},
amounts AS (SELECT *, {rounded("source_amount")} AS net, {ENGINE_FILTER} AS kept FROM ({select_unpivoted("clean")}))
SELECT invoice_no, {total("net")} AS billed_net, {total("net", "NOT kept")} AS excluded_net,
       {total("net", f"kept AND NOT {_IS_POSTED}")} AS dust_net,
       {total("-2 * net", f"kept AND {_IS_POSTED} AND net < 0")} AS sign_flip,
       {total("abs(net)", f"kept AND {_IS_POSTED}")} AS credit
FROM amounts GROUP BY ALL"""

IC_CODE_CONFLICTS = f"""{_POSTED_CTES}
SELECT invoice_no, ic_code, first_code AS posted_ic_code, count(*) AS record_count,
       {total(_RECORD_CHARGE)} AS misposted
FROM eligible JOIN first_codes USING (invoice_no) WHERE ic_code <> first_code GROUP BY ALL"""

REPEATED_BILLING_RECORDS = f"""{_CHARGES_CTES}
SELECT record_id, first(record_id) OVER copies AS original_record_id,
       source_file = first(source_file) OVER copies AS same_file, invoice_no, workday_id,
       ({_RECORD_CHARGE})::DECIMAL(18,2) AS overcharge
FROM eligible
WINDOW copies AS (PARTITION BY billing_month, {comma_join(FIELDS)}, {comma_join(AMOUNTS)} ORDER BY record_id)
QUALIFY record_id <> original_record_id"""

AMOUNT_OUTLIERS = f"""{_CHARGES_CTES},
medians AS (
    SELECT cap_center, account, list(charge ORDER BY charge)[(count(*) + 1) // 2] AS median_charge
    FROM charges GROUP BY ALL)
SELECT record_id, account, cap_center, charge, median_charge
FROM charges JOIN medians USING (cap_center, account) WHERE charge > 10 * median_charge"""

EMPLOYEE_IDENTITY_GROUPS = f"""WITH RECURSIVE {engine_charges_ctes()},
numbers AS (SELECT DISTINCT workday_id, emp_no_ref FROM clean WHERE workday_id NOT IN ('', 'nan', 'None', 'NaN')),
links AS (
    SELECT DISTINCT a.workday_id, b.workday_id AS linked_id
    FROM numbers a JOIN numbers b USING (emp_no_ref) WHERE emp_no_ref NOT IN ('', 'nan', 'None', 'NaN')),
reached(workday_id, origin) AS (
    SELECT workday_id, workday_id FROM numbers
    UNION SELECT linked_id, origin FROM reached JOIN links USING (workday_id) WHERE origin < linked_id),
people AS (SELECT workday_id, min(origin) AS person_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY person_id) AS group_size FROM people"""

ACCOUNT_TRIAL_BALANCE = f"""{_CHARGES_CTES},
named AS (SELECT billing_month, 'gl_' || account AS gl_column, charge FROM charges)
SELECT billing_month, gl_column, account, account_name, count(*) AS debit_lines, {total("-charge")} AS balance
FROM named LEFT JOIN gl_accounts USING (gl_column) GROUP BY ALL
UNION ALL SELECT billing_month, 'credit', 500003, NULL, 0, {total("charge")} FROM named GROUP BY billing_month"""

INTERCOMPANY_ROLLUP = f"""{_CHARGES_CTES}, {posted("billing_month")}
SELECT billing_month, (3 - grouping(first_code) - grouping(cap_center_ref) - grouping(account))::INT AS depth,
       first_code AS ic_code, cap_center_ref, account, count(*) AS debit_lines, {total("charge")} AS charged
FROM debits GROUP BY billing_month, ROLLUP (first_code, cap_center_ref, account)"""

UNBILLED_BACKLOG = f"""{_CHARGES_CTES},
months AS (
    SELECT legal_entity, billed_status, billing_month, count(*) AS record_count,
           count(DISTINCT workday_id) AS employees, {total(" + ".join(map(rounded, AMOUNTS)))} AS open_amount
    FROM clean
    WHERE workday_id <> '' AND classification = 'Billable' AND billed_status IN ('Unbilled', 'Accruals')
    GROUP BY ALL)
SELECT *, (sum(open_amount) OVER so_far)::DECIMAL(28,2) AS running_amount
FROM months WINDOW so_far AS (PARTITION BY legal_entity, billed_status ORDER BY billing_month)"""

EMPLOYEE_MONTH_MOVEMENT = f"""{_CHARGES_CTES},
months AS (SELECT workday_id, billing_month, {total("charge")} AS amount FROM charges GROUP BY ALL),
shifted AS (SELECT workday_id, (billing_month + INTERVAL 1 MONTH)::DATE AS billing_month, amount FROM months),
pairs AS (
    SELECT workday_id, billing_month, coalesce(shifted.amount, 0) AS previous_charged,
           coalesce(months.amount, 0) AS charged
    FROM months FULL JOIN shifted USING (workday_id, billing_month))
SELECT *, (charged - previous_charged)::DECIMAL(28,2) AS diff,
       CASE WHEN previous_charged = 0 THEN 'started' WHEN charged = 0 THEN 'stopped' ELSE 'changed' END AS movement
FROM pairs
WHERE charged <> previous_charged AND billing_month > (SELECT min(billing_month) FROM billing_records)
  AND billing_month <= (SELECT max(billing_month) FROM billing_records)"""
