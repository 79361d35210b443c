"""DuckDB reference queries for ``uploads``."""

from ledgerloom.plans.terms_sql import total

VOUCHER_SUMS = f"""
    SELECT upload_id, serial_no, count(*) AS line_count, {total("amount")} AS diff
    FROM upload_lines WHERE serial_no IS NOT NULL GROUP BY ALL"""

VALIDATE_UPLOADS = f"""
SELECT upload_id, rows_checked, count(serial_no) AS vouchers, count(*) FILTER (abs(diff) > 0.05) AS unbalanced,
       count(*) FILTER (line_count > 999) AS over_limit, unbalanced + over_limit AS issues, issues = 0 AS passed
FROM (SELECT upload_id, count(*) AS rows_checked FROM upload_lines GROUP BY ALL)
LEFT JOIN ({VOUCHER_SUMS}) USING (upload_id)
GROUP BY upload_id, rows_checked"""

REBUILD_FAULTY_UPLOADS = f"""WITH
kept AS (
    SELECT upload_id, coalesce(invoice_no, '') AS invoice_no, account, amount, row_no
    FROM upload_lines JOIN ({VALIDATE_UPLOADS}) USING (upload_id)
    WHERE NOT passed AND posting_key = '50' AND amount IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY upload_id, invoice_no ORDER BY row_no) - 1 AS n FROM kept),
debits AS (
    SELECT *, dense_rank() OVER (PARTITION BY upload_id ORDER BY invoice_no, n // 998) AS serial_no FROM numbered)
SELECT upload_id, serial_no, (n % 998 + 1)::INT AS line_no, invoice_no, '50' AS posting_key, account,
       amount::DECIMAL(28,2) AS amount, row_no AS source_row_no
FROM debits
UNION ALL
SELECT upload_id, serial_no, 0, invoice_no, '40', 500003, {total("-amount")}, NULL
FROM debits GROUP BY upload_id, serial_no, invoice_no"""

UPLOAD_CONTROL_TOTALS = f"""
SELECT upload_id, {total("amount", "posting_key = '40'")}::DECIMAL(38,2) AS credit_total,
       {total("amount", "posting_key = '50'")}::DECIMAL(38,2) AS debit_total,
       {total("amount", "posting_key IS NULL OR posting_key NOT IN ('40', '50')")}::DECIMAL(38,2) AS other_total,
       {total("amount")}::DECIMAL(38,2) AS control_total, control_total = 0 AS is_zero
FROM upload_lines GROUP BY upload_id"""

UPLOAD_BALANCE_VIOLATIONS = (
    f"SELECT upload_id, serial_no, diff FROM ({VOUCHER_SUMS}) WHERE abs(diff) > 0.05"
)

UPLOAD_LINE_LIMIT_VIOLATIONS = f"""
SELECT upload_id, serial_no, line_count FROM ({VOUCHER_SUMS}) WHERE line_count > 999"""

UPLOAD_INVOICE_SUMMARY = """
SELECT upload_id, row_no, serial_no, assignment_no AS invoice_no, ref_key_1 AS ic_code, amount AS total_credit,
       (sum(coalesce(amount, 0)) OVER (PARTITION BY upload_id, assignment_no))::DECIMAL(28,2) AS invoice_credit
FROM upload_lines WHERE posting_key = '40'"""

UPLOAD_SERIAL_GAPS = """
SELECT upload_id, lag(serial_no, 1, 0) OVER (PARTITION BY upload_id ORDER BY serial_no) + 1 AS gap_from,
       serial_no - 1 AS gap_to, gap_to - gap_from + 1 AS gap_size
FROM (SELECT DISTINCT upload_id, serial_no FROM upload_lines WHERE serial_no >= 1)
QUALIFY gap_size > 0"""

UPLOAD_VOUCHER_SHAPE_FAULTS = """WITH
vouchers AS (
    SELECT upload_id, serial_no, min(row_no) AS first_row_no, count(*) FILTER (posting_key = '40') AS credits,
           [if(credits = 0, 'no_credit', NULL), if(credits > 1, 'many_credits', NULL),
            if(count(*) FILTER (posting_key = '50') = 0, 'no_debit', NULL),
            if(credits > 0 AND first(posting_key ORDER BY row_no) IS DISTINCT FROM '40', 'credit_not_first', NULL),
            if(count(DISTINCT [invoice_no]) > 1, 'mixed_invoices', NULL),
            if(max(row_no) - min(row_no) + 1 <> count(*), 'scattered', NULL)] AS faults
    FROM upload_lines WHERE serial_no IS NOT NULL GROUP BY upload_id, serial_no)
SELECT * FROM (SELECT upload_id, serial_no, unnest(faults) AS fault, first_row_no FROM vouchers)
WHERE fault IS NOT NULL"""

UPLOAD_LINE_FAULTS = """WITH
judged AS (
    SELECT upload_id, row_no, serial_no,
           [if(serial_no IS NULL, 'no_serial', NULL), if(amount IS NULL, 'no_amount', NULL),
            if(posting_key IN ('40', '50'), NULL, 'bad_posting_key'),
            if(posting_key = '40' AND amount < 0 OR posting_key = '50' AND amount > 0, 'wrong_sign', NULL),
            if(posting_key = '40' AND account IS DISTINCT FROM 500003
               OR posting_key = '50' AND (account IN (SELECT account FROM gl_accounts)) IS NOT TRUE,
               'bad_account', NULL),
            if(regexp_full_match(posting_date, '[0-9]{8}') AND year(try_strptime(posting_date, '%d%m%Y')) >= 1900,
               NULL, 'bad_posting_date'),
            if(length(assignment_no) > 20, 'long_assignment', NULL),
            if(length(item_text) > 50, 'long_item_text', NULL),
            if(length(ref_key_3) > 20, 'long_ref_key_3', NULL)] AS faults
    FROM upload_lines
    WHERE NOT (serial_no IS NULL AND amount IS NULL AND posting_key IS NULL AND account IS NULL))
SELECT * FROM (SELECT upload_id, row_no, unnest(faults) AS fault, serial_no FROM judged) WHERE fault IS NOT NULL"""

DUPLICATE_VOUCHERS = f"""WITH
vouchers AS (
    SELECT upload_id, serial_no, min(uploaded_at) AS uploaded_at, count(*) AS line_count,
           {total("amount", "posting_key = '40'")} AS credit,
           list_sort(list((invoice_no, posting_key, account, amount, ref_key_1, ref_key_2, ref_key_3))) AS content
    FROM upload_lines WHERE serial_no IS NOT NULL GROUP BY ALL)
SELECT upload_id, serial_no, first(upload_id) OVER copies AS original_upload_id,
       first(serial_no) OVER copies AS original_serial_no, line_count, credit
FROM vouchers
WINDOW copies AS (PARTITION BY content ORDER BY uploaded_at, upload_id, serial_no)
QUALIFY row_number() OVER copies > 1"""
