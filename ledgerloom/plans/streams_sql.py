"""DuckDB reference queries for the final ``streams`` results that can be expressed in SQL."""

from ledgerloom.billing import FIELDS
from ledgerloom.plans.terms_sql import engine_charges_ctes, comma_join, total
from ledgerloom.plans.uploads_sql import VOUCHER_SUMS

STREAM_LATEST_CORRECTIONS = f"""
SELECT record_id, change_id, changed_at, is_delete, billing_month, {comma_join(FIELDS)} FROM billing_changes
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1"""

STREAM_INVOICE_TOTALS = f"""WITH {engine_charges_ctes()}
SELECT billing_month, invoice_no, count(DISTINCT record_id) AS record_count, count(charge) AS debit_lines,
       (debit_lines + 997) // 998 AS vouchers, {total("charge")} AS credit, max(received_at) AS last_received_at
FROM eligible LEFT JOIN (SELECT record_id, charge FROM charges) USING (record_id)
GROUP BY billing_month, invoice_no"""

STREAM_DAILY_CORRECTIONS = """
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, count(*) AS changes,
       count(*) FILTER (is_delete) AS deletions,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS late_changes
FROM (SELECT DISTINCT change_id, changed_at, received_at, is_delete FROM billing_changes) GROUP BY ALL"""

STREAM_UPLOAD_CHECKS = f"""
SELECT *, abs(diff) <= 0.05 AS balanced, line_count <= 999 AS within_limit FROM ({VOUCHER_SUMS})"""
