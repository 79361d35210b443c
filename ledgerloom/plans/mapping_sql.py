"""DuckDB SQL reference implementations of the queries in ``mapping`` that can be expressed in SQL."""

from ledgerloom.billing import FIELD_POSITIONS
from ledgerloom.plans.terms_sql import (
    SHEET_CTES,
    comma_join,
    lower,
    try_parse_number,
    clean_cell_text,
)

_IS_CLASS = "cell_text IN ('Billable', 'Non Billable')"
_IS_STATUS = "cell_text IN ('Billed', 'Unbilled', 'Accruals')"
_CAPTION_KEY = "lower(regexp_replace(caption, '[^a-zA-Z0-9]', '', 'g'))"

COLUMN_PROFILE = f"""WITH {SHEET_CTES},
filled AS (
    SELECT *, coalesce(abs({try_parse_number("cell")}) < 1e13, false) AS is_number FROM data_cells WHERE cell_text <> '')
SELECT workbook_id, column_no, caption, count(cell_text) AS filled_cells,
       count(DISTINCT cell_text) AS distinct_values, coalesce(max(length(cell_text)), 0)::INT AS max_length,
       avg(is_number::INT) AS numeric_share, avg(({_IS_CLASS})::INT) AS class_share,
       avg(({_IS_STATUS})::INT) AS status_share
FROM columns LEFT JOIN filled USING (workbook_id, column_no) GROUP BY ALL"""

RULE_BASED_MAPPING = f"""WITH
known AS (SELECT DISTINCT field_name, {_CAPTION_KEY} AS key, 1 AS known_score FROM header_captions WHERE key <> ''),
fields AS (
    SELECT workbook_id, width, unnest({list(FIELD_POSITIONS)}) AS field_name,
           unnest([{comma_join(FIELD_POSITIONS.values())}]) AS standard
    FROM (WITH {SHEET_CTES} SELECT * FROM sheets)),
scored AS (
    SELECT *, coalesce(known_score, 0) + CASE WHEN field_name = 'classification' AND class_share > 0.5 THEN 2
                                              WHEN field_name = 'billed_status' AND status_share > 0.5 THEN 2
                                              ELSE 0 END AS score
    FROM fields LEFT JOIN (SELECT *, {_CAPTION_KEY} AS key FROM ({COLUMN_PROFILE})) USING (workbook_id)
    LEFT JOIN known USING (field_name, key)),
best AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (
        PARTITION BY workbook_id, field_name ORDER BY score DESC, abs(column_no - standard), column_no) = 1)
SELECT workbook_id, field_name,
       CASE WHEN score > 0 THEN column_no WHEN standard < width THEN standard END AS column_no, score,
       CASE WHEN score > 0 THEN 'found' WHEN standard < width THEN 'standard' ELSE 'absent' END AS basis
FROM best"""

LAYOUT_CATALOG = f"""WITH {SHEET_CTES},
lengths AS (SELECT workbook_id, max(column_no) + 1 AS length FROM columns WHERE caption <> '' GROUP BY ALL),
layouts AS (
    SELECT *, [{lower(clean_cell_text("header[i + 1]"))} FOR i IN range(coalesce(length, 0))] AS captions
    FROM sheets LEFT JOIN lengths USING (workbook_id))
SELECT min(workbook_id) AS layout_id, captions, count(*) AS workbook_count, sum(data_rows)::BIGINT AS data_rows
FROM layouts GROUP BY captions"""

LAYOUT_DRIFT = f"""WITH {SHEET_CTES},
headers AS (SELECT workbook_id, [{clean_cell_text("c")} FOR c IN header] AS captions FROM sheets),
successions AS (
    SELECT workbook_id, captions, lag(workbook_id) OVER arrivals AS previous_workbook_id,
           lag(captions) OVER arrivals AS earlier
    FROM headers JOIN workbooks USING (workbook_id)
    WINDOW arrivals AS (PARTITION BY folder ORDER BY received_at, workbook_id)
    QUALIFY previous_workbook_id IS NOT NULL),
positions AS (SELECT *, unnest(range(greatest(len(captions), len(earlier))))::INT AS column_no FROM successions)
SELECT workbook_id, column_no, previous_workbook_id, coalesce(earlier[column_no + 1], '') AS old_caption,
       coalesce(captions[column_no + 1], '') AS new_caption,
       CASE WHEN new_caption = '' THEN 'removed' WHEN list_contains(earlier, new_caption) THEN 'moved'
            WHEN old_caption = '' THEN 'added' ELSE 'renamed' END AS change_kind,
       column_no IN (0, 6, 41, 42, 79, 80) OR column_no BETWEEN 82 AND 90 AS is_read
FROM positions WHERE old_caption <> new_caption"""

LAYOUT_FAMILIES = f"""WITH RECURSIVE {SHEET_CTES},
pairs AS (
    SELECT workbook_id, column_no, {lower("caption")} AS caption, count(*) OVER (PARTITION BY workbook_id) AS size
    FROM columns WHERE caption <> ''),
links AS (
    SELECT a.workbook_id, b.workbook_id AS linked_id
    FROM pairs a JOIN pairs b USING (column_no, caption)
    GROUP BY a.workbook_id, b.workbook_id, a.size, b.size
    HAVING 100 * count(*) >= 95 * (a.size + b.size - count(*))),
reached(workbook_id, origin) AS (
    SELECT workbook_id, workbook_id FROM sheets
    UNION SELECT linked_id, origin FROM reached JOIN links USING (workbook_id) WHERE origin < linked_id),
families AS (SELECT workbook_id, min(origin) AS family_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM families"""

FAMILY_MAPPING_PROPOSALS = f"""WITH {SHEET_CTES},
placed AS (
    SELECT workbook_id, family_id, column_no, {lower("caption")} AS caption
    FROM columns JOIN ({LAYOUT_FAMILIES}) USING (workbook_id) WHERE caption <> ''),
confirmed AS (
    SELECT family_id, column_no, caption, field_name, count(*) AS confirmations
    FROM placed JOIN column_labels USING (workbook_id, column_no)
    WHERE field_name IN {tuple(FIELD_POSITIONS)} GROUP BY ALL)
SELECT workbook_id, field_name, family_id, column_no, confirmations
FROM placed JOIN confirmed USING (family_id, column_no, caption)
WHERE workbook_id NOT IN (SELECT workbook_id FROM column_labels)
QUALIFY row_number() OVER (PARTITION BY workbook_id, field_name ORDER BY confirmations DESC, column_no) = 1"""
