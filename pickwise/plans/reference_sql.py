"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each statement reads the stored tables registered as views under their
names and returns the job's columns.
"""

SAVE_REJECTS_SQL = """
WITH s AS (SELECT DISTINCT ON (save_id) save_id, user_id, saved_at, records FROM form_saves),
bad AS (
  SELECT save_id, user_id, saved_at, records,
         list_position(list_transform(records, lambda r: r.selected_datatype IS NULL OR r.selected_dataid IS NULL
                         OR r.display_data IS NULL OR r.formdata_snapshot IS NULL), true) AS p
  FROM s)
SELECT save_id, user_id, saved_at,
       CASE WHEN records IS NULL THEN 'null_records'
            WHEN records[p].selected_datatype IS NULL THEN 'null_datatype'
            WHEN records[p].selected_dataid IS NULL THEN 'null_dataid'
            WHEN records[p].display_data IS NULL THEN 'null_display_data'
            ELSE 'null_snapshot' END AS reason,
       CASE WHEN records IS NULL THEN NULL ELSE CAST(p - 1 AS INTEGER) END AS bad_pos
FROM bad WHERE records IS NULL OR p IS NOT NULL AND p > 0
"""

REQUEST_REJECTS_SQL = """
SELECT request_id, user_id,
       CASE WHEN entity_type IS NULL THEN 'null_entity'
            WHEN query IS NULL THEN 'null_query'
            WHEN form_state IS NULL THEN 'null_state'
            ELSE 'bad_state' END AS reason
FROM autocomplete_requests
WHERE entity_type IS NULL OR query IS NULL OR form_state IS NULL
   OR NOT coalesce(json_valid(form_state), false)
   OR json_type(form_state) <> 'OBJECT'
"""

ORACLE_SQL = {
    "save_rejects": SAVE_REJECTS_SQL,
    "request_rejects": REQUEST_REJECTS_SQL,
}
