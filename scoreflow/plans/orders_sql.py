"""Reference SQL (DuckDB dialect) for the JSON order-map jobs, over a view ``order_payloads``.

A payload is valid when it is a JSON object whose values are all numbers; a repeated key keeps its
last value."""

ORDER_ENTRIES_CTE = """
p AS (
  SELECT payload_id, created_at, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object
  FROM order_payloads
), entries AS (
  SELECT p.payload_id, e.key, e.value, e.type, e.id
  FROM (SELECT * FROM p WHERE is_object) p, json_each(p.payload) e
), bad AS (
  SELECT DISTINCT payload_id FROM entries WHERE type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), last_per_key AS (
  SELECT payload_id, key, arg_max(TRY_CAST(value AS DOUBLE), id) AS amount, max(id) AS last_id
  FROM entries GROUP BY payload_id, key
), valid AS (
  SELECT payload_id FROM p WHERE is_object AND payload_id NOT IN (SELECT payload_id FROM bad)
), totals AS (
  -- Values added left to right in document order (each key at its last position), starting from 0.0.
  SELECT v.payload_id,
         coalesce(list_reduce(list(l.amount ORDER BY l.last_id) FILTER (WHERE l.key IS NOT NULL), lambda a, b: a + b), 0.0) AS total
  FROM valid v LEFT JOIN last_per_key l USING (payload_id) GROUP BY v.payload_id
)"""

ORDER_MAP_SQL = f"""
WITH {ORDER_ENTRIES_CTE}, maps AS (
  SELECT v.payload_id, CASE WHEN count(l.key) = 0 THEN MAP {{}}::MAP(VARCHAR, DOUBLE)
                            ELSE map_from_entries(list(struct_pack(k := l.key, v := l.amount)) FILTER (WHERE l.key IS NOT NULL)) END AS orders
  FROM valid v LEFT JOIN last_per_key l USING (payload_id) GROUP BY v.payload_id
)
SELECT p.payload_id, m.orders FROM p LEFT JOIN maps m USING (payload_id)
"""

ORDER_TOTALS_SQL = f"""
WITH {ORDER_ENTRIES_CTE}
SELECT p.payload_id, t.total AS total_order_value,
       CASE WHEN t.total IS NOT NULL THEN '{{"total_order_value":' || CAST(t.total AS VARCHAR) || '}}' END AS summary,
       CASE WHEN t.total IS NOT NULL THEN 'Total order value is: ' ||
            CAST(round(CAST(CAST(t.total AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) END AS message
FROM p LEFT JOIN totals t USING (payload_id)
"""

DAILY_ORDER_VALUE_SQL = f"""
WITH {ORDER_ENTRIES_CTE}
SELECT CAST(p.created_at AS DATE) AS day, count(*) AS payloads, count(t.total) AS valid_payloads,
       coalesce(sum(t.total), 0.0) AS total_value
FROM p LEFT JOIN totals t USING (payload_id) GROUP BY day
"""
