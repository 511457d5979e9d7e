"""Reports stated as plain SQL over the landed tables, for comparison in tests."""

TOP_KIOSKS_BY_DAY_SQL = """
SELECT day, day_rank, msg_key, records FROM (
  SELECT day, msg_key, records,
         row_number() OVER (PARTITION BY day ORDER BY records DESC, msg_key ASC) AS day_rank
  FROM (
    SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS day, msg_key, count(DISTINCT msg_id) AS records
    FROM kiosk_messages WHERE msg_key IS NOT NULL GROUP BY 1, 2
  )
) WHERE day_rank <= 3
"""

REDELIVERY_REPORT_SQL = """
SELECT min(msg_id) AS first_msg_id, msg_key, count(DISTINCT msg_id) AS copies,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM kiosk_messages WHERE value IS NOT NULL
GROUP BY msg_key, value
HAVING count(DISTINCT msg_id) >= 2
"""
