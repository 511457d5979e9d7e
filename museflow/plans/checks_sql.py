"""The constraint checks stated as plain SQL over the museum tables.

Each constant is a query over tables registered under their own names; the
tests run them in an independent SQL engine and compare with the Spark jobs.
"""

CHECK_COLUMNS_SQL = """
WITH rules(table_name, row_key, column_name, violation) AS (
  SELECT 'exhibitions', CAST(exhibition_id AS VARCHAR), 'exhibition_name', 'null' FROM exhibitions WHERE exhibition_name IS NULL
  UNION ALL SELECT 'exhibitions', CAST(exhibition_id AS VARCHAR), 'exhibition_name', 'blank' FROM exhibitions WHERE trim(exhibition_name, ' ') = ''
  UNION ALL SELECT 'exhibitions', CAST(exhibition_id AS VARCHAR), 'exhibition_name', 'too_long' FROM exhibitions WHERE length(exhibition_name) > 50
  UNION ALL SELECT 'exhibitions', CAST(exhibition_id AS VARCHAR), 'floor_name', 'null' FROM exhibitions WHERE floor_name IS NULL
  UNION ALL SELECT 'exhibitions', CAST(exhibition_id AS VARCHAR), 'exhibition_start_date', 'null' FROM exhibitions WHERE exhibition_start_date IS NULL
  UNION ALL SELECT 'exhibitions', CAST(exhibition_id AS VARCHAR), 'description', 'blank' FROM exhibitions WHERE trim(description, ' ') = ''
  UNION ALL SELECT 'exhibitions', CAST(exhibition_id AS VARCHAR), 'public_id', 'null' FROM exhibitions WHERE public_id IS NULL
  UNION ALL SELECT 'exhibitions', CAST(exhibition_id AS VARCHAR), 'public_id', 'blank' FROM exhibitions WHERE trim(public_id, ' ') = ''
  UNION ALL SELECT 'exhibitions', CAST(exhibition_id AS VARCHAR), 'public_id', 'too_long' FROM exhibitions WHERE length(public_id) > 10
  UNION ALL SELECT 'floors', CAST(floor_id AS VARCHAR), 'floor_name', 'null' FROM floors WHERE floor_name IS NULL
  UNION ALL SELECT 'floors', CAST(floor_id AS VARCHAR), 'floor_name', 'blank' FROM floors WHERE trim(floor_name, ' ') = ''
  UNION ALL SELECT 'floors', CAST(floor_id AS VARCHAR), 'floor_name', 'too_long' FROM floors WHERE length(floor_name) > 10
  UNION ALL SELECT 'departments', CAST(department_id AS VARCHAR), 'department_name', 'null' FROM departments WHERE department_name IS NULL
  UNION ALL SELECT 'departments', CAST(department_id AS VARCHAR), 'department_name', 'blank' FROM departments WHERE trim(department_name, ' ') = ''
  UNION ALL SELECT 'departments', CAST(department_id AS VARCHAR), 'department_name', 'too_long' FROM departments WHERE length(department_name) > 30
  UNION ALL SELECT 'request_types', CAST(request_id AS VARCHAR), 'request_value', 'null' FROM request_types WHERE request_value IS NULL
  UNION ALL SELECT 'request_types', CAST(request_id AS VARCHAR), 'description', 'null' FROM request_types WHERE description IS NULL
  UNION ALL SELECT 'request_types', CAST(request_id AS VARCHAR), 'description', 'blank' FROM request_types WHERE trim(description, ' ') = ''
  UNION ALL SELECT 'request_types', CAST(request_id AS VARCHAR), 'description', 'too_long' FROM request_types WHERE length(description) > 15
  UNION ALL SELECT 'rating_levels', CAST(rating_id AS VARCHAR), 'rating_value', 'null' FROM rating_levels WHERE rating_value IS NULL
  UNION ALL SELECT 'rating_levels', CAST(rating_id AS VARCHAR), 'description', 'null' FROM rating_levels WHERE description IS NULL
  UNION ALL SELECT 'rating_levels', CAST(rating_id AS VARCHAR), 'description', 'blank' FROM rating_levels WHERE trim(description, ' ') = ''
  UNION ALL SELECT 'rating_levels', CAST(rating_id AS VARCHAR), 'description', 'too_long' FROM rating_levels WHERE length(description) > 15
  UNION ALL SELECT 'exhibition_ratings', CAST(exhibition_rating_id AS VARCHAR), 'exhibition_id', 'null' FROM exhibition_ratings WHERE exhibition_id IS NULL
  UNION ALL SELECT 'exhibition_ratings', CAST(exhibition_rating_id AS VARCHAR), 'rating_id', 'null' FROM exhibition_ratings WHERE rating_id IS NULL
  UNION ALL SELECT 'exhibition_requests', CAST(exhibition_request_id AS VARCHAR), 'exhibition_id', 'null' FROM exhibition_requests WHERE exhibition_id IS NULL
  UNION ALL SELECT 'exhibition_requests', CAST(exhibition_request_id AS VARCHAR), 'request_id', 'null' FROM exhibition_requests WHERE request_id IS NULL
)
SELECT table_name, row_key, column_name, violation FROM rules
"""

CHECK_TIME_BOUNDS_SQL = """
SELECT 'exhibitions' AS table_name, CAST(exhibition_id AS VARCHAR) AS row_key, 'exhibition_start_date' AS column_name
FROM exhibitions WHERE exhibition_start_date > DATE '2026-06-01'
UNION ALL
SELECT 'exhibition_ratings', CAST(exhibition_rating_id AS VARCHAR), 'time_at'
FROM exhibition_ratings WHERE time_at > TIMESTAMPTZ '2026-06-01 00:05:00+00'
UNION ALL
SELECT 'exhibition_requests', CAST(exhibition_request_id AS VARCHAR), 'time_at'
FROM exhibition_requests WHERE time_at > TIMESTAMPTZ '2026-06-01 00:05:00+00'
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'exhibitions' AS child_table, CAST(exhibition_id AS VARCHAR) AS row_key, 'floor_name' AS column_name, floor_name AS value
FROM exhibitions e WHERE floor_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM floors f WHERE f.floor_name = e.floor_name)
UNION ALL
SELECT 'exhibitions', CAST(exhibition_id AS VARCHAR), 'department_name', department_name
FROM exhibitions e WHERE department_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_name = e.department_name)
UNION ALL
SELECT 'exhibition_ratings', CAST(exhibition_rating_id AS VARCHAR), 'exhibition_id', CAST(exhibition_id AS VARCHAR)
FROM exhibition_ratings r WHERE exhibition_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM exhibitions e WHERE e.exhibition_id = r.exhibition_id)
UNION ALL
SELECT 'exhibition_requests', CAST(exhibition_request_id AS VARCHAR), 'exhibition_id', CAST(exhibition_id AS VARCHAR)
FROM exhibition_requests r WHERE exhibition_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM exhibitions e WHERE e.exhibition_id = r.exhibition_id)
UNION ALL
SELECT 'exhibition_ratings', CAST(exhibition_rating_id AS VARCHAR), 'rating_id', CAST(rating_id AS VARCHAR)
FROM exhibition_ratings r WHERE rating_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rating_levels l WHERE l.rating_id = r.rating_id)
UNION ALL
SELECT 'exhibition_requests', CAST(exhibition_request_id AS VARCHAR), 'request_id', CAST(request_id AS VARCHAR)
FROM exhibition_requests r WHERE request_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM request_types t WHERE t.request_id = r.request_id)
"""

CHECK_UNIQUE_SQL = """
WITH keyed(table_name, constraint_name, row_key, k) AS (
  SELECT 'exhibitions', 'exhibitions_pk', CAST(exhibition_id AS VARCHAR), CAST(exhibition_id AS VARCHAR) FROM exhibitions WHERE exhibition_id IS NOT NULL
  UNION ALL SELECT 'exhibitions', 'exhibitions_public_id', CAST(exhibition_id AS VARCHAR), public_id FROM exhibitions WHERE public_id IS NOT NULL
  UNION ALL SELECT 'floors', 'floors_name', CAST(floor_id AS VARCHAR), floor_name FROM floors WHERE floor_name IS NOT NULL
  UNION ALL SELECT 'departments', 'departments_name', CAST(department_id AS VARCHAR), department_name FROM departments WHERE department_name IS NOT NULL
  UNION ALL SELECT 'request_types', 'request_types_value', CAST(request_id AS VARCHAR), CAST(request_value AS VARCHAR) FROM request_types WHERE request_value IS NOT NULL
  UNION ALL SELECT 'request_types', 'request_types_description', CAST(request_id AS VARCHAR), description FROM request_types WHERE description IS NOT NULL
  UNION ALL SELECT 'rating_levels', 'rating_levels_value', CAST(rating_id AS VARCHAR), CAST(rating_value AS VARCHAR) FROM rating_levels WHERE rating_value IS NOT NULL
  UNION ALL SELECT 'rating_levels', 'rating_levels_description', CAST(rating_id AS VARCHAR), description FROM rating_levels WHERE description IS NOT NULL
  UNION ALL SELECT 'exhibition_ratings', 'exhibition_ratings_pk', CAST(exhibition_rating_id AS VARCHAR), CAST(exhibition_rating_id AS VARCHAR) FROM exhibition_ratings WHERE exhibition_rating_id IS NOT NULL
  UNION ALL SELECT 'exhibition_ratings', 'exhibition_ratings_natural', CAST(exhibition_rating_id AS VARCHAR),
      CAST(epoch_us(time_at) AS VARCHAR) || '|' || CAST(exhibition_id AS VARCHAR) || '|' || CAST(rating_id AS VARCHAR)
    FROM exhibition_ratings WHERE time_at IS NOT NULL AND exhibition_id IS NOT NULL AND rating_id IS NOT NULL
  UNION ALL SELECT 'exhibition_requests', 'exhibition_requests_pk', CAST(exhibition_request_id AS VARCHAR), CAST(exhibition_request_id AS VARCHAR) FROM exhibition_requests WHERE exhibition_request_id IS NOT NULL
  UNION ALL SELECT 'exhibition_requests', 'exhibition_requests_natural', CAST(exhibition_request_id AS VARCHAR),
      CAST(epoch_us(time_at) AS VARCHAR) || '|' || CAST(exhibition_id AS VARCHAR) || '|' || CAST(request_id AS VARCHAR)
    FROM exhibition_requests WHERE time_at IS NOT NULL AND exhibition_id IS NOT NULL AND request_id IS NOT NULL
)
SELECT table_name, constraint_name, row_key, group_size FROM (
  SELECT table_name, constraint_name, row_key, count(*) OVER (PARTITION BY table_name, constraint_name, k) AS group_size FROM keyed
) WHERE group_size > 1
"""

RESOLVE_DIMENSION_KEYS_SQL = """
SELECT e.exhibition_id, f.floor_id, d.department_id
FROM exhibitions e
LEFT JOIN floors f ON f.floor_name = e.floor_name
LEFT JOIN departments d ON d.department_name = e.department_name
"""

SCAN_TABLE_SQL = "SELECT * FROM exhibitions"
