-- Hires first arriving after an earlier upload although hired before it.
WITH u AS (SELECT DISTINCT ON (file_name, record_no) * FROM upload_records),
b AS (
  SELECT *, CASE WHEN starts_with(s, chr(65279)) THEN substr(s, 2) ELSE s END AS body
  FROM (SELECT *, regexp_replace(record, '(\r\n|\n)$', '') AS s FROM u)
),
f AS (SELECT *, regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw FROM b),
v AS (
  SELECT *, list_transform(raw, lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"')
                                         WHEN x = '' THEN NULL ELSE x END) AS vals
  FROM f
),
checked AS (
  SELECT *,
    CASE WHEN len(raw) <> CASE object WHEN 'hired_employees' THEN 5 ELSE 2 END THEN 'field_count'
         WHEN raw[1] = '' THEN 'null_id'
         WHEN list_bool_or(list_transform(
                CASE WHEN object = 'hired_employees' THEN [vals[1], vals[4], vals[5]] ELSE [vals[1]] END,
                lambda x: x IS NOT NULL AND NOT (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)))
              THEN 'bad_integer'
    END AS problem
  FROM v
)
,
verdicts AS (
  SELECT upload_id, min(object) AS object, min(uploaded_at) AS uploaded_at, count(problem) = 0 AS loadable
  FROM checked GROUP BY upload_id
),
loadable AS (
  SELECT upload_id, uploaded_at,
         lag(upload_id) OVER (ORDER BY uploaded_at, upload_id) AS prev,
         lag(uploaded_at) OVER (ORDER BY uploaded_at, upload_id) AS prev_at
  FROM verdicts WHERE object = 'hired_employees' AND loadable
),
rows AS (
  SELECT DISTINCT c.upload_id, CAST(vals[1] AS BIGINT) AS id, vals[2] AS name, vals[3] AS datetime,
         CAST(vals[4] AS BIGINT) AS department_id, CAST(vals[5] AS BIGINT) AS job_id
  FROM checked c WHERE object = 'hired_employees' AND problem IS NULL
    AND upload_id IN (SELECT upload_id FROM loadable)
)
,
firsts AS (
  SELECT r.id, r.upload_id, l.uploaded_at, l.prev_at, min(strptime(r.datetime, '%Y-%m-%dT%H:%M:%SZ')) AS hire_time
  FROM rows r JOIN loadable l ON l.upload_id = r.upload_id
  WHERE r.datetime IS NOT NULL
  GROUP BY r.id, r.upload_id, l.uploaded_at, l.prev_at
  QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY l.uploaded_at, r.upload_id) = 1
)
SELECT id, upload_id, hire_time, CAST(floor((epoch(prev_at) - epoch(hire_time)) / 86400) AS BIGINT) AS days_late
FROM firsts WHERE prev_at IS NOT NULL AND epoch(hire_time) < epoch(prev_at)
