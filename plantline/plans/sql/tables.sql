-- Shared prefix: routing, line fields, date parsing, line checks, and the
-- production and delivery tables, restated in DuckDB SQL over the three
-- drop-folder tables. Each query file continues this WITH list.
WITH files AS (
  SELECT file_id, file_name, dropped_at,
         CASE WHEN strpos(file_name, '/') = 0 AND lower(file_name) LIKE '%.csv'
                   AND contains(lower(file_name), 'production') THEN 'production'
              WHEN strpos(file_name, '/') = 0 AND lower(file_name) LIKE '%.csv'
                   AND contains(lower(file_name), 'delivery') THEN 'delivery'
              ELSE 'ignored' END AS target
  FROM drop_files
), raw_lines AS (
  SELECT DISTINCT file_id, line_no,
         list_concat(list_filter([date, sku, category, qty_produced, qty_defective], lambda x: x IS NOT NULL),
                     coalesce(string_split(extra, ','), [])) AS fields
  FROM production_log
  UNION ALL
  SELECT DISTINCT file_id, line_no,
         list_concat(list_filter([date, sku, store_id, qty_delivered], lambda x: x IS NOT NULL),
                     coalesce(string_split(extra, ','), [])) AS fields
  FROM delivery_log
), date_texts AS (
  SELECT DISTINCT t, trim(t) AS s FROM (
    SELECT date AS t FROM production_log UNION ALL SELECT date FROM delivery_log
    UNION ALL SELECT fields[1] FROM raw_lines
  ) WHERE t IS NOT NULL
), parts AS (
  SELECT t, s,
    try_cast(regexp_extract(s, '^(\d{1,2})/(\d{1,2})/(\d{4})', 1) AS INT) AS a1,
    try_cast(regexp_extract(s, '^(\d{1,2})/(\d{1,2})/(\d{4})', 2) AS INT) AS a2,
    try_cast(regexp_extract(s, '^(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS INT) AS a3,
    ['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'] AS abbrs,
    ['january','february','march','april','may','june','july','august','september','october','november','december'] AS fulls
  FROM date_texts
), dates AS (
  SELECT t AS date_text, coalesce(
    CASE WHEN regexp_matches(s, '^\d{4}-\d{1,2}-\d{1,2}$') THEN try_cast(printf('%04d-%02d-%02d',
      regexp_extract(s, '^(\d+)-(\d+)-(\d+)$', 1)::INT, regexp_extract(s, '^(\d+)-(\d+)-(\d+)$', 2)::INT,
      regexp_extract(s, '^(\d+)-(\d+)-(\d+)$', 3)::INT) AS DATE) END,
    CASE WHEN regexp_matches(s, '^\d{4}/\d{1,2}/\d{1,2}$') THEN try_cast(printf('%04d-%02d-%02d',
      regexp_extract(s, '^(\d+)/(\d+)/(\d+)$', 1)::INT, regexp_extract(s, '^(\d+)/(\d+)/(\d+)$', 2)::INT,
      regexp_extract(s, '^(\d+)/(\d+)/(\d+)$', 3)::INT) AS DATE) END,
    CASE WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_cast(printf('%04d-%02d-%02d', a3, a1, a2) AS DATE) END,
    CASE WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4}$') THEN try_cast(printf('%04d-%02d-%02d', a3, a2, a1) AS DATE) END,
    CASE WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{2}$') THEN try_cast(printf('%04d-%02d-%02d',
      2000 + regexp_extract(s, '^(\d+)/(\d+)/(\d+)$', 3)::INT, regexp_extract(s, '^(\d+)/(\d+)/(\d+)$', 1)::INT,
      regexp_extract(s, '^(\d+)/(\d+)/(\d+)$', 2)::INT) AS DATE) END,
    CASE WHEN regexp_matches(s, '^\d{1,2}-\d{1,2}-\d{4}$') THEN try_cast(printf('%04d-%02d-%02d',
      regexp_extract(s, '^(\d+)-(\d+)-(\d+)$', 3)::INT, regexp_extract(s, '^(\d+)-(\d+)-(\d+)$', 1)::INT,
      regexp_extract(s, '^(\d+)-(\d+)-(\d+)$', 2)::INT) AS DATE) END,
    CASE WHEN regexp_matches(s, '^\d{8}$') THEN try_cast(printf('%04d-%02d-%02d',
      substr(s, 1, 4)::INT, substr(s, 5, 2)::INT, substr(s, 7, 2)::INT) AS DATE) END,
    CASE WHEN regexp_matches(s, '^\d{1,2}-[A-Za-z]{3}-\d{4}$')
         AND list_position(abbrs, lower(regexp_extract(s, '-([A-Za-z]+)-', 1))) IS NOT NULL
      THEN try_cast(printf('%04d-%02d-%02d', regexp_extract(s, '-(\d+)$', 1)::INT,
        list_position(abbrs, lower(regexp_extract(s, '-([A-Za-z]+)-', 1))),
        regexp_extract(s, '^(\d+)-', 1)::INT) AS DATE) END,
    CASE WHEN regexp_matches(s, '^\d{1,2}-[A-Za-z]{3}-\d{2}$')
         AND list_position(abbrs, lower(regexp_extract(s, '-([A-Za-z]+)-', 1))) IS NOT NULL
      THEN try_cast(printf('%04d-%02d-%02d', 2000 + regexp_extract(s, '-(\d+)$', 1)::INT,
        list_position(abbrs, lower(regexp_extract(s, '-([A-Za-z]+)-', 1))),
        regexp_extract(s, '^(\d+)-', 1)::INT) AS DATE) END,
    CASE WHEN regexp_matches(s, '^[A-Za-z]{3} \d{1,2}, \d{4}$')
         AND list_position(abbrs, lower(regexp_extract(s, '^([A-Za-z]+)', 1))) IS NOT NULL
      THEN try_cast(printf('%04d-%02d-%02d', regexp_extract(s, ', (\d+)$', 1)::INT,
        list_position(abbrs, lower(regexp_extract(s, '^([A-Za-z]+)', 1))),
        regexp_extract(s, ' (\d+),', 1)::INT) AS DATE) END,
    CASE WHEN regexp_matches(s, '^[A-Za-z]+ \d{1,2}, \d{4}$')
         AND list_position(fulls, lower(regexp_extract(s, '^([A-Za-z]+)', 1))) IS NOT NULL
      THEN try_cast(printf('%04d-%02d-%02d', regexp_extract(s, ', (\d+)$', 1)::INT,
        list_position(fulls, lower(regexp_extract(s, '^([A-Za-z]+)', 1))),
        regexp_extract(s, ' (\d+),', 1)::INT) AS DATE) END,
    CASE WHEN regexp_matches(s, '^\d{4}-\d{1,2}-\d{1,2}[ T]([01]?\d|2[0-3]):[0-5]\d:[0-5]\d$') THEN try_cast(printf('%04d-%02d-%02d',
      regexp_extract(s, '^(\d+)-(\d+)-(\d+)', 1)::INT, regexp_extract(s, '^(\d+)-(\d+)-(\d+)', 2)::INT,
      regexp_extract(s, '^(\d+)-(\d+)-(\d+)', 3)::INT) AS DATE) END,
    CASE WHEN regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4} ([01]?\d|2[0-3]):[0-5]\d$')
           OR regexp_matches(s, '^\d{1,2}/\d{1,2}/\d{4} (0?[1-9]|1[0-2]):[0-5]\d (?i:[AP]M)$')
      THEN try_cast(printf('%04d-%02d-%02d',
      regexp_extract(s, '^(\d+)/(\d+)/(\d+)', 3)::INT, regexp_extract(s, '^(\d+)/(\d+)/(\d+)', 1)::INT,
      regexp_extract(s, '^(\d+)/(\d+)/(\d+)', 2)::INT) AS DATE) END
  ) AS parsed
  FROM parts
), lines AS (
  SELECT l.file_id, l.line_no, l.fields, f.dropped_at, f.target,
         CASE f.target WHEN 'production' THEN 5 ELSE 4 END AS width
  FROM raw_lines l JOIN files f USING (file_id)
  WHERE f.target IN ('production', 'delivery')
), checked AS (
  SELECT l.*, l.fields[1] AS date_text, d.parsed,
    try_cast(regexp_extract(trim(l.fields[4]), '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS q4,
    try_cast(regexp_extract(trim(l.fields[5]), '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS q5,
    CASE WHEN len(l.fields) <> l.width THEN 'wrong_width'
         WHEN len(list_filter(l.fields, lambda x: trim(x) = '' OR trim(x) IN
              ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))) > 0
           THEN 'missing_field'
         WHEN d.parsed IS NULL THEN 'bad_date'
         WHEN NOT regexp_matches(trim(l.fields[4]), '^-?\d+(\.0+)?$')
           OR try_cast(regexp_extract(trim(l.fields[4]), '^(-?\d+)', 1) AS BIGINT) IS NULL
           OR (l.width = 5 AND (NOT regexp_matches(trim(l.fields[5]), '^-?\d+(\.0+)?$')
               OR try_cast(regexp_extract(trim(l.fields[5]), '^(-?\d+)', 1) AS BIGINT) IS NULL))
           THEN 'bad_quantity'
    END AS reason
  FROM lines l LEFT JOIN dates d ON d.date_text = l.fields[1]
), production_lines AS (
  SELECT file_id, line_no, dropped_at, reason, date_text,
         CASE WHEN reason IS NULL THEN parsed END AS production_date,
         CASE WHEN reason IS NULL THEN fields[2] END AS sku,
         CASE WHEN reason IS NULL THEN fields[3] END AS category,
         CASE WHEN reason IS NULL THEN q4 END AS qty_produced,
         CASE WHEN reason IS NULL THEN q5 END AS qty_defective
  FROM checked WHERE target = 'production'
), delivery_lines AS (
  SELECT file_id, line_no, dropped_at, reason,
         CASE WHEN reason IS NULL THEN parsed END AS delivery_date,
         CASE WHEN reason IS NULL THEN fields[2] END AS sku,
         CASE WHEN reason IS NULL THEN fields[3] END AS store_id,
         CASE WHEN reason IS NULL THEN q4 END AS qty_delivered
  FROM checked WHERE target = 'delivery'
), production_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY production_date, sku
                               ORDER BY dropped_at, file_id, line_no) AS pick
  FROM production_lines WHERE reason IS NULL
), production AS (
  SELECT production_date, sku, category, qty_produced, qty_defective, file_id, line_no, dropped_at
  FROM production_ranked WHERE pick = 1
), deliveries AS (
  SELECT delivery_date, sku, store_id, qty_delivered, file_id, line_no
  FROM delivery_lines WHERE reason IS NULL
), rates AS (
  SELECT sku, production_date, qty_produced, qty_defective,
         CASE WHEN qty_produced <> 0 THEN qty_defective::DOUBLE / qty_produced::DOUBLE * 100 END AS defect_pct
  FROM production
)
