"""Reference SQL (DuckDB dialect) for the store jobs; tests compare each with its job."""

SCAN_RAW_SQL = "SELECT * FROM raw_posts"

COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM processed_posts"

SEARCH_RAW_SQL = """
SELECT * FROM raw_posts WHERE tweet_text IS NOT NULL AND (tweet_text = 'sismo' OR tweet_text LIKE '%sismo%')"""

MISSING_ATTRIBUTE_SQL = """
SELECT id FROM raw_posts
WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND NOT list_contains(json_keys(doc), 'place_geo')"""

RAW_STORE_KEY_AUDIT_SQL = """
WITH docs AS (SELECT doc, json_valid(doc) AND json_type(doc) = 'OBJECT' AS ok FROM raw_posts),
objects AS (SELECT doc FROM docs WHERE ok),
pairs AS (SELECT j.key, j.type FROM objects, json_each(objects.doc) AS j),
n AS (SELECT count(*) AS n FROM objects)
SELECT key, count(*) AS present, count(*) FILTER (WHERE type = 'NULL') AS null_valued,
       (SELECT n FROM n) - count(*) AS missing
FROM pairs GROUP BY key
UNION ALL
SELECT NULL, count(*) FILTER (WHERE NOT ok), 0, 0 FROM docs"""

# The CSV export read back as text: decimals at full scale, dates as yyyy-MM-dd, empty text as NULL.
EXPORT_PROCESSED_CSV_SQL = """
SELECT NULLIF(ml_tweet_id, '') AS ml_tweet_id, NULLIF(ml_translated_text, '') AS ml_translated_text,
  CAST(ml_geo_lat AS VARCHAR) AS ml_geo_lat, CAST(ml_geo_lng AS VARCHAR) AS ml_geo_lng,
  CAST(ml_magnitude AS VARCHAR) AS ml_magnitude, strftime(ml_date, '%Y-%m-%d') AS ml_date,
  NULLIF(ml_time, '') AS ml_time, CAST(ml_label AS VARCHAR) AS ml_label
FROM processed_posts"""

# The raw store's CSV export read back as text: instants as ISO-8601 UTC, arrays as JSON text.
EXPORT_RAW_CSV_SQL = """
SELECT NULLIF(id, '') AS id, NULLIF(tweet_text, '') AS tweet_text, NULLIF(tweet_author_id, '') AS tweet_author_id,
  strftime(tweet_created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS tweet_created_at,
  NULLIF(tweet_lang, '') AS tweet_lang, NULLIF(user_id, '') AS user_id, NULLIF(user_username, '') AS user_username,
  NULLIF(place_country, '') AS place_country, NULLIF(place_city, '') AS place_city,
  CAST(to_json(place_geo) AS VARCHAR) AS place_geo, NULLIF(place_place_type, '') AS place_place_type,
  NULLIF(doc, '') AS doc
FROM raw_posts"""

PURGE_MISSING_SQL = """
SELECT id FROM raw_posts
WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND NOT list_contains(json_keys(doc), 'tweet_raw')"""

TRUNCATE_TABLE_SQL = "SELECT * FROM processed_posts WHERE false"
