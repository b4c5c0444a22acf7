"""Reference SQL (DuckDB dialect) for the report jobs; tests compare each with its job."""

from tremorflow.plans.feed_sql import FEED_POSTS_CTE, MATCHED_CTE

HASHTAG_COUNTS_SQL = "WITH " + FEED_POSTS_CTE + """,
tags AS (
  SELECT DISTINCT post_id, unnest(regexp_extract_all(lower(value ->> '$.data.text'), '#([\\p{L}\\p{N}_]+)', 1)) AS hashtag,
         coalesce(list_contains(json_extract_string(value, '$.data.referenced_tweets[*].type'), 'retweeted'), false) AS rt
  FROM posts)
SELECT hashtag, count(DISTINCT post_id) AS posts, count(DISTINCT CASE WHEN rt THEN post_id END) AS retweet_posts
FROM tags GROUP BY hashtag"""


LANGUAGE_BY_RULE_SQL = "WITH " + MATCHED_CTE + """,
per AS (SELECT m.post_id, unnest(m.rule_ids) AS rule_id, p.value ->> '$.data.lang' AS lang FROM matched m JOIN posts p USING (post_id)),
counts AS (SELECT rule_id, lang, count(DISTINCT post_id) AS posts FROM per GROUP BY ALL)
SELECT rule_id, lang, posts, posts / sum(posts) OVER (PARTITION BY rule_id) AS share FROM counts"""


RULE_OVERLAP_SQL = "WITH " + MATCHED_CTE + """,
per AS (SELECT post_id, unnest(rule_ids) AS rule_id FROM matched),
pairs AS (SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(DISTINCT a.post_id) AS posts
          FROM per a JOIN per b ON a.post_id = b.post_id AND a.rule_id < b.rule_id GROUP BY ALL),
n AS (SELECT rule_id, count(DISTINCT post_id) AS n FROM per GROUP BY rule_id)
SELECT rule_a, rule_b, posts, posts / (na.n + nb.n - posts) AS jaccard
FROM pairs JOIN n na ON na.rule_id = rule_a JOIN n nb ON nb.rule_id = rule_b"""


RETWEET_AMPLIFICATION_SQL = "WITH " + FEED_POSTS_CTE + """,
refs AS (
  SELECT post_id, value ->> '$.data.author_id' AS author_id, unnest(json_extract(value, '$.data.referenced_tweets[*]')) AS r FROM posts),
rts AS (SELECT r ->> 'id' AS original_id, post_id, author_id FROM refs WHERE r ->> 'type' = 'retweeted' AND r ->> 'id' IS NOT NULL)
SELECT original_id, count(DISTINCT post_id) AS retweets, count(DISTINCT author_id) AS retweeters,
       original_id IN (SELECT post_id FROM posts) AS in_feed
FROM rts GROUP BY original_id"""


FEED_HEALTH_BY_HOUR_SQL = """
WITH all_lines AS (
  SELECT received_at, value, CASE WHEN value <> '' AND json_valid(value) THEN value END AS doc,
    CASE WHEN value = '' THEN NULL
         WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'corrupt'
         WHEN json_type(value, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
         WHEN coalesce(value ->> '$.data.id', '') = '' THEN 'no_id' END AS reason
  FROM feed_lines),
marked AS (
  SELECT *, value <> '' AND reason IS NULL AS valid, doc ->> '$.data.id' AS post_id FROM all_lines),
ranked AS (
  SELECT *, CASE WHEN valid THEN row_number() OVER (PARTITION BY valid, post_id ORDER BY received_at, value) END AS rn
  FROM marked)
SELECT date_trunc('hour', received_at) AS hour, count(*) AS lines,
  count(*) FILTER (WHERE value = '') AS blank,
  count(*) FILTER (WHERE reason = 'corrupt') AS corrupt,
  count(*) FILTER (WHERE reason = 'no_data') AS no_data,
  count(*) FILTER (WHERE reason = 'no_id') AS no_id,
  count(*) FILTER (WHERE valid) AS valid,
  count(*) FILTER (WHERE valid AND rn > 1) AS repeats,
  count(*) FILTER (WHERE valid AND rn = 1 AND
    epoch_us(received_at) - epoch_us(TRY_CAST(doc ->> '$.data.created_at' AS TIMESTAMPTZ)) > 3600000000) AS late
FROM ranked GROUP BY 1"""


DUPLICATE_TEXT_GROUPS_SQL = "WITH " + FEED_POSTS_CTE + """,
normed AS (
  SELECT post_id, value ->> '$.data.author_id' AS author_id,
         trim(regexp_replace(lower(regexp_replace(regexp_replace(value ->> '$.data.text', '^RT @[\\p{L}\\p{N}_]+: ', ''),
              'https?://\\S+', '', 'g')), '\\s+', ' ', 'g')) AS norm_text
  FROM posts WHERE value ->> '$.data.text' IS NOT NULL)
SELECT norm_text, count(DISTINCT post_id) AS posts, count(DISTINCT author_id) AS authors, min(post_id) AS first_id
FROM normed GROUP BY norm_text HAVING count(DISTINCT post_id) >= 2"""

AUTHOR_ACTIVITY_SQL = "WITH " + MATCHED_CTE + """
SELECT p.value ->> '$.data.author_id' AS author_id, any_value(a.username) AS username, count(DISTINCT p.post_id) AS posts,
  count(DISTINCT m.post_id) AS matched,
  count(DISTINCT CASE WHEN coalesce(list_contains(json_extract_string(p.value, '$.data.referenced_tweets[*].type'), 'retweeted'), false)
                      THEN p.post_id END) AS retweets,
  min(TRY_CAST(p.value ->> '$.data.created_at' AS TIMESTAMPTZ)) AS first_post,
  max(TRY_CAST(p.value ->> '$.data.created_at' AS TIMESTAMPTZ)) AS last_post
FROM posts p LEFT JOIN matched m USING (post_id) LEFT JOIN accounts a ON a.id = p.value ->> '$.data.author_id'
WHERE p.value ->> '$.data.author_id' IS NOT NULL
GROUP BY 1"""

ARCHIVE_STORE_RECONCILE_SQL = """
WITH a AS (
  SELECT tweet_id AS id, tweet_text AS t FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY row_index) AS rn FROM post_archive
    WHERE tweet_id IS NOT NULL AND tweet_id <> '') WHERE rn = 1),
r AS (SELECT id, tweet_text AS t FROM raw_posts),
p AS (SELECT ml_tweet_id AS id, ml_translated_text AS t FROM processed_posts),
ids AS (SELECT id FROM a UNION SELECT id FROM r UNION SELECT id FROM p),
j AS (
  SELECT ids.id, a.id IS NOT NULL AS in_archive, r.id IS NOT NULL AS in_raw, p.id IS NOT NULL AS in_processed,
         list_filter([CASE WHEN a.id IS NOT NULL THEN {'t': a.t} END, CASE WHEN r.id IS NOT NULL THEN {'t': r.t} END,
                      CASE WHEN p.id IS NOT NULL THEN {'t': p.t} END], lambda x: x IS NOT NULL) AS texts
  FROM ids LEFT JOIN a USING (id) LEFT JOIN r USING (id) LEFT JOIN p USING (id))
SELECT id, in_archive, in_raw, in_processed,
  CASE WHEN len(texts) < 2 OR len(list_filter(texts, lambda x: x.t IS NULL)) > 0 THEN NULL
       ELSE len(list_distinct(list_transform(texts, lambda x: x.t))) = 1 END AS text_agrees
FROM j"""

PROCESSED_SUMMARY_BY_DATE_SQL = """
SELECT ml_date, count(*) AS rows,
  count(*) FILTER (WHERE ml_geo_lat IS NOT NULL AND ml_geo_lng IS NOT NULL) AS with_coordinates,
  count(ml_magnitude) AS with_magnitude, count(ml_time) AS with_time,
  count(*) FILTER (WHERE ml_label = 0) AS label_0, count(*) FILTER (WHERE ml_label = 1) AS label_1,
  count(*) FILTER (WHERE ml_label = 2) AS label_2, count(*) FILTER (WHERE ml_label = 3) AS label_3
FROM processed_posts GROUP BY ml_date"""

# Shortest containment paths, walked breadth first; a pair already reached is not extended again.
CLOSURE_CTE = """
edges AS (SELECT DISTINCT id, unnest(contained_within) AS parent FROM geo_places),
walk AS (
  SELECT id, parent AS ancestor_id, 1 AS steps FROM edges WHERE parent IS NOT NULL
  UNION
  SELECT w.id, e.parent, w.steps + 1 FROM walk w JOIN edges e ON e.id = w.ancestor_id
  WHERE e.parent IS NOT NULL AND w.steps < (SELECT count(*) + 1 FROM geo_places)),
closure AS (SELECT id, ancestor_id, min(steps) AS steps FROM walk GROUP BY id, ancestor_id)"""

PLACE_CONTAINMENT_CLOSURE_SQL = "WITH RECURSIVE " + CLOSURE_CTE + """
SELECT id, ancestor_id, steps FROM closure"""

REPORTS_BY_COUNTRY_SQL = "WITH RECURSIVE " + MATCHED_CTE + ", " + CLOSURE_CTE + """,
country_of AS (
  SELECT g.id AS place_id,
    CASE WHEN g.place_type = 'country' THEN g.id ELSE (
      SELECT c.ancestor_id FROM closure c JOIN geo_places a ON a.id = c.ancestor_id
      WHERE c.id = g.id AND a.place_type = 'country' ORDER BY c.steps, c.ancestor_id LIMIT 1) END AS country_place_id
  FROM geo_places g),
kept AS (
  SELECT m.post_id, p.value ->> '$.data.geo.place_id' AS place_id FROM matched m JOIN posts p USING (post_id)
  WHERE p.value ->> '$.data.geo.place_id' IS NOT NULL)
SELECT c.country_place_id, n.name AS country, count(DISTINCT k.post_id) AS posts
FROM kept k LEFT JOIN country_of c USING (place_id) LEFT JOIN geo_places n ON n.id = c.country_place_id
GROUP BY 1, 2"""

REPLY_THREAD_ROOTS_SQL = "WITH RECURSIVE " + FEED_POSTS_CTE + """,
refs AS (
  SELECT post_id, unnest(json_extract(value, '$.data.referenced_tweets[*]')) AS r FROM posts),
parents AS (
  SELECT p.post_id, coalesce(
      (SELECT r ->> 'id' FROM refs x WHERE x.post_id = p.post_id AND x.r ->> 'type' = 'replied_to' LIMIT 1),
      (SELECT r ->> 'id' FROM refs x WHERE x.post_id = p.post_id AND x.r ->> 'type' = 'quoted' LIMIT 1),
      (SELECT r ->> 'id' FROM refs x WHERE x.post_id = p.post_id AND x.r ->> 'type' = 'retweeted' LIMIT 1)) AS parent
  FROM posts p),
links AS (SELECT post_id, CASE WHEN parent IN (SELECT post_id FROM posts) THEN parent END AS parent FROM parents),
walk AS (
  SELECT post_id AS id, post_id AS node, 0 AS depth FROM links
  UNION ALL
  SELECT w.id, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.post_id = w.node
  WHERE l.parent IS NOT NULL AND w.depth < 1000)
SELECT id, arg_max(node, depth) AS root_id, max(depth) AS depth FROM walk GROUP BY id"""
