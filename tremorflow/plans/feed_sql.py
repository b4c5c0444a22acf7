"""Reference SQL (DuckDB dialect) for the collection jobs, over the tables registered as views
under their own names. Each constant states what its job returns; tests compare the two."""

# Non-blank lines with their reject reason (NULL when the line is a valid post).
FEED_LINES_CTE = """
lines AS (
  SELECT received_at, value,
    CASE WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'corrupt'
         WHEN json_type(value, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
         WHEN coalesce(value ->> '$.data.id', '') = '' THEN 'no_id' END AS reason
  FROM feed_lines WHERE value <> ''
)"""

# Valid lines reduced to each post id's earliest line (ties to the smaller value).
FEED_POSTS_CTE = FEED_LINES_CTE + """,
posts AS (
  SELECT received_at, value, post_id FROM (
    SELECT received_at, value, value ->> '$.data.id' AS post_id,
           row_number() OVER (PARTITION BY value ->> '$.data.id' ORDER BY received_at, value) AS rn
    FROM lines WHERE reason IS NULL) WHERE rn = 1
)"""

# Rule-matched posts: id and ascending rule ids.
MATCHED_CTE = FEED_POSTS_CTE + """,
feats AS (
  SELECT post_id, 'token' AS kind,
         unnest(regexp_extract_all(lower(value ->> '$.data.text'), '[\\p{L}\\p{N}_]+')) AS term FROM posts
  UNION ALL
  SELECT post_id, 'hashtag', unnest(regexp_extract_all(lower(value ->> '$.data.text'), '#([\\p{L}\\p{N}_]+)', 1)) FROM posts
  UNION ALL
  SELECT post_id, 'topic', lower(unnest(json_extract_string(value, '$.data.context_annotations[*].entity.name'))) FROM posts
  UNION ALL
  SELECT post_id, 'author', lower(u ->> 'username') FROM (
    SELECT post_id, value, unnest(json_extract(value, '$.includes.users[*]')) AS u FROM posts)
  WHERE u ->> 'id' = value ->> '$.data.author_id'
),
retweets AS (
  SELECT post_id, coalesce(list_contains(json_extract_string(value, '$.data.referenced_tweets[*].type'), 'retweeted'), false) AS is_rt
  FROM posts
),
terms AS (SELECT DISTINCT rule_id, clause, lower(kind) AS kind, lower(term) AS term FROM feed_rules),
rule_shape AS (SELECT rule_id, bool_or(exclude_retweets) AS ex, count(DISTINCT clause) AS n FROM feed_rules GROUP BY rule_id),
hits AS (
  SELECT f.post_id, t.rule_id, count(DISTINCT t.clause) AS c
  FROM feats f JOIN terms t ON f.kind = t.kind AND f.term = t.term GROUP BY f.post_id, t.rule_id
),
holds AS (
  SELECT h.post_id, h.rule_id FROM hits h JOIN rule_shape s USING (rule_id) JOIN retweets r USING (post_id)
  WHERE h.c = s.n AND NOT (s.ex AND r.is_rt)
),
matched AS (SELECT post_id, list_sort(list(DISTINCT rule_id)) AS rule_ids FROM holds GROUP BY post_id)"""

DROP_BLANK_LINES_SQL = "SELECT received_at, value FROM feed_lines WHERE value <> ''"

PARSE_ENVELOPES_SQL = "WITH " + FEED_LINES_CTE + """
SELECT received_at, value, CASE WHEN reason IS NULL OR reason = 'no_id' THEN value END ->> '$.data.id' AS post_id,
       reason IS NULL AS valid, reason FROM lines"""

QUARANTINE_FEED_REJECTS_SQL = "WITH " + FEED_LINES_CTE + """
SELECT received_at, value, reason FROM lines WHERE reason IS NOT NULL"""

IS_ORIGINAL_SQL = "WITH " + FEED_POSTS_CTE + """
SELECT post_id AS id,
       NOT coalesce(list_contains(json_extract_string(value, '$.data.referenced_tweets[*].type'), 'retweeted'), false) AS original
FROM posts"""

MATCH_RULES_SQL = "WITH " + MATCHED_CTE + """
SELECT post_id AS id, rule_ids FROM matched"""

RULE_MATCH_COUNTS_SQL = "WITH " + MATCHED_CTE + """,
per AS (SELECT unnest(rule_ids) AS rule_id, post_id FROM matched),
total AS (SELECT count(*) AS n FROM matched)
SELECT r.rule_id, count(DISTINCT per.post_id) AS posts,
       CASE WHEN (SELECT n FROM total) > 0 THEN count(DISTINCT per.post_id) / (SELECT n FROM total) ELSE 0.0 END AS share
FROM (SELECT DISTINCT rule_id FROM feed_rules) r LEFT JOIN per USING (rule_id) GROUP BY r.rule_id"""

HAS_ANY_HASHTAG_SQL = "WITH " + FEED_POSTS_CTE + """
SELECT post_id AS id,
  coalesce(len(list_intersect(regexp_extract_all(lower(value ->> '$.data.text'), '#([\\p{L}\\p{N}_]+)', 1),
      (SELECT list(DISTINCT lower(term)) FROM feed_rules WHERE lower(kind) = 'hashtag'))) > 0, false) AS holds
FROM posts"""

HAS_ANY_TOPIC_SQL = "WITH " + FEED_POSTS_CTE + """
SELECT post_id AS id,
  coalesce(len(list_intersect(list_transform(json_extract_string(value, '$.data.context_annotations[*].entity.name'), lambda x: lower(x)),
      (SELECT list(DISTINCT lower(term)) FROM feed_rules WHERE lower(kind) = 'topic'))) > 0, false) AS holds
FROM posts"""

FROM_ANY_AUTHOR_SQL = "WITH " + FEED_POSTS_CTE + """,
authors AS (
  SELECT post_id, lower(u ->> 'username') AS name FROM (
    SELECT post_id, value, unnest(json_extract(value, '$.includes.users[*]')) AS u FROM posts)
  WHERE u ->> 'id' = value ->> '$.data.author_id')
SELECT p.post_id AS id, coalesce(bool_or(a.name IN (SELECT lower(term) FROM feed_rules WHERE lower(kind) = 'author')), false) AS holds
FROM posts p LEFT JOIN authors a USING (post_id) GROUP BY p.post_id"""

HAS_KEYWORDS_SQL = "WITH " + FEED_POSTS_CTE + """,
toks AS (SELECT post_id, unnest(regexp_extract_all(lower(value ->> '$.data.text'), '[\\p{L}\\p{N}_]+')) AS term FROM posts),
terms AS (SELECT DISTINCT rule_id, clause, lower(term) AS term FROM feed_rules WHERE lower(kind) = 'token'),
shape AS (SELECT rule_id, count(DISTINCT clause) AS n FROM terms GROUP BY rule_id),
hits AS (SELECT t.post_id, r.rule_id, count(DISTINCT r.clause) AS c FROM toks t JOIN terms r USING (term) GROUP BY ALL),
post_rules AS (SELECT post_id, unnest((SELECT list(rule_id) FROM shape)) AS rule_id FROM posts)
SELECT pr.post_id AS id, pr.rule_id, coalesce(h.c = s.n, false) AS holds
FROM post_rules pr JOIN shape s USING (rule_id) LEFT JOIN hits h ON h.post_id = pr.post_id AND h.rule_id = pr.rule_id"""

FIRST_USER_SQL = "WITH " + FEED_LINES_CTE + """
SELECT value ->> '$.data.id' AS post_id, value ->> '$.includes.users[0].id' AS user_id,
       value ->> '$.includes.users[0].username' AS user_username
FROM lines WHERE reason IS NULL"""

FIRST_PLACE_SQL = "WITH " + FEED_LINES_CTE + """
SELECT value ->> '$.data.id' AS post_id, value ->> '$.includes.places[0].country' AS place_country,
       value ->> '$.includes.places[0].name' AS place_city, value ->> '$.includes.places[0].place_type' AS place_place_type
FROM lines WHERE reason IS NULL"""

PLACE_GEOMETRY_SQL = "WITH " + FEED_LINES_CTE + """
SELECT value ->> '$.data.id' AS post_id,
  CASE value ->> '$.includes.places[0].geo.type'
    WHEN 'Point' THEN CAST(json_extract(value, '$.includes.places[0].geo.coordinates') AS DOUBLE[])
    WHEN 'Feature' THEN CAST(json_extract(value, '$.includes.places[0].geo.bbox') AS DOUBLE[]) END AS place_geo
FROM lines WHERE reason IS NULL"""

ATTACH_AUTHOR_SQL = "WITH " + FEED_POSTS_CTE + """
SELECT p.post_id AS id, p.value ->> '$.data.author_id' AS author_id, a.username, a.name, a.verified, a.followers_count
FROM posts p LEFT JOIN accounts a ON a.id = p.value ->> '$.data.author_id'"""

ATTACH_PLACE_SQL = "WITH " + FEED_POSTS_CTE + """
SELECT p.post_id AS id, p.value ->> '$.data.geo.place_id' AS place_id, g.full_name, g.country, g.place_type, g.geo
FROM posts p LEFT JOIN geo_places g ON g.id = p.value ->> '$.data.geo.place_id'"""

FLATTEN_POSTS_SQL = "WITH " + FEED_LINES_CTE + """
SELECT received_at, value ->> '$.data.id' AS id, value ->> '$.data.text' AS tweet_text,
  value ->> '$.data.author_id' AS tweet_author_id, TRY_CAST(value ->> '$.data.created_at' AS TIMESTAMPTZ) AS tweet_created_at,
  value ->> '$.data.lang' AS tweet_lang, value ->> '$.includes.users[0].id' AS user_id,
  value ->> '$.includes.users[0].username' AS user_username, value ->> '$.includes.places[0].country' AS place_country,
  value ->> '$.includes.places[0].name' AS place_city,
  CASE value ->> '$.includes.places[0].geo.type'
    WHEN 'Point' THEN CAST(json_extract(value, '$.includes.places[0].geo.coordinates') AS DOUBLE[])
    WHEN 'Feature' THEN CAST(json_extract(value, '$.includes.places[0].geo.bbox') AS DOUBLE[]) END AS place_geo,
  value ->> '$.includes.places[0].place_type' AS place_place_type
FROM lines WHERE reason IS NULL"""
