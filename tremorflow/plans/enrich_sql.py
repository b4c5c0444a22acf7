"""Reference SQL (DuckDB dialect) for the enrichment jobs that SQL can state directly."""

PLACEHOLDER_LABEL_SQL = """
SELECT id, CAST(('0x' || substr(md5('42:' || id), 1, 8))::UBIGINT % 4 AS SMALLINT) AS label
FROM (SELECT DISTINCT tweet_id AS id FROM post_archive WHERE tweet_id IS NOT NULL AND tweet_id <> '')"""

GAZETTEER_AMBIGUITY_SQL = """
SELECT name, count(*) AS candidates,
       count(*) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL) AS with_coordinates,
       arg_max(place_id, [coalesce(population, -4611686018427387904), -place_id])
         FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL) AS chosen_place_id
FROM gazetteer GROUP BY name HAVING count(*) >= 2"""

MAGNITUDE_SQL = """
WITH firsts AS (
  SELECT tweet_id, tweet_text FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY row_index) AS rn FROM post_archive
    WHERE tweet_id IS NOT NULL AND tweet_id <> '') WHERE rn = 1)
SELECT tweet_id AS id,
  TRY_CAST(NULLIF(regexp_extract(tweet_text, '(?i)(^|[^\\p{L}\\p{N}])(magnitude|magnitud|mag|m) ?([0-9]+(\\.[0-9]+)?)', 3), '')
           AS DECIMAL(3,1)) AS magnitude
FROM firsts"""
