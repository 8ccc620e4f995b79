"""DuckDB SQL stating what the movie jobs return, over the raw tables."""

# 70/30 split: bucket from the first 8 hex digits of md5('0:user:item').
_SPLIT = """
sp AS (
  SELECT user_id, item_id, rating, rated_at,
         CASE WHEN CAST(('0x' || substr(md5('0:' || user_id || ':' || item_id), 1, 8)) AS BIGINT) % 100 < 30
              THEN 'test' ELSE 'train' END AS split
  FROM ratings
),
train AS (SELECT * FROM sp WHERE split = 'train'),
test AS (SELECT * FROM sp WHERE split = 'test'),
means AS (SELECT item_id, avg(rating) AS prediction FROM train GROUP BY item_id),
matched AS (SELECT t.user_id, t.item_id, t.rating, m.prediction FROM test t JOIN means m ON m.item_id = t.item_id)"""

SPLIT_RATINGS_SQL = "WITH" + _SPLIT + "\nSELECT user_id, item_id, rating, rated_at, split FROM sp"

MATCH_RATING_PREDICTIONS_SQL = "WITH" + _SPLIT + "\nSELECT * FROM matched"

MEAN_PREDICTOR_RMSE_SQL = "WITH" + _SPLIT + """
SELECT CAST(count(*) AS BIGINT) AS n, sqrt(avg((rating - prediction) * (rating - prediction))) AS rmse FROM matched"""

SIMILAR_MOVIES_SQL = """
WITH latest AS (
  SELECT user_id, item_id, rating FROM ratings WHERE item_id IN (SELECT item_id FROM movies)
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1
),
norms AS (SELECT item_id, sum(rating * rating) AS norm FROM latest GROUP BY item_id),
products AS (
  SELECT x.item_id, y.item_id AS similar_id, sum(x.rating * y.rating) AS product
  FROM latest x JOIN latest y ON y.user_id = x.user_id AND y.item_id <> x.item_id GROUP BY 1, 2
),
pairs AS (
  SELECT p.item_id, p.similar_id, round(product / sqrt(n.norm * m.norm), 6) AS similarity
  FROM products p JOIN norms n ON n.item_id = p.item_id JOIN norms m ON m.item_id = p.similar_id
)
SELECT p.item_id, t.title, p.similar_id, s.title AS similar_title, similarity,
       CAST(row_number() OVER (PARTITION BY p.item_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank
FROM pairs p JOIN movies t ON t.item_id = p.item_id JOIN movies s ON s.item_id = p.similar_id
WHERE similarity > 0 QUALIFY rank <= 10"""

RATINGS_WITH_EARLIER_MEAN_SQL = """
SELECT user_id, item_id, rating, rated_at, count(*) OVER earlier AS earlier_ratings, avg(rating) OVER earlier AS earlier_mean
FROM ratings
WINDOW earlier AS (PARTITION BY item_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
