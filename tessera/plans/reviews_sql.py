"""DuckDB SQL stating what the review jobs return, over the raw tables."""

# Stars read as a number when, trimmed of spaces, tabs, CR and LF, they are a plain decimal.
_STARS = """
rv AS (
  SELECT review_id, user_id, business_id, stars,
         CASE WHEN regexp_full_match(regexp_replace(stars, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST(regexp_replace(stars, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS DOUBLE) END AS rating
  FROM reviews
)"""

BUSINESSES_IN_CATEGORY_SQL = """
SELECT business_id, full_address, categories FROM businesses
WHERE contains(categories, 'Colleges & Universities')"""

BUSINESSES_IN_REGION_SQL = """
SELECT business_id, full_address, categories FROM businesses WHERE contains(full_address, 'NY')"""

DISTINCT_BUSINESSES_SQL = "SELECT DISTINCT business_id, full_address, categories FROM businesses"

BUSINESS_RATINGS_SQL = "WITH" + _STARS + """
SELECT business_id, sum(rating) AS star_sum, CAST(count(*) AS BIGINT) AS review_count,
       sum(rating) / count(*) AS avg_rating
FROM rv WHERE rating IS NOT NULL GROUP BY business_id"""

_REGION = "WITH" + _STARS + """,
means AS (SELECT business_id, avg(rating) AS avg_rating FROM rv WHERE rating IS NOT NULL GROUP BY 1),
local AS (SELECT DISTINCT business_id, full_address, categories FROM businesses
          WHERE contains(full_address, 'NY')),
rated AS (SELECT l.business_id, l.full_address, l.categories, m.avg_rating
          FROM local l JOIN means m ON m.business_id = l.business_id)"""

REGION_BUSINESS_RATINGS_SQL = _REGION + "\nSELECT * FROM rated"

LOWEST_RATED_REGION_BUSINESSES_SQL = _REGION + """
SELECT * FROM rated ORDER BY avg_rating, business_id LIMIT 20"""

CATEGORY_REVIEWERS_REPORT_SQL = "WITH" + _STARS + """
SELECT r.user_id, u.name, r.rating
FROM rv r
JOIN businesses b ON b.business_id = r.business_id AND contains(b.categories, 'Colleges & Universities')
JOIN reviewers u ON u.user_id = r.user_id"""

CATEGORY_REVIEWERS_DEDUP_SQL = "WITH" + _STARS + """,
people AS (SELECT DISTINCT ON (user_id) user_id, name FROM reviewers)
SELECT r.user_id, u.name, r.rating
FROM rv r JOIN people u ON u.user_id = r.user_id
WHERE r.business_id IN (SELECT business_id FROM businesses
                        WHERE contains(categories, 'Colleges & Universities'))"""

PARSE_REVIEWS_SQL = "WITH" + _STARS + """
SELECT review_id, user_id, business_id, rating AS stars FROM rv WHERE rating IS NOT NULL"""

UNREADABLE_REVIEWS_SQL = "WITH" + _STARS + """
SELECT review_id, user_id, business_id, stars FROM rv WHERE rating IS NULL"""

APPROX_DISTINCT_REVIEWERS_BY_BUSINESS_SQL = """
SELECT business_id, CAST(count(DISTINCT user_id) AS DOUBLE) AS reviewers_est FROM reviews GROUP BY business_id"""

SQL_OVER_VIEWS_SQL = "WITH" + _STARS + """,
local AS (
  SELECT DISTINCT business_id, string_split(string_split(full_address, ', ')[-1], ' ')[1] AS region
  FROM businesses WHERE contains(full_address, ', ')
)
SELECT region, CAST(count(DISTINCT l.business_id) AS BIGINT) AS businesses,
       CAST(count(rating) AS BIGINT) AS review_count, avg(rating) AS avg_rating
FROM local l LEFT JOIN rv ON rv.business_id = l.business_id AND rating IS NOT NULL
GROUP BY region"""

NEAR_EQUAL_ADDRESSES_SQL = """
WITH placed AS (
  SELECT business_id, min(full_address) AS address FROM businesses WHERE regexp_matches(full_address, '\\S') GROUP BY business_id
)
SELECT a.business_id AS business_a, b.business_id AS business_b, CAST(levenshtein(a.address, b.address) AS INTEGER) AS edits
FROM placed a JOIN placed b ON a.business_id < b.business_id AND abs(length(a.address) - length(b.address)) <= 2
WHERE levenshtein(a.address, b.address) <= 2"""
