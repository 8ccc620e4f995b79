"""DuckDB SQL stating what the friend-graph jobs return, over the raw tables
registered as views under their own names.  Tests compare the jobs with it."""

# Clean directed edges: integer tokens after trimming spaces, no self-loops, no repeats.
_EDGES = """
tok AS (
  SELECT user_id, trim(t, ' ') AS t
  FROM (SELECT user_id, unnest(string_split(friends, ',')) AS t FROM friend_lists)
),
edges AS (
  SELECT DISTINCT user_id, TRY_CAST(t AS BIGINT) AS friend_id
  FROM tok
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
    AND TRY_CAST(t AS BIGINT) <> user_id
)"""

# Friendships listed from both ends, and their mutual friends by a three-way join.
_PAIRS = _EDGES + """,
pairs AS (
  SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b
  FROM edges GROUP BY 1, 2 HAVING count(*) = 2
),
mrows AS (
  SELECT p.user_a, p.user_b, e1.friend_id
  FROM pairs p
  JOIN edges e1 ON e1.user_id = p.user_a
  JOIN edges e2 ON e2.user_id = p.user_b AND e2.friend_id = e1.friend_id
),
counts0 AS (
  SELECT p.user_a, p.user_b, CAST(count(m.friend_id) AS BIGINT) AS mutual_count
  FROM pairs p LEFT JOIN mrows m ON m.user_a = p.user_a AND m.user_b = p.user_b
  GROUP BY 1, 2
)"""

# One profile per user with the birth date parsed as month/day/year.
_PROFILES = """
prof AS (
  SELECT DISTINCT ON (user_id) user_id, first_name, last_name, address, city, state, zipcode,
         country, username,
         CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN TRY_CAST(try_strptime(dob, '%m/%d/%Y') AS DATE) END AS dob
  FROM profiles
),
aged AS (
  SELECT *, CAST(abs(date_diff('day', dob, DATE '2026-01-01')) AS INTEGER) AS age_days,
         CAST(2026 - year(dob) - CASE WHEN 1 < month(dob) OR (1 = month(dob) AND 1 < day(dob))
                                      THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM prof
)"""

FRIEND_EDGES_SQL = "WITH" + _EDGES + "\nSELECT user_id, friend_id FROM edges"

FRIEND_PAIRS_SQL = "WITH" + _PAIRS + "\nSELECT user_a, user_b FROM pairs"

MUTUAL_FRIEND_ROWS_SQL = "WITH" + _PAIRS + "\nSELECT user_a, user_b, friend_id FROM mrows"

MUTUAL_FRIEND_COUNTS_SQL = "WITH" + _PAIRS + "\nSELECT * FROM counts0 WHERE mutual_count > 0"

MUTUAL_FRIEND_LISTS_SQL = "WITH" + _PAIRS + """
SELECT user_a, user_b, list_sort(list(friend_id)) AS mutual FROM mrows GROUP BY 1, 2"""

MUTUAL_FRIENDS_REPORT_SQL = "WITH" + _PAIRS + """
SELECT user_a || ',' || user_b AS pair,
       array_to_string(list_sort(list(friend_id)), ', ') AS friends
FROM mrows GROUP BY user_a, user_b"""

TOP_MUTUAL_PAIRS_SQL = "WITH" + _PAIRS + """
SELECT * FROM counts0 ORDER BY mutual_count DESC, user_a, user_b LIMIT 10"""

TOP_MUTUAL_COUNT_LEVELS_SQL = "WITH" + _PAIRS + """,
firsts AS (SELECT mutual_count, arg_min(user_a, (user_a, user_b)) AS user_a,
                  arg_min(user_b, (user_a, user_b)) AS user_b
           FROM counts0 GROUP BY mutual_count)
SELECT user_a, user_b, mutual_count FROM firsts ORDER BY mutual_count DESC LIMIT 10"""

MUTUAL_COUNTS_TEXT_SORTED_SQL = "WITH" + _PAIRS + """
SELECT user_a || ',' || user_b AS pair, mutual_count FROM counts0 WHERE mutual_count > 0"""

MUTUAL_COUNT_HISTOGRAM_SQL = "WITH" + _PAIRS + """
SELECT mutual_count, CAST(count(*) AS BIGINT) AS friendships FROM counts0 GROUP BY 1"""

FRIEND_TRIANGLE_TOTAL_SQL = "WITH" + _PAIRS + """
SELECT CAST(count(*) AS BIGINT) AS triangles
FROM pairs p1 JOIN pairs p2 ON p2.user_a = p1.user_b JOIN pairs p3 ON p3.user_a = p1.user_a AND p3.user_b = p2.user_b"""

PARSE_FRIEND_LISTS_SQL = """
WITH tok AS (
  SELECT user_id, trim(t, ' ') AS t
  FROM (SELECT user_id, unnest(string_split(coalesce(friends, ''), ',')) AS t FROM friend_lists)
)
SELECT user_id,
       coalesce(list_sort(list(DISTINCT TRY_CAST(t AS BIGINT)) FILTER (
         WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) <> user_id)), []) AS friends
FROM tok GROUP BY user_id"""

PARSE_PROFILES_SQL = "WITH" + _PROFILES + "\nSELECT * EXCLUDE (age_days, age) FROM aged"

PROFILE_AGES_SQL = "WITH" + _PROFILES + """
SELECT user_id, age_days, CAST(age_days // 365 AS INTEGER) AS age_365, CASE WHEN dob IS NOT NULL THEN age END AS age
FROM aged"""

_FRIEND_AGES = "WITH" + _EDGES + "," + _PROFILES + """,
fa AS (SELECT e.user_id, e.friend_id, a.age_days, a.age FROM edges e JOIN aged a ON a.user_id = e.friend_id
       WHERE a.dob IS NOT NULL)"""

YOUNGEST_FRIEND_SQL = _FRIEND_AGES + """
SELECT user_id, arg_min(friend_id, (age_days, friend_id)) AS friend_id, min(age_days) AS age_days
FROM fa GROUP BY user_id"""

AVERAGE_FRIEND_AGE_SQL = _FRIEND_AGES + """
SELECT user_id, avg(age) AS avg_age FROM fa GROUP BY user_id"""

YOUNGEST_FRIEND_TOP_USERS_SQL = _FRIEND_AGES + """,
y AS (SELECT user_id, arg_min(friend_id, (age_days, friend_id)) AS friend_id, min(age_days) AS age_days
      FROM fa GROUP BY user_id ORDER BY age_days, user_id LIMIT 10)
SELECT y.user_id, p.address, p.city, p.state, y.friend_id, CAST(y.age_days // 365 AS INTEGER) AS min_age
FROM y JOIN prof p ON p.user_id = y.user_id"""

OLDEST_AVERAGE_FRIEND_AGE_TOP_USERS_SQL = _FRIEND_AGES + """,
v AS (SELECT user_id, avg(age) AS avg_age FROM fa GROUP BY user_id ORDER BY avg_age DESC, user_id LIMIT 15)
SELECT v.user_id, p.address, p.city, p.state, v.avg_age FROM v JOIN prof p ON p.user_id = v.user_id"""

_NAMED = "WITH" + _PAIRS + "," + _PROFILES + """,
named AS (SELECT m.user_a, m.user_b, m.friend_id, p.first_name, p.state
          FROM mrows m JOIN prof p ON p.user_id = m.friend_id)"""

MUTUAL_FRIEND_PROFILES_SQL = _NAMED + "\nSELECT * FROM named"

MUTUAL_FRIEND_STATES_REPORT_SQL = _NAMED + """
SELECT user_a || ',' || user_b AS pair,
       '[' || array_to_string(list(coalesce(first_name, '') || ': ' || coalesce(state, '') ORDER BY friend_id), ', ') || ']' AS friends
FROM named GROUP BY user_a, user_b"""

TOP_PAIRS_WITH_PROFILES_SQL = "WITH" + _PAIRS + "," + _PROFILES + """,
top AS (SELECT * FROM counts0 ORDER BY mutual_count DESC, user_a, user_b LIMIT 10)
SELECT t.user_a, t.user_b, t.mutual_count, a.first_name AS first_name_a, a.city AS city_a,
       CASE WHEN a.dob IS NOT NULL THEN a.age END AS age_a,
       b.first_name AS first_name_b, b.city AS city_b, CASE WHEN b.dob IS NOT NULL THEN b.age END AS age_b
FROM top t JOIN aged a ON a.user_id = t.user_a JOIN aged b ON b.user_id = t.user_b"""

FRIEND_LIST_QUALITY_SQL = """
WITH tok AS (
  SELECT user_id, friends, unnest(string_split(friends, ',')) AS token FROM friend_lists
), rows AS (
  SELECT count(*) FILTER (WHERE friends IS NULL OR friends = '') AS empty_rows FROM friend_lists
)
SELECT CAST(count(token) AS BIGINT) AS tokens_seen,
       CAST(count(*) FILTER (WHERE trim(token, ' ') = '') AS BIGINT) AS blank_tokens,
       CAST(count(*) FILTER (WHERE trim(token, ' ') <> '' AND NOT (regexp_full_match(trim(token, ' '), '[+-]?[0-9]+')
                              AND TRY_CAST(trim(token, ' ') AS BIGINT) IS NOT NULL)) AS BIGINT) AS malformed_tokens,
       CAST(count(*) FILTER (WHERE regexp_full_match(trim(token, ' '), '[+-]?[0-9]+')
                              AND TRY_CAST(trim(token, ' ') AS BIGINT) = user_id) AS BIGINT) AS self_tokens,
       CAST(any_value(empty_rows) AS BIGINT) AS empty_rows
FROM tok, rows"""

PROFILE_DATE_QUALITY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                                               AND try_strptime(dob, '%m/%d/%Y') IS NOT NULL, false)) AS BIGINT) AS undated_rows
FROM profiles"""

TOP_MUTUAL_PAIRS_REPORT_SQL = "WITH" + _PAIRS + """,
top AS (SELECT * FROM counts0 ORDER BY mutual_count DESC, user_a, user_b LIMIT 10)
SELECT t.user_a || ',' || t.user_b AS pair, t.mutual_count,
       coalesce(array_to_string(list_sort(list(m.friend_id) FILTER (WHERE m.friend_id IS NOT NULL)), ', '), '') AS friends
FROM top t LEFT JOIN mrows m ON m.user_a = t.user_a AND m.user_b = t.user_b
GROUP BY t.user_a, t.user_b, t.mutual_count"""

FRIEND_SUGGESTIONS_SQL = "WITH" + _EDGES + """,
shared AS (
  SELECT x.user_id, y.user_id AS suggested_id, CAST(count(*) AS BIGINT) AS mutual_count
  FROM edges x JOIN edges y ON y.friend_id = x.friend_id AND y.user_id <> x.user_id
  GROUP BY 1, 2
)
SELECT user_id, suggested_id, mutual_count,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, suggested_id) AS INTEGER) AS rank
FROM shared s WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = s.user_id AND e.friend_id = s.suggested_id)
QUALIFY rank <= 10"""
