"""DuckDB SQL stating what the news jobs return, over the raw tables."""

from tessera.functions.stopwords import ENGLISH_STOP_WORDS

# Message decoding: keep only the ASCII bytes of the value (every multi-byte or
# malformed sequence consists of bytes >= 0x80), then split at the first '||'.
_DECODED = r"""
ascii AS (
  SELECT kpartition, msg_offset, key,
         decode(unhex(array_to_string(list_filter(regexp_extract_all(hex(value), '..'),
                                                  lambda x: x < '80'), ''))) AS s
  FROM news_messages
),
decoded AS (
  SELECT kpartition, msg_offset, key,
         CASE WHEN instr(s, '||') > 0 AND regexp_full_match(s[1:instr(s, '||') - 1], '[0-9]+')
              THEN TRY_CAST(s[1:instr(s, '||') - 1] AS INTEGER) END AS label,
         CASE WHEN instr(s, '||') > 0 THEN s[instr(s, '||') + 2:] END AS text
  FROM ascii
),
corpus AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5('0:' || text), 1, 8)) AS BIGINT) % 100 < 10
                 THEN 'test' ELSE 'train' END AS split
  FROM decoded WHERE label IS NOT NULL AND text IS NOT NULL
)"""

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

# Distinct [a-z0-9]+ runs in order of first occurrence, without stop words.
_TOKENS = """,
runs AS (SELECT *, regexp_extract_all(lower(text), '[a-z0-9]+') AS r FROM {source} WHERE text IS NOT NULL),
tokenized AS (
  SELECT *, list_filter(r, lambda x, i: list_position(r, x) = i AND NOT list_contains(""" + _STOP_LIST + """, x)) AS tokens
  FROM runs
)"""

_ARTICLES = """
numbered AS (
  SELECT page_id, unnest(response.results) AS a, generate_subscripts(response.results, 1) AS pos
  FROM news_pages
  WHERE (response.status IS NULL OR response.status <> 'error') AND response.results IS NOT NULL
),
articles AS (
  SELECT CAST(row_number() OVER (ORDER BY page_id, pos) - 1 AS BIGINT) AS seq,
         a.id AS article_id, a.sectionName AS section, a.fields.headline AS headline,
         a.fields.bodyText AS body
  FROM numbered
),
labels AS (
  SELECT section, CAST(row_number() OVER (ORDER BY min(seq)) - 1 AS INTEGER) AS label
  FROM articles WHERE section IS NOT NULL GROUP BY section
)"""

DECODE_NEWS_MESSAGES_SQL = "WITH" + _DECODED + "\nSELECT kpartition, msg_offset, label, text FROM decoded"

STREAM_DECODE_MESSAGES_SQL = DECODE_NEWS_MESSAGES_SQL

ARCHIVE_NEWS_STREAM_SQL = "WITH" + _DECODED + "\nSELECT text, label FROM corpus"

STREAM_SECTION_COUNTS_SQL = "WITH" + _DECODED + """
SELECT label, CAST(count(*) AS BIGINT) AS messages FROM corpus GROUP BY label"""

SPLIT_NEWS_CORPUS_SQL = "WITH" + _DECODED + "\nSELECT kpartition, msg_offset, split FROM corpus"

TOKENIZE_NEWS_CORPUS_SQL = "WITH" + _DECODED + _TOKENS.format(source="decoded") + """
SELECT kpartition, msg_offset, tokens FROM tokenized"""

TFIDF_NEWS_FEATURES_SQL = "WITH" + _DECODED + _TOKENS.format(source="corpus") + """,
terms AS (SELECT kpartition, msg_offset, split, unnest(tokens) AS term FROM tokenized),
n AS (SELECT count(*) AS n FROM corpus WHERE split = 'train'),
dfs AS (SELECT term, count(*) AS df FROM terms WHERE split = 'train' GROUP BY term),
idf AS (SELECT term, ln((1 + n) / (1 + df)) + 1 AS idf FROM dfs, n)
SELECT t.kpartition, t.msg_offset, t.term,
       i.idf / sqrt(sum(i.idf * i.idf) OVER (PARTITION BY t.kpartition, t.msg_offset)) AS weight
FROM terms t JOIN idf i ON i.term = t.term"""

FLATTEN_NEWS_PAGES_SQL = "WITH" + _ARTICLES + "\nSELECT seq, article_id, section, headline, body FROM articles"

SECTION_LABELS_SQL = "WITH" + _ARTICLES + "\nSELECT section, label FROM labels"

PUBLISH_NEWS_ARTICLES_SQL = "WITH" + _ARTICLES + """
SELECT CAST(a.seq AS VARCHAR) AS key,
       l.label || '||' || coalesce(a.headline, '') || coalesce(a.body, '') AS value
FROM articles a JOIN labels l ON l.section = a.section"""

LOAD_NEWS_RESPONSES_SQL = """
WITH docs AS (
  SELECT response_id, CAST(body AS JSON) AS doc FROM news_responses
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
listed AS (
  SELECT response_id, doc, unnest(range(CAST(json_array_length(doc, '$.response.results') AS BIGINT))) AS position
  FROM docs WHERE json_type(doc, '$.response.results') = 'ARRAY'
),
found AS (SELECT response_id, position, json_extract(doc, '$.response.results[' || position || ']') AS a FROM listed),
named AS (SELECT *, a ->> '$.id' AS article_id FROM found WHERE a ->> '$.id' IS NOT NULL)
SELECT article_id, a ->> '$.sectionName' AS section, a ->> '$.webPublicationDate' AS published,
       a ->> '$.fields.headline' AS headline, a ->> '$.fields.bodyText' AS body
FROM named QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY response_id DESC, position DESC) = 1"""

# Label and time of every well-formed message of the topic, in all its deliveries.
_SECTION_TIMES = r"""
topic AS (
  SELECT ts, value FROM news_messages UNION ALL SELECT ts, value FROM news_live_1
  UNION ALL SELECT ts, value FROM news_live_2 UNION ALL SELECT ts, value FROM news_live_3
),
topic_ascii AS (
  SELECT ts, decode(unhex(array_to_string(list_filter(regexp_extract_all(hex(value), '..'), lambda x: x < '80'), ''))) AS s FROM topic
),
times AS (
  SELECT TRY_CAST(s[1:instr(s, '||') - 1] AS INTEGER) AS label, ts
  FROM topic_ascii WHERE instr(s, '||') > 0 AND regexp_full_match(s[1:instr(s, '||') - 1], '[0-9]+')
)"""

SECTION_MESSAGES_BY_HOUR_SQL = "WITH" + _SECTION_TIMES + """
SELECT label, CAST(date_trunc('hour', ts) AS TIMESTAMP) AS hour, count(*) AS messages
FROM times WHERE label IS NOT NULL GROUP BY 1, 2"""

SILENT_SECTIONS_SQL = "WITH" + _SECTION_TIMES + """,
following AS (
  SELECT label, ts, lead(ts) OVER (PARTITION BY label ORDER BY ts) AS next, (SELECT max(ts) FROM times WHERE label IS NOT NULL) AS newest
  FROM times WHERE label IS NOT NULL
)
SELECT label, ts AS silent_since, next AS resumed_at FROM following WHERE coalesce(next, newest) > ts + INTERVAL 24 HOUR"""
