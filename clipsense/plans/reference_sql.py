"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a standalone query over the input tables registered as views
under their own names. Tests run them next to the Spark plans on small inputs
and compare the rows. Shared common-table expressions are composed from the
fragment constants at the top.
"""

# Each comment once: latest captured state, first seq and number of captures.
CURRENT_COMMENTS_CTE = """
current_comments AS (
  SELECT video_id, author, published_at, text,
         arg_max({'seq': seq, 'like_count': like_count}, (captured_at, seq)).seq AS seq,
         max(captured_at) AS captured_at,
         arg_max({'seq': seq, 'like_count': like_count}, (captured_at, seq)).like_count AS like_count,
         min(seq) AS first_seq,
         count(DISTINCT captured_at) AS n_captures
  FROM comment_captures
  GROUP BY video_id, author, published_at, text
)"""

# Lexicon score of every comment row, by exact integer arithmetic in units of
# 1e-10 and half-up rounding to 6 places. Columns: seq, score_units (1e-6).
SCORES_CTE = r"""
tok_lists AS (
  SELECT seq, regexp_extract_all(lower(text), '[\p{L}\p{N}'']+') AS toks FROM comment_captures
),
toks AS (
  SELECT seq, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS pos FROM tok_lists
),
lx AS (
  SELECT t.seq, t.pos, l.kind, CAST(round(l.weight * 1000000) AS HUGEINT) AS w6
  FROM toks t JOIN lexicon_terms l ON lower(l.term) = t.tok
),
contrib AS (
  SELECT c.seq,
         CASE WHEN p1.kind = 'intensifier'
              THEN greatest(-10000000000, least(10000000000, c.w6 * p1.w6 // 100))
              ELSE c.w6 * 10000 END AS w10,
         CASE WHEN p1.kind = 'negator' THEN p1.w6
              WHEN p1.kind = 'intensifier' AND p2.kind = 'negator' THEN p2.w6 END AS n6
  FROM lx c
  LEFT JOIN lx p1 ON p1.seq = c.seq AND p1.pos = c.pos - 1
  LEFT JOIN lx p2 ON p2.seq = c.seq AND p2.pos = c.pos - 2
  WHERE c.kind = 'polarity'
),
sums AS (
  SELECT seq, sum(CASE WHEN n6 IS NULL THEN w10 ELSE w10 * n6 // 1000000 END) AS total, count(*) AS n
  FROM contrib GROUP BY seq
),
scores AS (
  SELECT c.seq,
         CASE WHEN s.n IS NULL THEN 0
              ELSE sign(s.total) * ((2 * abs(s.total) + s.n * 10000) // (2 * s.n * 10000)) END AS score_units
  FROM comment_captures c LEFT JOIN sums s USING (seq)
)"""

COMMENT_SENTIMENT_SQL = "WITH" + SCORES_CTE + """
SELECT c.seq, c.video_id, c.author, c.published_at, c.like_count,
       CAST(s.score_units AS DOUBLE) / 1000000 AS score,
       CASE WHEN s.score_units > 200000 THEN 1 ELSE 0 END AS is_positive,
       CASE WHEN s.score_units < -200000 THEN 1 ELSE 0 END AS is_negative,
       CASE WHEN s.score_units > 200000 THEN 'positive'
            WHEN s.score_units < -200000 THEN 'negative' ELSE 'neutral' END AS sentiment_class,
       c.published_at AS event_time
FROM comment_captures c JOIN scores s USING (seq)
"""

CURRENT_COMMENTS_SQL = "WITH" + CURRENT_COMMENTS_CTE + """
SELECT * FROM current_comments
"""

# White space as Python's str.split() sees it.
_WS = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]+"

# Current comments with their score (units of 1e-6) and class.
SCORED_CURRENT_CTE = CURRENT_COMMENTS_CTE + "," + SCORES_CTE + """,
scored AS (
  SELECT cc.*, s.score_units,
         CAST(s.score_units AS DOUBLE) / 1000000 AS score,
         CASE WHEN s.score_units > 200000 THEN 1 ELSE 0 END AS is_positive,
         CASE WHEN s.score_units < -200000 THEN 1 ELSE 0 END AS is_negative,
         CASE WHEN s.score_units > 200000 THEN 'positive'
              WHEN s.score_units < -200000 THEN 'negative' ELSE 'neutral' END AS sentiment_class
  FROM current_comments cc JOIN scores s USING (seq)
)"""

# Token-mode watch-list tags of every comment row.
TAGS_CTE = rf"""
watch AS (SELECT list(DISTINCT lower(term)) AS terms FROM watch_terms),
tag_lists AS (
  SELECT c.seq,
         coalesce(list_transform(
           list_filter(string_split_regex(lower(c.text), '{_WS}'),
                       lambda t: t <> '' AND list_contains(w.terms, t)),
           lambda t: '#' || t), []) AS tags
  FROM comment_captures c, watch w
),
tags AS (
  SELECT seq, tags, CASE WHEN len(tags) > 0 THEN array_to_string(tags, '|') ELSE 'N/A' END AS tag_key
  FROM tag_lists
)"""

WATCHLIST_TAGS_SQL = "WITH" + TAGS_CTE + """
SELECT seq, tags, tag_key FROM tags
"""

CLEAN_COMMENT_TEXT_SQL = rf"""
SELECT seq,
       array_to_string(list_filter(string_split_regex(
         regexp_replace(text, '[^\p{{L}}\p{{N}}_\p{{Z}}\x09-\x0D\x1C-\x1F\x85]', '', 'g'), '{_WS}'),
         lambda t: t <> '')[1:1000], ' ') AS clean_text
FROM comment_captures
"""

VALIDATE_COMMENT_CAPTURES_SQL = """
SELECT seq,
       CASE WHEN author IS NULL THEN 'null_author'
            WHEN published_at IS NULL THEN 'null_published_at'
            WHEN published_at > captured_at THEN 'published_after_capture'
            WHEN text IS NULL THEN 'null_text'
            WHEN like_count < 0 THEN 'negative_likes' END AS reason
FROM comment_captures
WHERE author IS NULL OR published_at IS NULL OR published_at > captured_at OR text IS NULL OR like_count < 0
"""

STRONG_COMMENTS_SQL = "WITH" + SCORES_CTE + """
SELECT c.seq, c.video_id, c.author, c.published_at, CAST(s.score_units AS DOUBLE) / 1000000 AS score
FROM comment_captures c JOIN scores s USING (seq)
WHERE abs(s.score_units) > 200000
"""

TAGGED_COMMENTS_SQL = "WITH" + TAGS_CTE + """
SELECT c.seq, c.video_id, t.tag_key FROM comment_captures c JOIN tags t USING (seq) WHERE t.tag_key <> 'N/A'
"""

COMMENTS_WITH_TAGS_SQL = "WITH" + CURRENT_COMMENTS_CTE + "," + TAGS_CTE + """
SELECT cc.seq, cc.video_id,
       list_sort(list_distinct(list_filter(t.tags, lambda x: x IN ('#budget', '#transit')))) AS matched
FROM current_comments cc JOIN tags t USING (seq)
WHERE len(list_filter(t.tags, lambda x: x IN ('#budget', '#transit'))) > 0
"""

LATEST_COMMENT_CAPTURE_SQL = """
SELECT c.* FROM comment_captures c
JOIN (SELECT video_id, max(captured_at) AS m FROM comment_captures GROUP BY video_id) l
  ON l.video_id = c.video_id AND c.captured_at = l.m
"""

VIDEO_SENTIMENT_WINDOWS_SQL = "WITH" + SCORED_CURRENT_CTE + """
SELECT video_id, date_trunc('hour', published_at) AS window_start,
       date_trunc('hour', published_at) + INTERVAL 1 HOUR AS window_end,
       sum(is_positive) AS sum_positive, sum(is_negative) AS sum_negative, count(*) AS total
FROM scored WHERE published_at IS NOT NULL GROUP BY 1, 2, 3
"""

AUTHOR_WINDOWS_CTE = """
author_windows AS (
  SELECT author, video_id, date_trunc('hour', published_at) AS window_start,
         date_trunc('hour', published_at) + INTERVAL 1 HOUR AS window_end,
         count(*) AS num_comments,
         CAST(sum(score_units) AS DOUBLE) / count(*) / 1000000 AS avg_sentiment
  FROM scored WHERE published_at IS NOT NULL AND abs(score_units) > 200000
  GROUP BY 1, 2, 3, 4
)"""

AUTHOR_SENTIMENT_WINDOWS_SQL = "WITH" + SCORED_CURRENT_CTE + "," + AUTHOR_WINDOWS_CTE + """
SELECT * FROM author_windows
"""

WATCH_WINDOWS_CTE = """
watch_windows AS (
  SELECT t.tag_key, s.video_id, date_trunc('hour', s.published_at) AS window_start,
         date_trunc('hour', s.published_at) + INTERVAL 1 HOUR AS window_end,
         count(*) AS num_comments,
         CAST(sum(s.score_units) AS DOUBLE) / count(*) / 1000000 AS avg_sentiment
  FROM scored s JOIN tags t USING (seq)
  WHERE s.published_at IS NOT NULL AND abs(s.score_units) > 200000 AND t.tag_key <> 'N/A'
  GROUP BY 1, 2, 3, 4
)"""

WATCHLIST_WINDOWS_SQL = "WITH" + SCORED_CURRENT_CTE + "," + TAGS_CTE + "," + WATCH_WINDOWS_CTE + """
SELECT * FROM watch_windows
"""

WATCHLIST_WINDOWS_PER_TAG_SQL = "WITH" + SCORED_CURRENT_CTE + "," + TAGS_CTE + """,
per_tag AS (
  SELECT DISTINCT s.seq, unnest(t.tags) AS tag FROM scored s JOIN tags t USING (seq)
)
SELECT p.tag, s.video_id, date_trunc('hour', s.published_at) AS window_start,
       date_trunc('hour', s.published_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS num_comments, CAST(sum(s.score_units) AS DOUBLE) / count(*) / 1000000 AS avg_sentiment
FROM scored s JOIN per_tag p USING (seq)
WHERE s.published_at IS NOT NULL AND abs(s.score_units) > 200000
GROUP BY 1, 2, 3, 4
"""

# Served video table: conformed captures merged by video id.
CONFORMED_CTE = rf"""
cleaned AS (
  SELECT *,
    array_to_string(list_filter(string_split_regex(
      regexp_replace(title, '[^\p{{L}}\p{{N}}_\p{{Z}}\x09-\x0D\x1C-\x1F\x85]', '', 'g'), '{_WS}'),
      lambda t: t <> '')[1:100], ' ') AS t_clean,
    array_to_string(list_filter(string_split_regex(
      regexp_replace(description, '[^\p{{L}}\p{{N}}_\p{{Z}}\x09-\x0D\x1C-\x1F\x85]', '', 'g'), '{_WS}'),
      lambda t: t <> '')[1:100], ' ') AS d_clean
  FROM video_captures
),
conformed AS (
  SELECT seq, video_id, captured_at, published_at, channel_id, channel_title,
    CASE WHEN t_clean IS NULL OR t_clean = '' OR regexp_matches(t_clean, '[^\x00-\x7F]') THEN 'N/A' ELSE t_clean END AS title,
    CASE WHEN d_clean IS NULL OR d_clean = '' OR regexp_matches(d_clean, '[^\x00-\x7F]') THEN 'N/A' ELSE d_clean END AS description,
    CASE WHEN regexp_full_match(trim(category_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(category_id) AS INTEGER) END AS category_id,
    coalesce(CASE WHEN regexp_full_match(trim(view_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(view_count) AS BIGINT) END, 0) AS view_count,
    coalesce(CASE WHEN regexp_full_match(trim(like_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(like_count) AS BIGINT) END, 0) AS like_count,
    coalesce(CASE WHEN regexp_full_match(trim(favorite_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(favorite_count) AS BIGINT) END, 0) AS favorite_count,
    coalesce(CASE WHEN regexp_full_match(trim(comment_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(comment_count) AS BIGINT) END, 0) AS comment_count
  FROM cleaned
),
served_videos AS (
  SELECT video_id,
    arg_min({{'published_at': published_at, 'channel_id': channel_id, 'channel_title': channel_title,
              'title': title, 'description': description, 'category_id': category_id}}, seq) AS f,
    arg_max({{'view_count': view_count, 'like_count': like_count, 'favorite_count': favorite_count,
              'comment_count': comment_count}}, seq) AS l,
    min(seq) AS created_seq, max(seq) AS updated_seq
  FROM conformed GROUP BY video_id
),
videos AS (
  SELECT video_id, f.published_at, f.channel_id, f.channel_title, f.title, f.description, f.category_id,
         l.view_count, l.like_count, l.favorite_count, l.comment_count, created_seq, updated_seq
  FROM served_videos
)"""

CONFORM_VIDEOS_SQL = "WITH" + CONFORMED_CTE + """
SELECT * FROM conformed
"""

UPSERT_VIDEOS_SQL = "WITH" + CONFORMED_CTE + """
SELECT * FROM videos
"""

DAILY_CTE = """
daily AS (
  SELECT CAST(captured_at AS DATE) AS capture_day, arg_max(v, (captured_at, seq)) AS r
  FROM video_captures v GROUP BY video_id, CAST(captured_at AS DATE)
)"""

LATEST_DAILY_VIDEO_CAPTURE_SQL = "WITH" + DAILY_CTE + """
SELECT r.video_id, capture_day, r.seq, r.captured_at, r.published_at, r.channel_id, r.title, r.description,
       r.channel_title, r.category_id, r.tags, r.view_count, r.like_count, r.favorite_count, r.comment_count
FROM daily
"""

VIDEO_VIEW_GROWTH_SQL = "WITH" + DAILY_CTE + """,
d AS (
  SELECT r.video_id AS video_id, capture_day,
         CASE WHEN regexp_full_match(trim(r.view_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.view_count) AS BIGINT) END AS view_count
  FROM daily
)
SELECT video_id, capture_day, view_count,
       lag(capture_day) OVER (PARTITION BY video_id ORDER BY capture_day) AS prev_day,
       view_count - lag(view_count) OVER (PARTITION BY video_id ORDER BY capture_day) AS view_delta
FROM d
"""

TRENDING_VIDEO_RANKING_SQL = "WITH" + DAILY_CTE + """,
d AS (
  SELECT capture_day, r.video_id AS video_id, r.title AS title,
         coalesce(CASE WHEN regexp_full_match(trim(r.view_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.view_count) AS BIGINT) END, 0) AS view_count
  FROM daily
),
r AS (SELECT *, row_number() OVER (PARTITION BY capture_day ORDER BY view_count DESC, video_id) AS rank FROM d)
SELECT capture_day, CAST(rank AS INTEGER) AS rank, video_id, view_count, title FROM r WHERE rank <= 10
"""

LATEST_TRANSCRIPT_CAPTURE_SQL = """
SELECT video_id, lang,
       arg_max(capture_id, (captured_at, capture_id)) AS capture_id,
       max(captured_at) AS captured_at,
       CAST(arg_max(len(segments), (captured_at, capture_id)) AS INTEGER) AS n_segments,
       count(*) AS n_captures
FROM transcript_captures GROUP BY video_id, lang
"""

SEGMENTS_CTE = """
chosen AS (
  SELECT video_id, arg_max(capture_id, (captured_at, CASE WHEN lang = 'en' THEN 1 ELSE 0 END, capture_id)) AS capture_id
  FROM transcript_captures WHERE lang IN ('en', 'en-US') GROUP BY video_id
),
segs AS (
  SELECT t.video_id, t.capture_id, t.lang, unnest(range(0, len(t.segments))) AS seg_index,
         unnest(t.segments) AS seg
  FROM transcript_captures t JOIN chosen c USING (video_id, capture_id)
),
segments AS (
  SELECT video_id, capture_id, lang, CAST(seg_index AS INTEGER) AS seg_index,
         seg.text AS text, seg.start AS start, seg.duration AS duration
  FROM segs
)"""

EXTRACT_TRANSCRIPT_SEGMENTS_SQL = "WITH" + SEGMENTS_CTE + """
SELECT * FROM segments
"""

TOKENS_CTE = SEGMENTS_CTE + r""",
stops AS (SELECT list(lower(word)) AS words FROM stop_words),
tokens AS (
  SELECT s.video_id, s.seg_index,
         coalesce(list_filter(regexp_extract_all(lower(s.text), '[\p{L}\p{N}_]{2,}'),
                              lambda t: NOT list_contains(w.words, t)), []) AS tokens
  FROM segments s, stops w
),
grams AS (
  SELECT video_id, seg_index, n, CAST(pos AS INTEGER) AS pos, array_to_string(tokens[pos + 1: pos + n], ' ') AS ngram
  FROM (SELECT video_id, seg_index, tokens, unnest([2, 3]) AS n FROM tokens)
  CROSS JOIN LATERAL (SELECT unnest(range(0, greatest(len(tokens) - n + 1, 0))) AS pos)
),
counts AS (SELECT video_id, ngram, count(*) AS frequency FROM grams GROUP BY 1, 2),
top_phrases AS (
  SELECT * FROM (
    SELECT video_id, CAST(row_number() OVER (PARTITION BY video_id ORDER BY frequency DESC, ngram DESC) AS INTEGER) AS rank,
           ngram, frequency FROM counts)
  WHERE rank <= 10
)"""

TRANSCRIPT_TOKENS_SQL = "WITH" + TOKENS_CTE + """
SELECT video_id, seg_index, tokens FROM tokens
"""

SEGMENT_NGRAMS_SQL = "WITH" + TOKENS_CTE + """
SELECT video_id, seg_index, n, pos, ngram FROM grams
"""

TRANSCRIPT_NGRAM_COUNTS_SQL = "WITH" + TOKENS_CTE + """
SELECT * FROM counts
"""

TOP_TRANSCRIPT_PHRASES_SQL = "WITH" + TOKENS_CTE + """
SELECT * FROM top_phrases
"""

TRANSCRIPT_TFIDF_TERMS_SQL = "WITH" + TOKENS_CTE + """,
tf AS (SELECT video_id, term, count(*) AS tf FROM (SELECT video_id, unnest(tokens) AS term FROM tokens) GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
n AS (SELECT count(DISTINCT video_id) AS n FROM tf),
s AS (SELECT tf.video_id, tf.term, tf.tf, df.df, tf.tf * (ln((1 + n.n) / (1 + df.df)) + 1) AS score
      FROM tf JOIN df USING (term), n),
r AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY score DESC, term) AS rank FROM s)
SELECT video_id, CAST(rank AS INTEGER) AS rank, term, tf, df, score FROM r WHERE rank <= 10
"""

COMMENT_WORD_CLOUD_SQL = "WITH" + CURRENT_COMMENTS_CTE + r""",
stops AS (SELECT list(lower(word)) AS words FROM stop_words),
w AS (
  SELECT video_id, unnest(list_filter(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}'),
                                      lambda t: NOT list_contains(s.words, t))) AS words
  FROM current_comments, stops s
),
c AS (SELECT video_id, words, count(*) AS frequency FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY frequency DESC, words) AS rank FROM c)
SELECT video_id, CAST(rank AS INTEGER) AS rank, words, frequency FROM r WHERE rank <= 20
"""

HEADLINE_MEASURES_SQL = "WITH" + SCORED_CURRENT_CTE + """,
classes AS (SELECT unnest(['positive', 'negative', 'neutral', 'all']) AS class),
g AS (
  SELECT coalesce(sentiment_class, 'all') AS class, count(*) AS comments,
         sum(coalesce(like_count, 0)) AS likes, count(DISTINCT video_id) AS videos
  FROM scored GROUP BY ROLLUP (sentiment_class)
)
SELECT c.class, coalesce(g.comments, 0) AS comments, coalesce(g.likes, 0) AS likes, coalesce(g.videos, 0) AS videos
FROM classes c LEFT JOIN g USING (class)
"""

SENTIMENT_TREND_SQL = "WITH" + SCORED_CURRENT_CTE + """,
rws AS (SELECT *, CAST(published_at AS DATE) AS day FROM scored WHERE published_at IS NOT NULL),
by_class AS (SELECT day, sentiment_class AS class, count(*) AS comments, sum(coalesce(like_count, 0)) AS likes
             FROM rws GROUP BY 1, 2),
by_day AS (SELECT day, count(DISTINCT video_id) AS videos, count(*) AS day_comments FROM rws GROUP BY 1)
SELECT day, class, comments, likes, videos, comments / videos AS comments_per_video, likes / day_comments AS likes_per_comment
FROM by_class JOIN by_day USING (day)
"""

VIDEO_WINDOWS_CTE = """
video_windows AS (
  SELECT video_id, date_trunc('hour', published_at) AS window_start,
         sum(is_positive) AS sum_positive, sum(is_negative) AS sum_negative, count(*) AS total
  FROM scored WHERE published_at IS NOT NULL GROUP BY 1, 2
)"""

VIDEO_SENTIMENT_SUMMARY_SQL = "WITH" + SCORED_CURRENT_CTE + "," + VIDEO_WINDOWS_CTE + """
SELECT video_id, sum(sum_positive) AS positive, sum(sum_negative) AS negative,
       sum(total) - sum(sum_positive) - sum(sum_negative) AS neutral, sum(total) AS total,
       (sum(sum_positive) - sum(sum_negative)) / sum(total) AS gauge
FROM video_windows
WHERE window_start >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-15 00:00:00+00'
GROUP BY video_id
"""

VIDEO_HOURLY_TREND_SQL = "WITH" + SCORED_CURRENT_CTE + """
SELECT video_id, CAST(hour(published_at) AS INTEGER) AS hour,
       count(*) FILTER (WHERE sentiment_class = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment_class = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment_class = 'neutral') AS neutral
FROM scored WHERE published_at IS NOT NULL GROUP BY 1, 2
"""

VIDEO_DETAIL_SQL = "WITH" + SCORED_CURRENT_CTE + "," + CONFORMED_CTE + "," + TOKENS_CTE + """,
pl AS (SELECT video_id, list(ngram ORDER BY rank) AS top_phrases FROM top_phrases GROUP BY 1)
SELECT s.seq, s.video_id, s.author, s.published_at, s.text, s.score, s.sentiment_class,
       v.title, v.channel_title, v.view_count, pl.top_phrases
FROM scored s LEFT JOIN videos v USING (video_id) LEFT JOIN pl USING (video_id)
"""

TOP_COMMENTERS_SQL = "WITH" + SCORED_CURRENT_CTE + """,
per AS (SELECT video_id, author, count(*) AS comments,
               CAST(sum(score_units) AS DOUBLE) / count(*) / 1000000 AS avg_score
        FROM scored WHERE author IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY comments DESC, author) AS rank FROM per)
SELECT video_id, CAST(rank AS INTEGER) AS rank, author, comments, avg_score FROM r WHERE rank <= 10
"""

COMMENTER_HOURLY_TREND_SQL = "WITH" + SCORED_CURRENT_CTE + """
SELECT author, date_trunc('hour', published_at) AS window_start, count(*) AS comments,
       CAST(sum(score_units) AS DOUBLE) / count(*) / 1000000 AS avg_score
FROM scored WHERE author IS NOT NULL AND published_at IS NOT NULL GROUP BY 1, 2
"""

COMMENTER_DETAIL_SQL = "WITH" + SCORED_CURRENT_CTE + "," + CONFORMED_CTE + """
SELECT s.seq, s.author, s.video_id, s.published_at, s.text, s.sentiment_class, v.title, v.channel_id
FROM scored s LEFT JOIN videos v USING (video_id) WHERE s.author IS NOT NULL
"""

AUTHOR_ACTIVITY_SQL = "WITH" + SCORED_CURRENT_CTE + "," + AUTHOR_WINDOWS_CTE + """,
rws AS (SELECT * FROM author_windows WHERE author IS NOT NULL),
tot AS (SELECT author, sum(num_comments) AS author_comments,
               sum(avg_sentiment * num_comments) / sum(num_comments) AS author_mean
        FROM rws GROUP BY 1)
SELECT r.author, r.video_id, r.window_start, r.num_comments, r.avg_sentiment, t.author_comments, t.author_mean
FROM rws r JOIN tot t USING (author)
WHERE t.author_comments >= 5 OR abs(t.author_mean) >= 0.5
"""

TAG_TIMELINE_SQL = "WITH" + SCORED_CURRENT_CTE + "," + TAGS_CTE + "," + WATCH_WINDOWS_CTE + """,
e AS (SELECT DISTINCT unnest(string_split(tag_key, '|')) AS tag, tag_key, video_id, window_start, num_comments, avg_sentiment
      FROM watch_windows)
SELECT tag, window_start, sum(num_comments) AS num_comments,
       sum(avg_sentiment * num_comments) / sum(num_comments) AS avg_sentiment, count(DISTINCT video_id) AS videos
FROM e GROUP BY 1, 2
"""

TAG_VIDEO_PHRASES_SQL = "WITH" + SCORED_CURRENT_CTE + "," + TAGS_CTE + "," + WATCH_WINDOWS_CTE + "," + TOKENS_CTE + """,
pairs AS (SELECT DISTINCT unnest(string_split(tag_key, '|')) AS tag, video_id FROM watch_windows)
SELECT p.tag, p.video_id, t.rank, t.ngram, t.frequency FROM pairs p JOIN top_phrases t USING (video_id)
"""

CHANNEL_SENTIMENT_SUMMARY_SQL = "WITH" + SCORED_CURRENT_CTE + "," + CONFORMED_CTE + """
SELECT v.channel_id, count(DISTINCT s.video_id) AS videos, count(*) AS comments,
       count(*) FILTER (WHERE s.sentiment_class = 'positive') AS positive,
       count(*) FILTER (WHERE s.sentiment_class = 'negative') AS negative,
       count(*) FILTER (WHERE s.sentiment_class = 'neutral') AS neutral,
       count(*) FILTER (WHERE s.sentiment_class = 'positive') / count(*) AS share_positive
FROM scored s JOIN videos v USING (video_id) GROUP BY 1
"""

COMMENT_COVERAGE_SQL = "WITH" + CURRENT_COMMENTS_CTE + "," + CONFORMED_CTE + """,
cap AS (SELECT video_id, count(*) AS captured FROM current_comments GROUP BY 1)
SELECT v.video_id, v.comment_count AS reported, coalesce(c.captured, 0) AS captured,
       CASE WHEN v.comment_count <> 0 THEN coalesce(c.captured, 0) / v.comment_count END AS coverage
FROM videos v LEFT JOIN cap c USING (video_id)
"""

RATING_AGREEMENT_SQL = "WITH" + SCORES_CTE + """,
rated AS (
  SELECT r.label, CASE WHEN s.score_units > 200000 THEN 'positive'
                       WHEN s.score_units < -200000 THEN 'negative' ELSE 'neutral' END AS sentiment_class
  FROM comment_ratings r JOIN scores s USING (seq)
),
c AS (SELECT label, sentiment_class, count(*) AS n FROM rated GROUP BY 1, 2)
SELECT label, sentiment_class, n, n / sum(n) OVER (PARTITION BY label) AS share FROM c
"""

# Stream outputs whose final state is fixed.

ENRICH_COMMENT_STREAM_SQL = "WITH" + SCORES_CTE + "," + TAGS_CTE + """
SELECT c.seq, c.captured_at, c.video_id, c.author, c.text, c.published_at, c.like_count,
       CAST(s.score_units AS DOUBLE) / 1000000 AS score,
       CASE WHEN s.score_units > 200000 THEN 1 ELSE 0 END AS is_positive,
       CASE WHEN s.score_units < -200000 THEN 1 ELSE 0 END AS is_negative,
       c.published_at AS event_time, t.tag_key
FROM comment_captures c JOIN scores s USING (seq) JOIN tags t USING (seq)
"""

STREAM_COMMENT_DEDUP_SQL = """
SELECT r.seq, r.captured_at, r.video_id, r.author, r.text, r.published_at, r.like_count
FROM (SELECT arg_min(c, c.seq) AS r FROM comment_captures c GROUP BY video_id, author, published_at, text)
"""

NEGATIVE_COMMENT_ALERTS_SQL = "WITH" + CURRENT_COMMENTS_CTE + "," + SCORES_CTE + """,
neg AS (
  SELECT cc.video_id, cc.published_at, cc.first_seq
  FROM current_comments cc JOIN scores s USING (seq)
  WHERE s.score_units < -200000 AND cc.published_at IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY published_at, first_seq) AS rn,
         count(*) OVER (PARTITION BY video_id) AS n
  FROM neg
)
SELECT video_id, published_at AS alert_time, n AS negative_comments FROM r WHERE rn = 11
"""

UPSERT_ENRICHED_COMMENTS_SQL = "WITH" + SCORES_CTE + "," + TAGS_CTE + rf""",
arrivals AS (
  SELECT c.seq, c.author, c.video_id, c.published_at, c.like_count, s.score_units, t.tag_key,
         array_to_string(list_filter(string_split_regex(
           regexp_replace(c.text, '[^\p{{L}}\p{{N}}_\p{{Z}}\x09-\x0D\x1C-\x1F\x85]', '', 'g'), '{_WS}'),
           lambda x: x <> '')[1:1000], ' ') AS clean
  FROM comment_captures c JOIN scores s USING (seq) JOIN tags t USING (seq)
  WHERE c.author IS NOT NULL AND c.video_id IS NOT NULL AND c.published_at IS NOT NULL
),
m AS (
  SELECT author, video_id, published_at,
         arg_min({{'text': clean}}, seq).text AS text,
         arg_max({{'like_count': like_count, 'score_units': score_units, 'tag_key': tag_key}}, seq) AS l,
         min(seq) AS created_seq, max(seq) AS updated_seq
  FROM arrivals GROUP BY 1, 2, 3
)
SELECT author, video_id, published_at, text, l.like_count AS like_count,
       CAST(l.score_units AS DOUBLE) / 1000000 AS score,
       CASE WHEN l.score_units > 200000 THEN 1 ELSE 0 END AS is_positive,
       CASE WHEN l.score_units < -200000 THEN 1 ELSE 0 END AS is_negative,
       l.tag_key AS tag_key, created_seq, updated_seq
FROM m
"""

UPSERT_TRANSCRIPT_SEGMENTS_SQL = """
WITH segs AS (
  SELECT video_id, capture_id, captured_at, unnest(range(0, len(segments))) AS pos, unnest(segments) AS seg
  FROM transcript_captures WHERE lang IN ('en', 'en-US')
),
a AS (SELECT video_id, capture_id, captured_at, pos, seg.text AS text, seg.start AS start, seg.duration AS duration
      FROM segs WHERE seg.start IS NOT NULL)
SELECT video_id, start,
       arg_min({'d': duration, 'c': capture_id}, (captured_at, capture_id, pos)).d AS duration,
       arg_max({'t': text, 'c': capture_id}, (captured_at, capture_id, pos)).t AS text,
       arg_min({'d': duration, 'c': capture_id}, (captured_at, capture_id, pos)).c AS created_capture,
       arg_max({'t': text, 'c': capture_id}, (captured_at, capture_id, pos)).c AS updated_capture
FROM a GROUP BY video_id, start
"""

CHANNEL_DAILY_SENTIMENT_SQL = "WITH" + SCORED_CURRENT_CTE + "," + CONFORMED_CTE + """
SELECT v.channel_id, CAST(s.published_at AS DATE) AS day, count(*) AS comments,
       count(*) FILTER (WHERE s.sentiment_class = 'positive') AS positive,
       count(*) FILTER (WHERE s.sentiment_class = 'negative') AS negative,
       count(*) FILTER (WHERE s.sentiment_class = 'neutral') AS neutral,
       count(*) FILTER (WHERE s.sentiment_class = 'positive') / count(*) AS share_positive
FROM scored s JOIN videos v USING (video_id)
WHERE s.published_at IS NOT NULL
GROUP BY 1, 2
"""

COMMENTER_SESSIONS_SQL = "WITH" + SCORED_CURRENT_CTE + """,
ev AS (
  SELECT author, published_at, video_id, score_units,
         CASE WHEN lag(published_at) OVER (PARTITION BY author ORDER BY published_at) IS NULL
                OR published_at - lag(published_at) OVER (PARTITION BY author ORDER BY published_at)
                   > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM scored WHERE author IS NOT NULL AND published_at IS NOT NULL
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY author ORDER BY published_at
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM ev)
SELECT author, min(published_at) AS session_start, max(published_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS comments, count(DISTINCT video_id) AS videos,
       CAST(sum(score_units) AS DOUBLE) / count(*) / 1000000 AS avg_score
FROM numbered GROUP BY author, session
"""

VIDEO_SENTIMENT_SHIFT_SQL = "WITH" + SCORED_CURRENT_CTE + """,
daily AS (
  SELECT video_id, CAST(published_at AS DATE) AS day, count(*) AS comments,
         count(*) FILTER (WHERE is_positive = 1) AS positive,
         count(*) FILTER (WHERE is_positive = 1) / count(*) AS share_positive
  FROM scored WHERE published_at IS NOT NULL GROUP BY 1, 2
)
SELECT video_id, day, comments, positive, share_positive,
       lag(day) OVER (PARTITION BY video_id ORDER BY day) AS prev_day,
       share_positive - lag(share_positive) OVER (PARTITION BY video_id ORDER BY day) AS share_change
FROM daily
"""

# Replies followed upwards one link at a time; circles never reach a comment.
COMMENT_THREADS_SQL = "WITH RECURSIVE" + SCORED_CURRENT_CTE + r""",
below AS (
  SELECT reply_id, parent_seq AS top_seq, 1 AS depth FROM comment_replies WHERE parent_reply_id IS NULL AND parent_seq IS NOT NULL
  UNION ALL
  SELECT r.reply_id, b.top_seq, b.depth + 1 FROM comment_replies r JOIN below b ON r.parent_reply_id = b.reply_id
),
top AS (
  SELECT c.seq, cc.first_seq, cc.video_id, cc.score
  FROM comment_captures c JOIN scored cc ON cc.video_id = c.video_id AND cc.author IS NOT DISTINCT FROM c.author
    AND cc.published_at IS NOT DISTINCT FROM c.published_at AND cc.text IS NOT DISTINCT FROM c.text
)
SELECT t.first_seq, any_value(t.video_id) AS video_id, count(*) AS replies, max(b.depth) AS depth,
       count(DISTINCT r.author) AS repliers, any_value(t.score) AS comment_score
FROM below b JOIN comment_replies r USING (reply_id) JOIN top t ON t.seq = b.top_seq
GROUP BY t.first_seq
"""

CAPTURE_ENGAGEMENT_SQL = r"""
WITH one AS (
  SELECT video_id, captured_at, author, published_at, text, arg_max({'likes': like_count}, seq).likes AS likes
  FROM comment_captures GROUP BY ALL
),
cap AS (
  SELECT video_id, captured_at, count(*) AS comments, CAST(sum(coalesce(likes, 0)) AS BIGINT) AS likes FROM one GROUP BY ALL
),
then_ AS (
  SELECT c.*, (SELECT arg_max({'v': v.view_count}, (v.captured_at, v.seq)).v FROM video_captures v
               WHERE v.video_id = c.video_id AND v.captured_at <= c.captured_at) AS views
  FROM cap c
)
SELECT video_id, captured_at, comments, likes, TRY_CAST(views AS BIGINT) AS view_count,
       1000 * comments / nullif(TRY_CAST(views AS BIGINT), 0) AS comments_per_1000_views
FROM then_
"""

CHANNEL_AUDIENCE_OVERLAP_SQL = "WITH" + CONFORMED_CTE + """,
m AS (
  SELECT DISTINCT v.channel_id, c.author FROM comment_captures c
  JOIN (SELECT video_id, arg_min(channel_id, seq) AS channel_id FROM conformed GROUP BY video_id) v USING (video_id)
  WHERE c.author IS NOT NULL
),
n AS (SELECT channel_id, count(*) AS n FROM m GROUP BY 1),
p AS (
  SELECT a.channel_id, b.channel_id AS other_channel_id, count(*) AS shared
  FROM m a JOIN m b ON a.author = b.author AND a.channel_id <> b.channel_id GROUP BY 1, 2
),
o AS (
  SELECT p.*, shared / (a.n + b.n - shared) AS overlap
  FROM p JOIN n a ON a.channel_id = p.channel_id JOIN n b ON b.channel_id = p.other_channel_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY overlap DESC, other_channel_id) AS rank FROM o)
SELECT channel_id, CAST(rank AS INTEGER) AS rank, other_channel_id, shared, overlap FROM r WHERE rank <= 10
"""

VIDEO_VERSIONS_SQL = """
WITH row_of AS (
  SELECT *, {'a': title, 'b': description, 'c': channel_title, 'd': category_id, 'e': tags} AS described FROM video_captures
),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND described IS NOT DISTINCT FROM lag(described) OVER w THEN 0 ELSE 1 END AS changed
  FROM row_of WINDOW w AS (PARTITION BY video_id ORDER BY captured_at, seq)
),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY video_id ORDER BY captured_at, seq) AS version FROM marked),
v AS (
  SELECT video_id, version, min(captured_at) AS valid_from, arg_min(described, (captured_at, seq)) AS d, count(*) AS captures
  FROM numbered GROUP BY 1, 2
)
SELECT video_id, CAST(version AS INTEGER) AS version, valid_from, lead(valid_from) OVER (PARTITION BY video_id ORDER BY version) AS valid_to,
       d.a AS title, d.b AS description, d.c AS channel_title, d.d AS category_id, d.e AS tags, captures
FROM v
"""

TAG_COOCCURRENCE_SQL = "WITH" + CURRENT_COMMENTS_CTE + "," + TAGS_CTE + """,
t AS (
  SELECT DISTINCT c.seq, CAST(c.published_at AS DATE) AS day, unnest(g.tags) AS tag
  FROM current_comments c JOIN tags g USING (seq) WHERE c.published_at IS NOT NULL
)
SELECT a.day, a.tag AS tag_a, b.tag AS tag_b, count(*) AS comments
FROM t a JOIN t b ON a.seq = b.seq AND a.tag < b.tag GROUP BY 1, 2, 3
"""

EMERGING_COMMENT_WORDS_SQL = "WITH" + CURRENT_COMMENTS_CTE + r""",
known AS (SELECT list(w) AS words FROM (SELECT lower(word) AS w FROM stop_words UNION SELECT lower(term) FROM watch_terms)),
c AS (SELECT seq, text, CAST(date_trunc('week', published_at) AS DATE) AS week FROM current_comments WHERE published_at IS NOT NULL),
every AS (SELECT week, count(*) AS n FROM c GROUP BY 1),
w AS (
  SELECT DISTINCT seq, week, unnest(list_filter(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}'),
                                                lambda t: NOT list_contains(k.words, t))) AS word
  FROM c, known k
),
n AS (SELECT week, word, count(*) AS comments FROM w GROUP BY 1, 2),
s AS (
  SELECT n.week, n.word, n.comments, n.comments / e.n AS share, coalesce(o.comments, 0) / p.n AS prev_share
  FROM n JOIN every e ON e.week = n.week JOIN every p ON p.week = n.week - 7
  LEFT JOIN n o ON o.week = n.week - 7 AND o.word = n.word
),
r AS (SELECT *, round(share - prev_share, 9) AS rise FROM s),
k AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY rise DESC, word) AS rank FROM r WHERE rise > 0)
SELECT week, CAST(rank AS INTEGER) AS rank, word, comments, share, prev_share, rise FROM k WHERE rank <= 20
"""

PHRASE_RECEPTION_SQL = "WITH" + SCORED_CURRENT_CTE + "," + TOKENS_CTE + """,
moods AS (SELECT video_id, count(*) AS comments, avg(score) AS mood FROM scored GROUP BY video_id)
SELECT ngram, count(*) AS videos, CAST(sum(comments) AS BIGINT) AS comments, avg(mood) AS avg_mood
FROM counts JOIN moods USING (video_id) GROUP BY ngram HAVING count(*) >= 2
"""

DISCUSSED_PASSAGES_SQL = "WITH" + SCORED_CURRENT_CTE + "," + TOKENS_CTE + r""",
words AS (
  SELECT c.video_id, c.seq, c.score,
         list_filter(regexp_extract_all(lower(c.text), '[\p{L}\p{N}_]{2,}'), lambda t: NOT list_contains(w.words, t)) AS tokens
  FROM scored c, stops w
),
said AS (
  SELECT video_id, seq, score, array_to_string(tokens[pos: pos + 1], ' ') AS ngram
  FROM words CROSS JOIN LATERAL (SELECT unnest(range(1, greatest(len(tokens), 1))) AS pos)
),
taken_up AS (SELECT DISTINCT video_id, g.seg_index, seq, score FROM said JOIN grams g USING (video_id, ngram)),
passages AS (SELECT video_id, seg_index, count(*) AS comments, avg(score) AS avg_score FROM taken_up GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY video_id ORDER BY comments DESC, seg_index) AS INTEGER) AS rank FROM passages
)
SELECT video_id, rank, seg_index, start, text, comments, avg_score
FROM ranked JOIN segments USING (video_id, seg_index) WHERE rank <= 10
"""

COORDINATED_COMMENTERS_SQL = "WITH RECURSIVE" + CURRENT_COMMENTS_CTE + """,
written AS (SELECT DISTINCT author, video_id, published_at FROM current_comments WHERE author IS NOT NULL AND published_at IS NOT NULL),
sizes AS (SELECT author, count(DISTINCT video_id) AS size FROM written GROUP BY author),
met AS (
  SELECT DISTINCT x.author AS a, y.author AS b, x.video_id FROM written x JOIN written y
  ON x.video_id = y.video_id AND x.author <> y.author
     AND y.published_at BETWEEN x.published_at - INTERVAL 10 MINUTE AND x.published_at + INTERVAL 10 MINUTE
),
partners AS (
  SELECT a, b FROM met JOIN sizes s ON s.author = a JOIN sizes t ON t.author = b
  GROUP BY a, b, s.size, t.size HAVING count(*) >= 3 AND 5 * count(*) >= greatest(s.size, t.size)
),
reached AS (SELECT a, a AS other FROM partners UNION SELECT r.a, p.b FROM reached r JOIN partners p ON p.a = r.other)
SELECT author, ring, ring_size, partners, videos
FROM (SELECT a AS author, min(other) AS ring, count(*) AS ring_size FROM reached GROUP BY a)
JOIN (SELECT a AS author, count(DISTINCT b) AS partners, count(DISTINCT video_id) AS videos
      FROM met JOIN partners USING (a, b) GROUP BY a) USING (author)
"""
