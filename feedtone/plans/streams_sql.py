"""DuckDB reference queries for the plans in ``streams`` after all input has been processed."""

from feedtone.plans.common_sql import (
    JSON_MESSAGES,
    N_NEGATIVE,
    N_POSITIVE,
    WITH_POSTS,
    WITH_RECORDS,
    scores,
)
from feedtone.plans.topic_sql import SCORE_PAIRS

# Records published by ingestion. Keys are omitted: their order across posts is nondeterministic.
PUBLISHED_RECORDS = f"""{WITH_POSTS}
    SELECT text AS record_value, post_id, (generate_subscripts(hashtags, 1) - 1)::INTEGER AS tag_pos
    FROM deliveries SEMI JOIN matches USING (row_no)
"""

# Each topic record's lexicon label, which classifier streams output alongside their prediction.
RECORD_LABELS = (
    f"{WITH_RECORDS} SELECT topic_partition, record_offset, label FROM records"
)

SCORE_TOPIC_STREAM = f"""{WITH_RECORDS}
    SELECT raw_id AS id, filtered AS text, ratio_pos, ratio_neg, label FROM records
"""

SCORE_TOPIC_PAIRS_STREAM = SCORE_PAIRS

SCORE_JSON_STREAM = f"""
    WITH messages AS MATERIALIZED {JSON_MESSAGES}
    SELECT message_id, id, filtered AS text, ratio_pos, ratio_neg, label
    FROM messages JOIN {scores("SELECT decoded FROM messages")} ON decoded = raw
"""

STREAM_DROP_REDELIVERIES = f"""{WITH_RECORDS}
    SELECT DISTINCT topic_partition, record_offset, published_at, record_key, label FROM records
"""

STREAM_MATCH_DELETIONS = f"""{WITH_POSTS}
    SELECT notice_id, post_id, deliveries.received_at AS post_received_at,
           feed_notices.received_at AS notice_received_at, label
    FROM deliveries JOIN feed_notices USING (post_id)
    WHERE kind = 'delete' AND post_received_at
        BETWEEN notice_received_at - INTERVAL 24 HOUR AND notice_received_at + INTERVAL 24 HOUR
"""

UPSERT_SCORED_POSTS = f"""{WITH_POSTS}
    SELECT post_id, first_received_at, received_at, ratio_pos, ratio_neg, label
    FROM latest
    JOIN (SELECT post_id, min(received_at) AS first_received_at FROM feed_posts GROUP BY post_id)
    USING (post_id)
"""

STREAM_LABEL_WINDOWS = f"""{WITH_RECORDS}
    SELECT time_bucket(INTERVAL 10 MINUTE, published_at) AS window_start,
           {N_POSITIVE} AS n_positive, {N_NEGATIVE} AS n_negative
    FROM records GROUP BY window_start
"""

STREAM_HASHTAG_SLIDING = f"""{WITH_POSTS}
    SELECT tag, time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(back) AS window_start,
           count(*) AS n_posts, {N_POSITIVE} AS n_positive
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM tagged) GROUP BY ALL
"""

STREAM_HASHTAG_BURSTS = f"""{WITH_POSTS},
    steps AS (
        SELECT *, created_at > lag(created_at) OVER same_tag + INTERVAL 10 MINUTE AS opens
        FROM tagged WINDOW same_tag AS (PARTITION BY tag ORDER BY created_at)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tag ORDER BY created_at) AS burst_no
        FROM steps
    )
    SELECT tag, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS n_posts,
           {N_POSITIVE} AS n_positive
    FROM numbered GROUP BY tag, burst_no
"""

STREAM_KEYWORD_TOTALS = f"""{WITH_POSTS}
    SELECT keyword, {N_POSITIVE} AS n_positive, {N_NEGATIVE} AS n_negative,
           max(created_at) AS last_created_at
    FROM (SELECT DISTINCT keyword FROM track_keywords)
    LEFT JOIN (FROM matches WHERE text IS NOT NULL) USING (keyword) GROUP BY keyword
"""

STREAM_NEGATIVE_ALERTS = f"""{WITH_POSTS}
    SELECT keyword, date_trunc('hour', created_at) AS hour_start, count(*) AS n_posts,
           {N_NEGATIVE} AS n_negative
    FROM matches WHERE text IS NOT NULL
    GROUP BY ALL HAVING n_posts >= 5 AND 2 * n_negative > n_posts
"""
