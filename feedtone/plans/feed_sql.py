"""DuckDB reference queries for the plans in ``feed``."""

from feedtone.plans.common_sql import N_POSITIVE, WITH_POSTS

FEED_HEALTH_HOURLY = """
    WITH arrivals AS (
        SELECT received_at, created_at FROM feed_posts
        UNION ALL BY NAME
        SELECT received_at, kind, missed_posts FROM feed_notices
    )
    SELECT date_trunc('hour', received_at) AS hour_start,
           count(created_at) AS n_posts,
           count(*) FILTER (received_at > created_at + INTERVAL 60 SECOND) AS n_late,
           count(*) FILTER (kind = 'delete') AS n_deletes,
           count(*) FILTER (kind = 'limit') AS n_limits,
           count(*) FILTER (kind = 'scrub_geo') AS n_scrubs,
           count(*) FILTER (kind = 'stall') AS n_stalls,
           sum(if(kind = 'limit' AND missed_posts > 0, missed_posts, 0))::BIGINT AS n_missed,
           n_posts / nullif(n_posts + n_missed, 0) AS coverage
    FROM arrivals GROUP BY hour_start
"""

FANOUT_LABEL_BIAS = f"""{WITH_POSTS},
    counts AS (
        SELECT label, count(*) AS n_posts, sum(k)::BIGINT AS n_records,
               sum(k * k)::BIGINT AS n_pairs
        FROM (SELECT label, coalesce(len(hashtags), 0) AS k FROM posts) GROUP BY label
    )
    SELECT *, n_posts / sum(n_posts) OVER () AS post_share,
           n_records / nullif(sum(n_records) OVER (), 0) AS record_share,
           n_pairs / nullif(sum(n_pairs) OVER (), 0) AS pair_share
    FROM counts
"""

SENTIMENT_BY_LANGUAGE = f"""{WITH_POSTS}
    SELECT coalesce(lang, 'und') AS lang, count(*) AS n_posts,
           count(*) FILTER (ratio_pos IS NULL) AS n_no_tokens,
           count(*) FILTER (ratio_pos = 0 AND ratio_neg = 0) AS n_no_hits,
           count(*) FILTER (ratio_pos = ratio_neg AND ratio_pos > 0) AS n_tied,
           count(*) FILTER (ratio_pos > ratio_neg) AS n_more_positive,
           count(*) FILTER (ratio_pos < ratio_neg) AS n_more_negative,
           {N_POSITIVE} / count(*) AS positive_share
    FROM posts GROUP BY 1
"""

SENTIMENT_TIMELINE = f"""{WITH_POSTS},
    timed AS (SELECT date_trunc('hour', created_at) AS hour_start, label FROM posts),
    all_hours AS (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                   AS hour_start
        FROM timed
    ),
    counts AS (
        SELECT hour_start, count(label) AS n_posts, {N_POSITIVE} AS n_positive
        FROM all_hours LEFT JOIN timed USING (hour_start) GROUP BY hour_start
    )
    SELECT *, n_positive / nullif(n_posts, 0) AS positive_share,
           sum(n_positive) OVER last_day / nullif(sum(n_posts) OVER last_day, 0) AS trailing_share
    FROM counts WINDOW last_day AS (ORDER BY hour_start ROWS 23 PRECEDING)
"""

AUTHOR_SENTIMENT = f"""{WITH_POSTS},
    ordered AS (
        SELECT user_id, label,
               row_number() OVER (PARTITION BY user_id ORDER BY created_at, post_id) AS place,
               row_number() OVER (PARTITION BY user_id, label ORDER BY created_at, post_id) AS alike
        FROM latest WHERE text IS NOT NULL
    ),
    streaks AS (
        SELECT user_id, label, count(*) AS n, max(place) AS last_place
        FROM ordered GROUP BY user_id, label, place - alike
    )
    SELECT user_id, sum(n)::BIGINT AS n_posts,
           sum(if(label = 'positive', n, 0))::BIGINT AS n_positive, count(*) - 1 AS n_flips,
           max(if(label = 'negative', n, 0)) AS longest_negative_run,
           arg_max(label, last_place) AS last_label
    FROM streaks GROUP BY user_id
"""

REDELIVERY_LABEL_CHANGES = f"""{WITH_POSTS},
    earliest AS (
        SELECT * FROM deliveries
        QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1
    )
    SELECT earliest.label AS first_label, latest.label AS last_label, count(*) AS n_posts,
           count(*) FILTER (
               earliest.pos_hits - earliest.neg_hits
               IS DISTINCT FROM latest.pos_hits - latest.neg_hits
           ) AS n_rescored
    FROM earliest JOIN latest USING (post_id) WHERE earliest.received_at < latest.received_at
    GROUP BY ALL
"""

DELETIONS_BY_LABEL = f"""{WITH_POSTS}
    SELECT created_at::DATE AS day, label, count(DISTINCT post_id) AS n_posts,
           count(DISTINCT post_id) FILTER (noticed_at IS NOT NULL) AS n_deleted,
           count(DISTINCT post_id) FILTER (noticed_at <= created_at + INTERVAL 1 HOUR)
               AS n_in_first_hour,
           n_deleted / n_posts AS deleted_share
    FROM latest
    LEFT JOIN (SELECT post_id, received_at AS noticed_at FROM feed_notices WHERE kind = 'delete')
    USING (post_id)
    WHERE text IS NOT NULL GROUP BY day, label
"""

POSTS_TO_SCRUB = """
    SELECT user_id, feed_posts.post_id, max(feed_notices.post_id) AS up_to_post_id
    FROM feed_posts JOIN feed_notices USING (user_id)
    WHERE kind = 'scrub_geo' AND feed_posts.post_id <= feed_notices.post_id GROUP BY ALL
"""
