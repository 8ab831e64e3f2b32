"""DuckDB reference queries for the plans in ``keywords``."""

from feedtone.plans.common_sql import LEXICON_ENTRIES, N_POSITIVE, WITH_POSTS

KEYWORD_YIELD = f"""{WITH_POSTS},
    counted AS (SELECT *, count(*) OVER (PARTITION BY row_no) = 1 AS is_alone FROM matches)
    SELECT keyword, count(row_no) AS n_posts,
           coalesce(sum(len(hashtags)), 0)::BIGINT AS n_records,
           count(*) FILTER (is_alone) AS n_own_posts,
           coalesce(sum(len(hashtags)) FILTER (is_alone), 0)::BIGINT AS n_own_records
    FROM (SELECT DISTINCT keyword FROM track_keywords) LEFT JOIN counted USING (keyword)
    GROUP BY keyword
"""

SUGGEST_TRACK_KEYWORDS = f"""{WITH_POSTS},
    uses AS (
        SELECT DISTINCT row_no, coalesce(len(hashtags), 0) AS n_records, lower(unnest(
            regexp_extract_all(concat_ws(' ', text, array_to_string(hashtags, ' ')), '\\w+')
        )) AS term
        FROM deliveries
    ),
    totals AS (SELECT term, count(*) AS n_posts FROM uses GROUP BY term),
    gains AS (
        SELECT term, count(*) AS n_new_posts, sum(n_records)::BIGINT AS n_new_records
        FROM uses ANTI JOIN matches USING (row_no) GROUP BY term
    )
    SELECT keyword, term, count(*) AS n_together, n_posts, n_new_posts, n_new_records
    FROM matches JOIN uses USING (row_no) JOIN totals USING (term) JOIN gains USING (term)
    GROUP BY ALL HAVING n_together >= 5 AND n_together * 2 > any_value(n_posts)
"""

SENTIMENT_BY_KEYWORD_DAY = f"""{WITH_POSTS},
    dated AS (SELECT *, created_at::DATE AS day FROM matches WHERE text IS NOT NULL),
    totals AS (SELECT day, count(DISTINCT row_no) AS n_tracked FROM dated GROUP BY day)
    SELECT keyword, day, count(*) AS n_posts, count(DISTINCT user_id) AS n_authors,
           {N_POSITIVE} AS n_positive, count(*) / n_tracked AS voice_share
    FROM dated JOIN totals USING (day) GROUP BY keyword, day, n_tracked
"""

STRONGEST_POSTS_PER_KEYWORD = f"""{WITH_POSTS},
    leaning AS (
        SELECT keyword, post_id, pos_hits - neg_hits AS net_hits,
               if(net_hits > 0, 'positive', 'negative') AS side
        FROM matches SEMI JOIN latest USING (row_no) WHERE net_hits != 0
    )
    SELECT keyword, side,
           (row_number() OVER (PARTITION BY keyword, side ORDER BY abs(net_hits) DESC, post_id))
               ::INTEGER AS place,
           post_id, net_hits
    FROM leaning QUALIFY place <= 10
"""

KEYWORD_SENTIMENT_DRIVERS = f"""{WITH_POSTS},
    counts AS (
        SELECT keyword, side, word, count(*) AS n_hits, count(DISTINCT row_no) AS n_posts
        FROM (SELECT keyword, row_no, unnest(tokens) AS word FROM matches)
        JOIN {LEXICON_ENTRIES} USING (word) GROUP BY ALL
    )
    SELECT keyword, side,
           (row_number() OVER (PARTITION BY keyword, side ORDER BY n_hits DESC, word))::INTEGER
               AS place,
           word, n_hits, n_posts
    FROM counts QUALIFY place <= 10
"""
