"""DuckDB reference queries for the plans in ``hashtags``."""

from feedtone.plans.common_sql import N_POSITIVE, WITH_POSTS

SENTIMENT_BY_HASHTAG = f"""{WITH_POSTS}
    SELECT tag, count(*) AS n_posts, {N_POSITIVE} AS n_positive,
           n_positive / n_posts AS positive_share,
           avg(ratio_pos) AS mean_ratio_pos, avg(ratio_neg) AS mean_ratio_neg
    FROM tagged GROUP BY tag
"""

TOP_HASHTAGS_DAILY = f"""{WITH_POSTS},
    counts AS (
        SELECT created_at::DATE AS day, tag, count(*) AS n_posts, {N_POSITIVE} AS n_positive
        FROM tagged GROUP BY ALL
    )
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, tag))::INTEGER AS place,
           tag, n_posts, n_positive
    FROM counts QUALIFY place <= 10
"""

TRENDING_HASHTAGS = f"""{WITH_POSTS},
    counts AS (
        SELECT tag, date_trunc('hour', created_at) AS hour_start, count(*) AS n_posts,
               {N_POSITIVE} AS n_positive
        FROM tagged GROUP BY ALL
    )
    SELECT this.*, coalesce(sum(earlier.n_posts), 0)::BIGINT AS n_before
    FROM counts AS this LEFT JOIN counts AS earlier
    ON earlier.tag = this.tag AND earlier.hour_start < this.hour_start
       AND earlier.hour_start >= this.hour_start - INTERVAL 24 HOUR
    GROUP BY ALL HAVING this.n_posts >= 5 AND 8 * this.n_posts > n_before
"""

_WITH_COOCCURRENCES = f"""{WITH_POSTS},
    tags AS MATERIALIZED (
        SELECT tag, count(*) AS n, {N_POSITIVE} / count(*) AS own_share FROM tagged GROUP BY tag
    ),
    shared AS (
        SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts, {N_POSITIVE} AS n_positive
        FROM tagged AS a JOIN tagged AS b USING (row_no, label)
        WHERE a.tag != b.tag GROUP BY ALL
    ),
    neighbours AS MATERIALIZED (
        SELECT shared.*, a.n + b.n - n_posts AS n_either
        FROM shared JOIN tags AS a ON a.tag = tag_a JOIN tags AS b ON b.tag = tag_b
    )
"""

HASHTAG_PAIRS = f"""{_WITH_COOCCURRENCES}
    SELECT tag_a, tag_b, n_posts, n_positive, n_posts / n_either AS jaccard
    FROM neighbours WHERE tag_a < tag_b
"""

HASHTAG_CLUSTERS = f"""{_WITH_COOCCURRENCES},
    reachable AS (
        SELECT tag, tag AS other FROM tags
        UNION
        SELECT tag, tag_b FROM reachable JOIN neighbours ON other = tag_a
        WHERE n_posts >= 2 AND 10 * n_posts >= n_either
    ),
    members AS (
        SELECT tag, min(other) AS cluster_tag, count(*) AS n_tags FROM reachable GROUP BY tag
    ),
    volumes AS (
        SELECT cluster_tag, count(*) AS n_posts, {N_POSITIVE} AS n_positive
        FROM (SELECT DISTINCT cluster_tag, row_no, label FROM tagged JOIN members USING (tag))
        GROUP BY cluster_tag
    )
    SELECT tag, cluster_tag, n_tags, n_posts, n_positive
    FROM members JOIN volumes USING (cluster_tag)
"""

_SMOOTHING_STEPS = ",".join(f"""
    blended_{step + 1} AS MATERIALIZED (
        SELECT tags.tag, tags.own_share,
               coalesce(
                   tags.own_share / 2 + sum(n_posts * previous.spread_share) / sum(n_posts) / 2,
                   tags.own_share
               ) AS spread_share
        FROM tags
        LEFT JOIN neighbours ON tag_a = tags.tag
        LEFT JOIN blended_{step} AS previous ON previous.tag = tag_b
        GROUP BY tags.tag, tags.own_share
    )""" for step in range(10))

SPREAD_HASHTAG_SENTIMENT = f"""{_WITH_COOCCURRENCES},
    blended_0 AS (SELECT tag, own_share AS spread_share FROM tags),
    {_SMOOTHING_STEPS}
    SELECT * FROM blended_10
"""
