"""DuckDB reference queries for the plans in ``posts``."""

from feedtone.plans.common_sql import JSON_MESSAGES, WITH_POSTS, clean_text_sql, scores

TRACK_FILTER = f"""{WITH_POSTS}
    SELECT post_id, received_at, text, count(*)::INTEGER AS n_keywords
    FROM matches GROUP BY row_no, post_id, received_at, text
"""

_RECORDS = """(
    SELECT *, (generate_subscripts(hashtags, 1) - 1)::INTEGER AS tag_pos, unnest(hashtags) AS tag
    FROM feed_posts
)"""

HASHTAG_FANOUT = f"SELECT post_id, tag_pos, tag, text FROM {_RECORDS}"

NUMBER_RECORDS = f"""
    SELECT (row_number() OVER (ORDER BY received_at, post_id, tag_pos) - 1)::VARCHAR AS record_key,
           text AS record_value, post_id, tag_pos
    FROM {_RECORDS}
"""

PARSE_JSON_POSTS = f"""
    SELECT message_id, status, id, {clean_text_sql("decoded")} AS text FROM {JSON_MESSAGES}
"""

CLEAN_POSTS = f"""{WITH_POSTS}
    SELECT post_id, raw_id AS id, {clean_text_sql("text")} AS text FROM posts
"""

REMOVE_STOP_WORDS = (
    f"{WITH_POSTS} SELECT post_id, filtered AS text, n_removed FROM posts"
)

SCORE_POSTS = f"""{WITH_POSTS}
    SELECT post_id, filtered AS text, n_tokens, pos_hits, neg_hits, ratio_pos, ratio_neg, label
    FROM posts
"""

APPLY_DELETION_NOTICES = f"""{WITH_POSTS}
    SELECT post_id, user_id, created_at, label
    FROM latest ANTI JOIN (SELECT post_id FROM feed_notices WHERE kind = 'delete') USING (post_id)
"""

_REPAIRED_SCORES = scores(
    "SELECT text FROM feed_posts",
    positive="(SELECT replace(word, '-', '') AS word FROM positive_words)",
    negative="(SELECT replace(word, '-', '') AS word FROM negative_words)",
)

RESCORE_WITH_REPAIRED_LISTS = f"""{WITH_POSTS}
    SELECT post_id, latest.label AS old_label, repaired.label AS new_label,
           repaired.pos_hits, repaired.neg_hits
    FROM latest JOIN {_REPAIRED_SCORES} AS repaired USING (raw)
    WHERE repaired.pos_hits != latest.pos_hits OR repaired.neg_hits != latest.neg_hits
"""
