"""DuckDB reference queries for the plans in ``words``."""

from feedtone.plans.common_sql import (
    LEXICON_ENTRIES,
    N_NEGATIVE,
    N_POSITIVE,
    WITH_POSTS,
    scores,
)


def _lexicon_audit_sql(polarity: str, opposite_polarity: str) -> str:
    return f"""
    SELECT '{polarity}', count(*), count(DISTINCT word),
           count(DISTINCT word) FILTER (word !~ '^[a-z]+$'),
           count(DISTINCT word) FILTER (word ~ '^[a-z]+$' AND EXISTS (
               FROM stop_words AS stop
               WHERE stop.word ~ '^[a-z.]+$' AND entry.word LIKE replace(stop.word, '.', '_')
           )),
           count(DISTINCT word) FILTER (word IN (SELECT word FROM {opposite_polarity}_words))
    FROM {polarity}_words AS entry
    """


LOAD_WORD_LISTS = f"""
    SELECT 'stop' AS list_name, count(*) AS n_lines, count(DISTINCT word) AS n_distinct,
           count(DISTINCT word) FILTER (word !~ '^[a-z.]+$') AS n_unmatchable,
           0::BIGINT AS n_stopped, 0::BIGINT AS n_in_both
    FROM stop_words
    UNION ALL {_lexicon_audit_sql("positive", "negative")}
    UNION ALL {_lexicon_audit_sql("negative", "positive")}
"""

LEXICON_WORD_USAGE = f"""{WITH_POSTS},
    uses AS (
        SELECT row_no, word, pos_hits, neg_hits, label, count(*) AS n
        FROM (SELECT *, unnest(tokens) AS word FROM posts) GROUP BY ALL
    )
    SELECT side, word, coalesce(sum(n), 0)::BIGINT AS n_hits, count(n) AS n_posts,
           count(n) FILTER (
               (label = 'positive')
               != if(side = 'positive', pos_hits - n >= neg_hits, pos_hits >= neg_hits - n)
           ) AS n_decisive
    FROM {LEXICON_ENTRIES} LEFT JOIN uses USING (word) GROUP BY side, word
"""

UNLISTED_WORD_POLARITY = f"""{WITH_POSTS}
    SELECT word, {N_POSITIVE} AS n_positive, {N_NEGATIVE} AS n_negative,
           ((n_positive + 1) / (SELECT {N_POSITIVE} + 2 FROM posts))
               / ((n_negative + 1) / (SELECT {N_NEGATIVE} + 2 FROM posts)) AS lean
    FROM (SELECT DISTINCT row_no, label, unnest(tokens) AS word FROM posts)
    ANTI JOIN {LEXICON_ENTRIES} USING (word)
    WHERE word ~ '^[a-z]+$' GROUP BY word HAVING count(*) >= 5
"""

_SCORES_WITHOUT_STOP_LIST = scores(
    "SELECT text FROM feed_posts", stop="(FROM stop_words LIMIT 0)"
)

STOP_LIST_IMPACT = f"""{WITH_POSTS}
    SELECT posts.label, unstopped.label AS label_without, count(*) AS n_posts,
           sum(unstopped.pos_hits - posts.pos_hits)::BIGINT AS pos_hits_lost,
           sum(unstopped.neg_hits - posts.neg_hits)::BIGINT AS neg_hits_lost
    FROM posts JOIN {_SCORES_WITHOUT_STOP_LIST} AS unstopped USING (raw) GROUP BY ALL
"""

APPROX_FREQUENT_WORDS = f"""{WITH_POSTS}
    SELECT word, count(*) AS n_uses
    FROM (SELECT unnest(tokens) AS word FROM posts)
    WHERE word != '' GROUP BY word QUALIFY 1000 * n_uses >= sum(n_uses) OVER ()
"""

_GROWTH_PASSES = ",".join(f"""
    leaning_{pass_no} AS (
        SELECT row_no, if(sum(if(side = 'positive', 1, -1)) > 0, 'positive', 'negative') AS leans
        FROM words JOIN listed_{pass_no - 1} USING (word)
        GROUP BY row_no HAVING sum(if(side = 'positive', 1, -1)) != 0
    ),
    added_{pass_no} AS MATERIALIZED (
        SELECT word, leans AS side, {pass_no} AS round_no,
               (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS n_posts, count(*) AS n_agreeing
        FROM (SELECT DISTINCT * FROM words WHERE word ~ '^[a-z]+$')
        JOIN leaning_{pass_no} USING (row_no) ANTI JOIN listed_{pass_no - 1} USING (word)
        GROUP BY word, leans QUALIFY n_posts >= 5 AND 10 * n_agreeing >= 9 * n_posts
    ),
    listed_{pass_no} AS MATERIALIZED (
        FROM listed_{pass_no - 1} UNION SELECT side, word FROM added_{pass_no}
    )""" for pass_no in (1, 2, 3))

GROW_WORD_LISTS = f"""{WITH_POSTS},
    words AS MATERIALIZED (SELECT row_no, unnest(tokens) AS word FROM posts),
    listed_0 AS (
        SELECT 'positive' AS side, word FROM positive_words
        UNION
        SELECT 'negative', word FROM negative_words
    ),
    {_GROWTH_PASSES}
    FROM added_1 UNION ALL FROM added_2 UNION ALL FROM added_3
"""
