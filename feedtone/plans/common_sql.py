"""Building blocks of the DuckDB statements that say what each plan returns.

Each ``<name>_sql`` module states the plans of ``<name>`` in the most direct way, with self-joins
and whole-group windows where the plans avoid them. The tests compare the two.
"""

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def clean_text_sql(text: str) -> str:
    return rf"lower(trim(regexp_replace({text}, '[^a-zA-Z\t-\r ]', '', 'g'), {WHITE_SPACE}))"


def scores(
    texts: str,
    stop: str = "stop_words",
    positive: str = "positive_words",
    negative: str = "negative_words",
) -> str:
    """A subquery with the scores of each different ``raw`` text that ``texts`` selects."""
    return rf"""(
        WITH texts AS (
            SELECT DISTINCT raw, {clean_text_sql("raw")} AS cleaned
            FROM ({texts}) AS source(raw) WHERE raw IS NOT NULL
        ),
        runs AS (
            SELECT raw, unnest(parts) AS run, generate_subscripts(parts, 1) AS place
            FROM (SELECT raw, regexp_extract_all(cleaned, '[a-z]+|[^a-z]+') AS parts FROM texts)
        ),
        stopped AS (
            SELECT DISTINCT run, true AS is_stop
            FROM (SELECT DISTINCT run FROM runs WHERE run ~ '^[a-z]+$')
            JOIN {stop} ON length(run) = length(word) AND run LIKE replace(word, '.', '_')
            WHERE word ~ '^[a-z.]+$'
        ),
        remainders AS (
            SELECT raw, count(is_stop) AS n_removed,
                   coalesce(string_agg(run, '' ORDER BY place) FILTER (is_stop IS NULL), '')
                       AS filtered
            FROM texts LEFT JOIN runs USING (raw) LEFT JOIN stopped USING (run)
            GROUP BY raw
        ),
        splits AS (
            SELECT *, if(filtered ~ '^ +$', [], string_split(rtrim(filtered, ' '), ' ')) AS tokens
            FROM remainders
        ),
        hits AS (
            SELECT raw,
                   count(*) FILTER (token IN (SELECT word FROM {positive})) AS n_pos,
                   count(*) FILTER (token IN (SELECT word FROM {negative})) AS n_neg
            FROM (SELECT raw, unnest(tokens) AS token FROM splits)
            GROUP BY raw
        )
        SELECT raw, filtered, tokens, n_removed::INTEGER AS n_removed,
               length(raw) + len(regexp_extract_all(raw, '[\x{{10000}}-\x{{10FFFF}}]')) AS raw_id,
               len(tokens)::INTEGER AS n_tokens,
               coalesce(n_pos, 0)::INTEGER AS pos_hits,
               coalesce(n_neg, 0)::INTEGER AS neg_hits,
               n_pos / n_tokens AS ratio_pos,
               n_neg / n_tokens AS ratio_neg,
               if(ratio_pos >= ratio_neg, 'positive', 'negative') AS label
        FROM splits LEFT JOIN hits USING (raw)
    )"""


def _extract_terms_sql(text: str) -> str:
    return f"list_transform(regexp_extract_all({text}, '[A-Za-z0-9_]+'), lambda t: lower(t))"


N_POSITIVE = "count(*) FILTER (label = 'positive')"
N_NEGATIVE = "count(*) FILTER (label = 'negative')"

LEXICON_ENTRIES = """(
    SELECT 'positive' AS side, word FROM positive_words WHERE word != ''
    UNION
    SELECT 'negative', word FROM negative_words WHERE word != ''
)"""

# ``deliveries`` are all rows of the feed, ``posts`` those with a text, ``latest`` one per post id,
# ``tagged`` one per post and tag, and ``matches`` one per delivery and keyword that it matches.
WITH_POSTS = f"""
    WITH RECURSIVE deliveries AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, *
        FROM feed_posts LEFT JOIN {scores("SELECT text FROM feed_posts")} ON text = raw
    ),
    posts AS (SELECT * FROM deliveries WHERE text IS NOT NULL),
    latest AS (
        SELECT * FROM deliveries
        QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC) = 1
    ),
    tagged AS (
        SELECT * FROM posts
        JOIN (SELECT DISTINCT row_no, lower(unnest(hashtags)) AS tag FROM posts) USING (row_no)
        WHERE tag IS NOT NULL
    ),
    matches AS (
        SELECT *
        FROM (
            SELECT *, {_extract_terms_sql("concat_ws(' ', text, array_to_string(hashtags, ' '))")} AS present
            FROM deliveries
        )
        JOIN (SELECT DISTINCT keyword, {_extract_terms_sql("keyword")} AS wanted FROM track_keywords)
        ON len(wanted) > 0 AND list_has_all(present, wanted)
    )
"""

# ``records`` are the topic's rows that have a value.
WITH_RECORDS = f"""
    WITH records AS MATERIALIZED (
        SELECT *, time_bucket(INTERVAL 5 SECOND, published_at) AS batch_start
        FROM topic_records
        JOIN {scores("SELECT record_value FROM topic_records")} ON record_value = raw
    )
"""

JSON_MESSAGES = rf"""(
    WITH objects AS (
        SELECT message_id,
               if(json_valid(payload) AND regexp_matches(payload, '^\s*\{{'), payload, NULL) AS body
        FROM json_records
    )
    SELECT message_id,
           CASE
               WHEN body IS NULL THEN 'malformed'
               WHEN (body ->> 'lang') IS DISTINCT FROM 'en' THEN 'not_english'
               WHEN json_type(body, 'id') NOT IN ('BIGINT', 'UBIGINT')
                    OR try_cast(body ->> 'id' AS BIGINT) IS NULL THEN 'bad_id'
               WHEN json_type(body, 'text') IS DISTINCT FROM 'VARCHAR' THEN 'bad_text'
               ELSE 'ok'
           END AS status,
           if(status = 'ok', try_cast(body ->> 'id' AS BIGINT), NULL) AS id,
           if(status = 'ok', body ->> 'text', NULL) AS decoded
    FROM objects
)"""
