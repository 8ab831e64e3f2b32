"""DuckDB reference queries for the plans in ``topic``."""

from feedtone.plans.common_sql import WITH_RECORDS

EXTRACT_HASHTAGS = """
    SELECT topic_partition, record_offset,
           (generate_subscripts(tags, 1) - 1)::INTEGER AS tag_pos, unnest(tags) AS tag
    FROM (
        SELECT *, regexp_extract_all(record_value, '#([A-Za-z0-9_]+)', 1) AS tags FROM topic_records
    )
"""

BATCH_COUNTS = """
    SELECT time_bucket(INTERVAL 5 SECOND, published_at) AS batch_start,
           count(record_value) AS n_records, count(DISTINCT record_value) AS n_texts,
           count(*) - count(record_value) AS n_null
    FROM topic_records GROUP BY batch_start HAVING n_records > 0
"""

BATCH_PREVIEWS = f"""{WITH_RECORDS}
    SELECT batch_start,
           (row_number() OVER (PARTITION BY batch_start ORDER BY topic_partition, record_offset))
               ::INTEGER AS place,
           topic_partition, record_offset, record_value, label
    FROM records QUALIFY place <= 10
"""

SCORE_PAIR_COUNTS = f"""{WITH_RECORDS}
    SELECT batch_start, raw_id AS id, filtered AS text, ratio_pos, ratio_neg, label,
           count(*) AS n_records, count(*) * count(*) AS n_pairs
    FROM records GROUP BY ALL
"""

SCORE_PAIRS = f"""{WITH_RECORDS}
    SELECT batch_start, raw_id AS id, filtered AS text, pos.ratio_pos, neg.ratio_neg,
           if(pos.ratio_pos >= neg.ratio_neg, 'positive', 'negative') AS label
    FROM records AS pos JOIN records AS neg USING (batch_start, raw_id, filtered)
"""

COLLAPSE_FANOUT_COPIES = f"""{WITH_RECORDS},
    steps AS (
        SELECT *, published_at > lag(published_at) OVER same_value + INTERVAL 1 SECOND AS opens
        FROM (SELECT DISTINCT * FROM records)
        WINDOW same_value AS (PARTITION BY record_value ORDER BY published_at)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY record_value ORDER BY published_at)
                      AS run_no
        FROM steps
    )
    SELECT record_value, min(published_at) AS first_at, max(published_at) AS last_at,
           count(*) AS n_records, label
    FROM numbered GROUP BY record_value, run_no, label
"""

TOPIC_DELIVERY_AUDIT = """
    WITH offsets AS (
        SELECT topic_partition, record_offset, published_at, count(*) AS copies
        FROM topic_records GROUP BY ALL
    ),
    steps AS (
        SELECT *, coalesce(record_offset - max(record_offset) OVER earlier - 1, 0) AS gap,
               published_at < max(published_at) OVER earlier AS is_late
        FROM offsets
        WINDOW earlier AS (
            PARTITION BY topic_partition ORDER BY record_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    SELECT topic_partition, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
           sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeated,
           sum(gap)::BIGINT AS n_missing, count(*) FILTER (gap > 0) AS n_gaps,
           max(gap) AS longest_gap, count(*) FILTER (is_late) AS n_out_of_order
    FROM steps GROUP BY topic_partition
"""

BACKFILL_SCORED_TOPIC = f"""{WITH_RECORDS}
    SELECT published_at::DATE AS day, label, count(*) AS n_records,
           avg(ratio_pos) AS mean_ratio_pos, avg(ratio_neg) AS mean_ratio_neg
    FROM (SELECT DISTINCT * FROM records) GROUP BY ALL
"""

_RATIO_PATTERN = r"(?:NaN|\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)"

ARCHIVE_SAVED_BATCHES = rf"""
    WITH found AS (
        SELECT file_id, epoch_ms(try_cast(folder[2:] AS BIGINT)) AS batch_time,
               string_split(unnest(regexp_extract_all(
                   content, '\((-?\d{{1,18}},[^,()]*,{_RATIO_PATTERN},{_RATIO_PATTERN},(?:positive|negative))\)', 1
               )), ',') AS fields
        FROM saved_score_files WHERE regexp_full_match(folder, '_\d{{1,13}}')
    )
    SELECT batch_time, batch_time::DATE AS day, count(DISTINCT file_id) AS n_files,
           count(*) AS n_records, count(DISTINCT fields[2]) AS n_texts,
           count(*) FILTER (fields[5] = 'positive') AS n_positive,
           avg(nullif(fields[3], 'NaN')::DOUBLE) AS mean_ratio_pos,
           avg(nullif(fields[4], 'NaN')::DOUBLE) AS mean_ratio_neg
    FROM found GROUP BY batch_time
"""
