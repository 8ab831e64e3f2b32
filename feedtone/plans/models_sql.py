"""DuckDB reference queries for the plans in ``models`` that do not train a model."""

from feedtone.plans.common_sql import WITH_RECORDS
from feedtone.plans.training_data_sql import FEATURE_CELLS, WITH_USABLE

_BIN_EXPR = """if(
    feature LIKE 'ratio%', floor(least(greatest(feature_value, 0), 1) * 20),
    floor(log2(greatest(feature_value, 1)))
)"""

DAILY_FEATURE_DRIFT = f"""{WITH_RECORDS},
    featured AS (
        SELECT published_at::DATE AS day, coalesce(ratio_pos, 0) AS ratio_pos_words,
               coalesce(ratio_neg, 0) AS ratio_neg_words, n_tokens AS no_words,
               length(filtered) AS no_chars
        FROM records
    ),
    arriving AS (
        SELECT day, feature, {_BIN_EXPR} AS bin, count(*) AS n,
               count(*) / sum(count(*)) OVER (PARTITION BY day, feature) AS share
        FROM (SELECT day, {FEATURE_CELLS} FROM featured) GROUP BY day, feature, bin
    ),
    learned AS (
        {WITH_USABLE}
        SELECT feature, {_BIN_EXPR} AS bin, count(*) / (SELECT count(*) FROM usable) AS share
        FROM cells GROUP BY feature, bin
    )
    SELECT day, feature, sum(n)::BIGINT AS n_records,
           1 - sum(least(arriving.share, coalesce(learned.share, 0))) AS distance
    FROM arriving LEFT JOIN learned USING (feature, bin) GROUP BY day, feature
"""
