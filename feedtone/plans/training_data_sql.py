"""DuckDB reference queries for the plans in ``training_data``."""

from feedtone.plans.common_sql import WITH_RECORDS

BUILD_TRAINING_CSV = f"""{WITH_RECORDS}
    SELECT raw_id AS id, filtered AS text, coalesce(ratio_pos, 0) AS ratio_pos_words,
           coalesce(ratio_neg, 0) AS ratio_neg_words, n_tokens AS no_words,
           length(filtered)::INTEGER AS no_chars, label
    FROM records
"""

CONVERT_SAVED_SCORES = BUILD_TRAINING_CSV


def _parse_integer_sql(expr: str, data_type: str) -> str:
    return f"if({expr} ~ '^[+-]?[0-9]+$', try_cast({expr} AS {data_type}), NULL)"


def _parse_decimal_sql(expr: str) -> str:
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"if({expr} ~ '^[0-9.eE+-]+$' AND isfinite({cast_expr}), {cast_expr}, NULL)"


LOAD_TRAINING_CSV = f"""
    WITH lines AS (
        SELECT line_id,
               list_transform(
                   regexp_extract_all(csv_line || ',', '("[^"]*"|[^,]*),', 1),
                   lambda cell: nullif(trim(cell, '"'), '')
               ) AS cells
        FROM training_lines
    )
    SELECT line_id, {_parse_integer_sql("cells[1]", "BIGINT")} AS id, cells[2] AS text,
           {_parse_decimal_sql("cells[3]")} AS ratio_pos_words, {_parse_decimal_sql("cells[4]")} AS ratio_neg_words,
           {_parse_integer_sql("cells[5]", "INTEGER")} AS no_words, {_parse_integer_sql("cells[6]", "INTEGER")} AS no_chars,
           cells[7] AS label,
           len(cells) = 7 AND id IS NOT NULL AND ratio_pos_words IS NOT NULL
               AND ratio_neg_words IS NOT NULL AND no_words IS NOT NULL AND no_chars IS NOT NULL
               AND label IS NOT NULL AS is_valid
    FROM lines
"""

LABEL_INDEX = """
    SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INTEGER AS label_index,
           count(*) AS n_rows
    FROM training_rows WHERE label IS NOT NULL GROUP BY label
"""

FEATURE_CELLS = """
    unnest(['ratio_pos_words', 'ratio_neg_words', 'no_words', 'no_chars']) AS feature,
    unnest([1, 2, 3, 4]) AS feature_no,
    unnest([ratio_pos_words, ratio_neg_words, no_words, no_chars]) AS feature_value
"""

WITH_USABLE = f"""
    WITH usable AS (
        FROM training_rows
        WHERE label IS NOT NULL AND isfinite(ratio_pos_words) AND isfinite(ratio_neg_words)
              AND no_words IS NOT NULL AND no_chars IS NOT NULL
    ),
    cells AS (SELECT row_id, label, {FEATURE_CELLS} FROM usable),
    indexed AS (
        SELECT feature,
               (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, feature_value) - 1)
                   ::INTEGER AS value_index,
               feature_value, count(*) AS n_rows
        FROM cells GROUP BY feature, feature_value
    )
"""

FEATURE_INDEX = f"{WITH_USABLE} SELECT * FROM indexed"

FEATURE_VECTORS = f"""{WITH_USABLE},
    classes AS (
        SELECT label, row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS label_index
        FROM usable GROUP BY label
    )
    SELECT row_id, label_index::DOUBLE AS indexed_label,
           list(value_index::DOUBLE ORDER BY feature_no) AS features
    FROM cells JOIN indexed USING (feature, feature_value) JOIN classes USING (label) GROUP BY ALL
"""

FEATURE_PROFILE = f"""
    WITH cells AS (SELECT row_id, {FEATURE_CELLS} FROM training_rows),
    judged AS (
        SELECT *, if(isfinite(feature_value), feature_value, NULL) AS finite
        FROM unnest(['ratio_pos_words', 'ratio_neg_words', 'no_words', 'no_chars']) AS f(feature)
        LEFT JOIN cells USING (feature)
    )
    SELECT feature, count(row_id) - count(feature_value) AS n_null,
           count(feature_value) - count(finite) AS n_not_finite, count(finite) AS n_values,
           count(DISTINCT finite) AS n_distinct, min(finite) AS min_value, max(finite) AS max_value,
           avg(finite) AS mean_value
    FROM judged GROUP BY feature
"""

SPLIT_IMPURITY = f"""{WITH_USABLE},
    sides AS (
        SELECT feature, indexed.feature_value AS threshold, label,
               count(*) FILTER (cells.feature_value <= indexed.feature_value) AS on_left,
               count(*) FILTER (cells.feature_value > indexed.feature_value) AS on_right
        FROM indexed JOIN cells USING (feature) GROUP BY ALL
    )
    SELECT feature,
           (row_number() OVER (PARTITION BY feature ORDER BY threshold))::INTEGER AS threshold_no,
           threshold, sum(on_left)::BIGINT AS n_left, sum(on_right)::BIGINT AS n_right,
           (
               n_left * (1 - sum(on_left ** 2) / n_left ** 2)
               + n_right * (1 - sum(on_right ** 2) / n_right ** 2)
           ) / (n_left + n_right) AS gini
    FROM sides GROUP BY feature, threshold HAVING n_right > 0
"""

RULE_CONFUSION = f"""{WITH_USABLE},
    counts AS (
        SELECT label, if(ratio_pos_words >= ratio_neg_words, 'positive', 'negative')
                          AS predicted_label,
               count(*) AS n_rows
        FROM usable GROUP BY ALL
    )
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY label) AS label_share,
           sum(if(label = predicted_label, n_rows, 0)) OVER () / sum(n_rows) OVER () AS accuracy,
           sum(if(label = predicted_label, 0, n_rows)) OVER () / sum(n_rows) OVER () AS test_error
    FROM counts
"""
