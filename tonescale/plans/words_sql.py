"""DuckDB reference queries for the word frequency jobs."""

from tonescale.plans.common_sql import CLASS_NAME, IS_COMPLETE, stems, tokenized

LABELED_TOKENS_CTE = tokenized(
    f"(SELECT *, {CLASS_NAME} AS class_name FROM reviews WHERE {IS_COMPLETE} AND sentiment IN (1, 2))"
)

_WORDS = "(SELECT class_name, product_id, unnest(words) AS word FROM tokenized)"

RANKED_WORD_COUNTS = f"""
WITH {LABELED_TOKENS_CTE}
SELECT class_name, word, count(*) AS n,
    row_number() OVER (PARTITION BY class_name ORDER BY n DESC, word) AS word_rank
FROM {_WORDS} GROUP BY class_name, word"""

TOP_WORDS = f"""
SELECT class_name, word_rank::INTEGER AS word_rank, word, n
FROM ({RANKED_WORD_COUNTS}) WHERE word_rank <= 10"""

WORD_POLARITY = f"""
WITH {LABELED_TOKENS_CTE}
SELECT word,
    count(*) FILTER (class_name = 'Positive') AS n_positive,
    count(*) FILTER (class_name = 'Negative') AS n_negative,
    ln(((n_positive + 1) / (sum(n_positive) OVER () + count(*) OVER ()))
        / ((n_negative + 1) / (sum(n_negative) OVER () + count(*) OVER ()))) AS log_ratio
FROM {_WORDS} GROUP BY word"""

TOP_WORDS_BY_FIELD = rf"""
WITH {LABELED_TOKENS_CTE},
fields AS MATERIALIZED (
    SELECT class_name, row_number() OVER () AS row_no,
        unnest(['title', 'text']) AS field_name, unnest([title_tokens, text_tokens]) AS tokens
    FROM tokenized)
SELECT class_name, field_name,
    (row_number() OVER (PARTITION BY class_name, field_name ORDER BY count(*) DESC, word))::INTEGER
        AS word_rank,
    word, count(*) AS n, count(DISTINCT row_no) AS n_reviews
FROM (SELECT class_name, field_name, row_no,
          unnest(regexp_extract_all(array_to_string(tokens, ' '), '[^ \t-\r]+')) AS word
      FROM fields)
GROUP BY class_name, field_name, word QUALIFY word_rank <= 10"""

TOP_WORDS_BY_PRODUCT = f"""
WITH {LABELED_TOKENS_CTE}
SELECT product_id, class_name,
    (row_number() OVER (PARTITION BY product_id, class_name ORDER BY count(*) DESC, word))::INTEGER
        AS word_rank,
    word, count(*) AS n
FROM {_WORDS} WHERE product_id IS NOT NULL
GROUP BY product_id, class_name, word QUALIFY word_rank <= 10"""

TOP_STEMS = f"""
WITH {LABELED_TOKENS_CTE},
forms AS (
    SELECT class_name, token, count(*) AS uses
    FROM (SELECT class_name, unnest(title_tokens || text_tokens) AS token FROM tokenized) GROUP BY ALL),
{stems("SELECT token FROM forms")}
SELECT class_name,
    (row_number() OVER (PARTITION BY class_name ORDER BY sum(uses) DESC, stem))::INTEGER AS stem_rank,
    stem, sum(uses)::BIGINT AS n, count(*) AS n_forms,
    first(token ORDER BY uses DESC, token) AS top_form
FROM forms JOIN stems USING (token) GROUP BY class_name, stem QUALIFY stem_rank <= 10"""

STEM_VOCABULARY = rf"""
WITH tokens AS (
    SELECT unnest(string_split(lower(regexp_replace(field, '[^a-zA-Z0-9 \t-\r]', '', 'g')), ' ')) AS token
    FROM (SELECT unnest([title, text]) AS field FROM reviews)),
{stems("SELECT token FROM tokens WHERE token <> ''")}
SELECT token, stem FROM stems"""
