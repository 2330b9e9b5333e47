"""DuckDB reference SQL for the word-count table after all deliveries are merged."""

from tonescale.plans.words_sql import LABELED_TOKENS_CTE

INCREMENTAL_WORD_COUNTS = f"""
WITH {LABELED_TOKENS_CTE}
SELECT class_name, word, count(*) AS n,
    date_trunc('quarter', min(received_at))::DATE AS first_delivery,
    date_trunc('quarter', max(received_at))::DATE AS last_delivery
FROM (SELECT class_name, received_at, unnest(words) AS word FROM tokenized) GROUP BY ALL"""
