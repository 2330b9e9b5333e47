"""DuckDB SQL fragments shared by the `*_sql` modules.

Those modules define a reference query for each job, over views named after the input tables. They
share no logic with the Spark code, and the tests compare the results of the two implementations.
"""

CLASS_NAME = "CASE sentiment WHEN 2 THEN 'Positive' WHEN 1 THEN 'Negative' END"
IS_COMPLETE = "sentiment IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL"
REVIEW_SPLIT = """(
    CASE ('0x' || left(md5('42:' || review_id), 8))::BIGINT % 100 // 20
    WHEN 3 THEN 'valid' WHEN 4 THEN 'test' ELSE 'train' END)"""
WHITESPACE_TOKENS = r"regexp_extract_all(lower(text), '[^ \t-\r]+')"
FEATURE_TOKENS = r"""(
    CASE WHEN regexp_full_match(text, '[ \t-\r]+') THEN []
    ELSE string_split(rtrim(regexp_replace(lower(text), '[\t-\r]', ' ', 'g'), ' '), ' ') END)"""

_CSV_FIELD_PATTERN = r'(?:"((?:\\"|[^"])*)"?|([^,]*))'

# Defines the `records` CTE: review_lines parsed into CSV fields, skipping headers and blank lines.
RECORDS_CTE = rf"""
fields AS (
    SELECT file_id, regexp_extract(
        line, '^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})?(?:,{_CSV_FIELD_PATTERN})?', ['a', 'b', 'c', 'd', 'e', 'f']) AS f
    FROM review_lines WHERE line_no > 1 AND regexp_matches(line, '[^\x00-\x20]')),
records AS (
    SELECT file_id,
        try_cast(regexp_extract(f.a || f.b, '^[+-]?[0-9]+$') AS INTEGER) AS sentiment,
        nullif(replace(f.c, '\"', '"') || f.d, '') AS title,
        nullif(replace(f.e, '\"', '"') || f.f, '') AS text
    FROM fields)"""


def tokenized(source: str) -> str:
    """Build the `tokenized` CTE: `source` plus `title_tokens`, `text_tokens` and `words` list columns."""
    token_columns = ", ".join(
        rf"""list_filter(
            string_split(lower(regexp_replace(coalesce({field}, ''), '[^a-zA-Z0-9 \t-\r]', '', 'g')), ' '),
            lambda token: token <> '' AND NOT list_contains(stop_list, token)) AS {field}_tokens"""
        for field in ("title", "text")
    )
    return rf"""
tokenized AS (
    SELECT *, regexp_extract_all(array_to_string(title_tokens || text_tokens, ' '), '[^ \t-\r]+') AS words
    FROM (SELECT *, {token_columns}
          FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
                FROM {source})))"""


def _consonant_vowel_pattern(word: str) -> str:
    pattern = f"regexp_replace(regexp_replace({word}, '[^aeiouy]', 'c', 'g'), '[aeiou]', 'v', 'g')"
    return f"replace(replace(replace({pattern}, 'cy', 'cv'), 'yy', 'cv'), 'y', 'c')"


def _porter_measure(word: str) -> str:
    return f"len(regexp_extract_all({_consonant_vowel_pattern(word)}, 'v+c+'))"


def _ends_cvc(word: str) -> str:
    return f"({_consonant_vowel_pattern(word)} = 'vc' OR {_consonant_vowel_pattern(word)} LIKE '%cvc' AND {word}[-1] NOT IN ('w', 'x', 'y'))"


def _suffix_rules(rules: str, min_measure: int) -> str:
    when_clauses = []
    for suffix, _, replacement in (rule.partition(">") for rule in rules.split()):
        stem = f"left(w, -{len(suffix)})"
        when_clauses.append(
            f"WHEN w LIKE '%{suffix}' "
            f"THEN if({_porter_measure(stem)} >= {min_measure}, {stem} || '{replacement}', w)"
        )
    return "\n".join(when_clauses)


_WITHOUT_ED_ING = "regexp_replace(w, '(ed|ing)$', '')"

# Porter stemmer steps. Each entry holds the WHEN clauses of a CASE expression that rewrites `w`.
_STEMMING_STEPS = (
    """WHEN w LIKE '_ies' THEN left(w, -1)
    WHEN w LIKE '%ies' OR w LIKE '%sses' THEN left(w, -2)
    WHEN w LIKE '%s' AND w NOT LIKE '%ss' THEN left(w, -1)""",
    f"""WHEN w LIKE '_ied' THEN left(w, -1)
    WHEN w LIKE '%ied' THEN left(w, -2)
    {_suffix_rules("eed>ee", 1)}
    WHEN {_WITHOUT_ED_ING} = w OR {_consonant_vowel_pattern(_WITHOUT_ED_ING)} NOT LIKE '%v%' THEN w
    WHEN regexp_matches({_WITHOUT_ED_ING}, '(at|bl|iz)$') THEN {_WITHOUT_ED_ING} || 'e'
    WHEN {_WITHOUT_ED_ING}[-1] = {_WITHOUT_ED_ING}[-2] AND {_consonant_vowel_pattern(_WITHOUT_ED_ING)} LIKE '%c'
        THEN if({_WITHOUT_ED_ING}[-1] IN ('l', 's', 'z'), {_WITHOUT_ED_ING}, left({_WITHOUT_ED_ING}, -1))
    WHEN {_porter_measure(_WITHOUT_ED_ING)} = 1 AND {_ends_cvc(_WITHOUT_ED_ING)} THEN {_WITHOUT_ED_ING} || 'e'
    WHEN true THEN {_WITHOUT_ED_ING}""",
    f"WHEN w LIKE '%__y' AND {_consonant_vowel_pattern('left(w, -1)')} LIKE '%c' THEN left(w, -1) || 'i'",
    _suffix_rules("alli>al", 1),
    f"WHEN w LIKE '%logi' AND {_porter_measure('left(w, -3)')} > 0 THEN left(w, -1) "
    + _suffix_rules(
        """ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e
        ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous
        aliti>al iviti>ive biliti>ble fulli>ful""",
        1,
    ),
    _suffix_rules("icate>ic ative alize>al iciti>ic ical>ic ful ness", 1),
    f"WHEN regexp_matches(w, '[st]ion$') AND {_porter_measure('left(w, -3)')} > 1 THEN left(w, -3) "
    + _suffix_rules(
        "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize", 2
    ),
    f"""WHEN w LIKE '%e' AND ({_porter_measure("left(w, -1)")} > 1
        OR {_porter_measure("left(w, -1)")} = 1 AND NOT {_ends_cvc("left(w, -1)")}) THEN left(w, -1)""",
    f"WHEN w LIKE '%ll' AND {_porter_measure('w')} > 1 THEN left(w, -1)",
)


def stems(tokens_query: str) -> str:
    """Build the `stems` CTE, which maps each distinct `token` from `tokens_query` to its `stem`."""
    step_ctes = "".join(
        f"step_{step} AS MATERIALIZED "
        f"(SELECT token, CASE {when_clauses} ELSE w END AS w FROM step_{step - 1}),\n"
        for step, when_clauses in enumerate(_STEMMING_STEPS, start=1)
    )
    return f"""
step_0 AS (SELECT DISTINCT token, token AS w FROM ({tokens_query})),
{step_ctes}stems AS (
    SELECT token, CASE
        WHEN length(token) < 3 OR token IN ('sky', 'news', 'howe', 'proceed', 'exceed', 'succeed',
                                            'inning', 'outing', 'canning') THEN token
        WHEN token IN ('innings', 'outings', 'cannings') THEN left(token, -1)
        WHEN token IN ('dying', 'lying', 'tying') THEN token[1] || 'ie'
        WHEN token = 'skies' THEN 'sky'
        ELSE w END AS stem
    FROM step_{len(_STEMMING_STEPS)})"""


def stemmed_cte(source: str) -> str:
    """Build the `stemmed` CTE: `source` with `text` replaced by the stemmed title and text."""
    return f"""{tokenized(source)},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM tokenized),
placed AS (
    SELECT row_no, unnest(tokens) AS token, generate_subscripts(tokens, 1) - title_length AS place
    FROM (SELECT row_no, title_tokens || text_tokens AS tokens, len(title_tokens) AS title_length
          FROM numbered)),
{stems("SELECT token FROM placed")},
joined AS (
    SELECT row_no,
        string_agg(stem, ' ' ORDER BY place) FILTER (place <= 0) AS title_stems,
        string_agg(stem, ' ' ORDER BY place) FILTER (place > 0) AS text_stems
    FROM placed JOIN stems USING (token) GROUP BY row_no),
stemmed AS (
    SELECT * REPLACE (concat(title_stems, ' ', text_stems) AS text)
    FROM numbered LEFT JOIN joined USING (row_no))"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::HUGEINT * {factor} % {2**32})::BIGINT"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"((({value}) << {bits}) % {2**32} + (({value}) >> {32 - bits}))"


def hashed_cte(source: str) -> str:
    """Build the `hashed` CTE: one row per feature token in `source`, with its MurmurHash3 `hash` and `bucket`."""
    block_hex = " || ".join(
        f"substr(bytes, 8 * i + {offset}, 2)" for offset in (7, 5, 3, 1)
    )
    mixed_block = _multiply_uint32(
        _rotate_left_uint32(
            _multiply_uint32(f"('0x' || {block_hex})::BIGINT", 0xCC9E2D51), 15
        ),
        0x1B873593,
    )
    return f"""
occurrences AS (SELECT * EXCLUDE (text), unnest({FEATURE_TOKENS}) AS token FROM {source}),
blocks AS (
    SELECT token, size, list_transform(range(size // 4 + 1), lambda i: {mixed_block}) AS blocks
    FROM (SELECT DISTINCT token, strlen(token) AS size, hex(encode(token)) || '00000000' AS bytes
          FROM occurrences)),
hashes AS MATERIALIZED (
    SELECT token,
        list_reduce(list_prepend(42::BIGINT, blocks[:size // 4]),
            lambda h, k: ({_rotate_left_uint32("xor(h, k)", 13)} * 5 + {0xE6546B64}) % {2**32}) AS body,
        xor(xor(body, blocks[-1]), size) AS whole,
        {_multiply_uint32("xor(whole, whole >> 16)", 0x85EBCA6B)} AS mixed,
        {_multiply_uint32("xor(mixed, mixed >> 13)", 0xC2B2AE35)} AS remixed,
        (xor(remixed, remixed >> 16) + {2**31}) % {2**32} - {2**31} AS hash
    FROM blocks),
hashed AS (
    SELECT occurrences.*, hash, ((hash % 50000 + 50000) % 50000)::INTEGER AS bucket
    FROM occurrences JOIN hashes USING (token))"""


# Defines the `bayes_scores` CTE: naive Bayes scores for held-out rows, with one model per trial.
# Requires the `cases (trial, width, row_id, label, is_train)` and `hashed` CTEs.
NAIVE_BAYES_SCORES_CTE = """
terms AS (
    SELECT trial, row_id, cases.label, is_train, (hash % width + width) % width AS slot, count(*) AS tf
    FROM cases JOIN hashed USING (row_id) GROUP BY ALL),
sizes AS (
    SELECT trial, count(*) FILTER (is_train) AS m, count(*) FILTER (is_train AND label = 1) AS m_pos
    FROM cases GROUP BY trial),
fitted AS (
    SELECT trial, slot, ln((m + 1) / (count(*) FILTER (is_train) + 1)) AS idf,
        sum(tf * (is_train AND label = 0)::INTEGER) AS tf_neg,
        sum(tf * (is_train AND label = 1)::INTEGER) AS tf_pos
    FROM terms JOIN sizes USING (trial) GROUP BY trial, slot, m),
totals AS (
    SELECT trial, sum(idf * tf_neg) AS sum_neg, sum(idf * tf_pos) AS sum_pos FROM fitted GROUP BY trial),
bayes_scores AS (
    SELECT trial, m, row_id, cases.label,
        ln((m - m_pos + 1) / (m + 2))
            + coalesce(sum(tf * idf * ln((idf * tf_neg + 1) / (sum_neg + width))), 0) AS raw_neg,
        ln((m_pos + 1) / (m + 2))
            + coalesce(sum(tf * idf * ln((idf * tf_pos + 1) / (sum_pos + width))), 0) AS raw_pos,
        (raw_pos > raw_neg)::INTEGER AS prediction
    FROM cases JOIN sizes USING (trial) LEFT JOIN totals USING (trial)
        LEFT JOIN terms USING (trial, row_id) LEFT JOIN fitted USING (trial, slot)
    WHERE NOT cases.is_train GROUP BY trial, m, m_pos, row_id, cases.label)"""


def curve(source: str, group_cols: str = "run_id", score_col: str = "raw_pos") -> str:
    """Build the `curve` (cumulative label counts per group and threshold) and `areas` (AUCs per group) CTEs."""
    return f"""
curve AS (
    SELECT {group_cols}, {score_col} AS threshold,
        count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg,
        (sum(pos) OVER (PARTITION BY {group_cols} ORDER BY {score_col} DESC))::BIGINT AS tp,
        (sum(neg) OVER (PARTITION BY {group_cols} ORDER BY {score_col} DESC))::BIGINT AS fp,
        (sum(pos) OVER (PARTITION BY {group_cols}))::BIGINT AS all_pos,
        (sum(neg) OVER (PARTITION BY {group_cols}))::BIGINT AS all_neg
    FROM (FROM {source}) WHERE label IS NOT NULL AND {score_col} IS NOT NULL GROUP BY {group_cols}, {score_col}),
areas AS (
    SELECT {group_cols},
        sum((tp - tp_before) * (tp / (tp + fp) + precision_before) / 2) / nullif(max(tp), 0) AS auc_pr,
        sum(neg * (tp + tp_before)) / nullif(2 * max(tp) * max(fp), 0) AS auc_roc
    FROM (SELECT *, lag(tp, 1, 0) OVER down AS tp_before,
              coalesce(lag(tp / (tp + fp)) OVER down, tp / (tp + fp)) AS precision_before
          FROM curve WINDOW down AS (PARTITION BY {group_cols} ORDER BY threshold DESC))
    GROUP BY {group_cols})"""
