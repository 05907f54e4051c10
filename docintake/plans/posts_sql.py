"""DuckDB reference queries for cross-checking :mod:`docintake.plans.posts`, including WordPiece implemented in SQL."""

PARSED_LINES = """
SELECT *, CASE WHEN json_type(post, '$.full_text') = 'VARCHAR' THEN post ->> '$.full_text' END AS text,
       try_cast(post ->> '$.id' AS BIGINT) AS post_id, try_cast(post ->> '$.created_at' AS TIMESTAMPTZ) AS created_at
FROM (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS post
    FROM post_lines
)
"""

_POSTS = f"SELECT * FROM ({PARSED_LINES}) WHERE post IS NOT NULL"
_STRIPPED_CHARS_PATTERN = (
    r"[\p{Mn}\p{Cf}\p{Co}\x{FFFD}\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x{9F}]"
)
_SINGLE_TOKEN_CHARS = r"\p{P}!-/:-@\[-`{-~\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{2FA1F}"


def _build_scoring_sql(input_sql: str) -> str:
    """Build a query that adds token ids, logit margin and probabilities for the ``text`` column of ``input_sql``."""
    return rf"""
    WITH RECURSIVE input AS MATERIALIZED ({input_sql}),
    vocabulary AS (SELECT * FROM model_tokens WHERE model = 'sentiment'),
    texts AS MATERIALIZED (
        SELECT row_number() OVER () AS text_no, text FROM (SELECT DISTINCT text FROM input WHERE text IS NOT NULL)
    ), words AS MATERIALIZED (
        SELECT text_no, generate_subscripts(found, 1) AS word_no, unnest(found) AS word
        FROM (
            SELECT text_no, regexp_extract_all(
                strip_accents(regexp_replace(lower(text), '{_STRIPPED_CHARS_PATTERN}', '', 'g')), '[{_SINGLE_TOKEN_CHARS}]|[^{_SINGLE_TOKEN_CHARS}\s\p{{Z}}]+'
            ) AS found FROM texts
        )
    ), longest AS MATERIALIZED (
        SELECT word, start, max(stop) AS stop, arg_max(token_id, stop) AS token_id
        FROM (
            SELECT *, unnest(range(start, length(word) + 1)) AS stop
            FROM (SELECT word, unnest(range(1, length(word) + 1)) AS start
                  FROM (SELECT DISTINCT word FROM words WHERE length(word) <= 100))
        ) JOIN vocabulary ON token = CASE WHEN start > 1 THEN '##' ELSE '' END || word[start:stop]
        GROUP BY ALL
    ), cuts(word, start, ids) AS (
        SELECT word, stop + 1, [token_id] FROM longest WHERE start = 1
        UNION ALL
        SELECT word, stop + 1, ids || [token_id] FROM cuts JOIN longest USING (word, start)
    ), special AS (
        SELECT min(token_id) FILTER (token = '[UNK]') AS unknown_id, min(token_id) FILTER (token = '[CLS]') AS first_id,
               min(token_id) FILTER (token = '[SEP]') AS last_id FROM vocabulary
    ), tokens AS MATERIALIZED (
        SELECT text_no, text, coalesce(len(ids) > 510, false) AS truncated,
               [(SELECT first_id FROM special)] || coalesce(ids, [])[:510] || [(SELECT last_id FROM special)] AS ids
        FROM texts LEFT JOIN (
            SELECT text_no, flatten(list(coalesce(ids, [(SELECT unknown_id FROM special)]) ORDER BY word_no)) AS ids
            FROM words LEFT JOIN (SELECT * FROM cuts WHERE start > length(word)) USING (word) GROUP BY text_no
        ) USING (text_no)
    ), margins AS (
        SELECT text_no, sum(weights[2]) - sum(weights[1]) AS margin
        FROM (SELECT text_no, unnest(ids) AS token_id FROM tokens) JOIN vocabulary USING (token_id) GROUP BY text_no
    )
    SELECT input.*, ids, len(ids)::INT AS n_tokens, truncated, margin,
           CASE WHEN margin > 0 THEN exp(-margin) ELSE 1 END / (1 + exp(-abs(margin))) AS negative,
           CASE WHEN margin < 0 THEN exp(margin) ELSE 1 END / (1 + exp(-abs(margin))) AS positive
    FROM input LEFT JOIN tokens USING (text) LEFT JOIN margins USING (text_no)
    """


SCORED_POSTS = f"SELECT * FROM ({_build_scoring_sql(_POSTS)}) WHERE text IS NOT NULL"

FIRST_POSTS = (
    f"SELECT line_id, file_name, text FROM ({_POSTS}) ORDER BY line_id LIMIT 5"
)

POST_SCORES = (
    f"SELECT line_id, text, negative, positive FROM ({_build_scoring_sql(_POSTS)})"
)

PADDED_TOKENS = f"""
SELECT line_id, n_tokens, truncated,
       list_resize(ids, longest, (SELECT token_id FROM model_tokens WHERE model = 'sentiment' AND token = '[PAD]'))
           AS input_ids,
       [(place < n_tokens)::INT FOR place IN range(longest)] AS attention_mask
FROM (SELECT *, max(n_tokens) OVER (PARTITION BY file_name) AS longest FROM ({SCORED_POSTS}))
"""

_ALL_TEXTS = f"""
SELECT 'post' AS source, line_id AS source_id, NULL::BIGINT AS turn, text FROM ({_POSTS})
UNION ALL SELECT 'document', doc_id, NULL, text FROM documents
UNION ALL SELECT 'chat', conv_id, turn, text FROM conversations
"""

SOURCE_SCORES = f"SELECT source, source_id, turn, n_tokens, negative, positive FROM ({_build_scoring_sql(_ALL_TEXTS)})"

FILE_LINE_COUNTS = f"""
SELECT file_name, count(*) AS n_lines, count(text) AS n_scored, count(post) - count(text) AS n_no_text,
       count(*) - count(post) AS n_unreadable, count(*) FILTER (truncated) AS n_truncated,
       avg(positive) AS mean_positive
FROM ({_build_scoring_sql(PARSED_LINES)}) GROUP BY file_name
"""

MOST_NEGATIVE_TEXTS = f"""
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY min(margin), min(line_id))::INT AS place,
       min(line_id) AS line_id, count(*) AS n_copies, text, min(negative) AS negative
FROM ({SCORED_POSTS}) GROUP BY feed, text QUALIFY place <= 10
"""

HASHTAG_SCORES = f"""
SELECT hashtag, count(*) AS n_posts, count(*) FILTER (margin < 0) AS n_negative, avg(positive) AS mean_positive
FROM (
    SELECT DISTINCT line_id, margin, positive, lower(unnest(post ->> '$.entities.hashtags[*].text')) AS hashtag
    FROM (SELECT * FROM ({SCORED_POSTS}) QUALIFY post_id IS NULL OR line_id = min(line_id) OVER (PARTITION BY post_id))
) WHERE hashtag <> '' GROUP BY hashtag
"""

FEED_EVALUATION = f"""
WITH labelled AS MATERIALIZED (SELECT feed, label, margin FROM ({SCORED_POSTS}) WHERE label IN (0, 1))
SELECT feed, count(*) FILTER (margin > 0 AND label = 1) AS true_pos,
       count(*) FILTER (margin > 0 AND label = 0) AS false_pos, count(*) FILTER (margin <= 0 AND label = 0) AS true_neg,
       count(*) FILTER (margin <= 0 AND label = 1) AS false_neg, avg(((margin > 0) = (label = 1))::INT) AS accuracy,
       (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY feed ORDER BY margin) + (count(*) OVER (PARTITION BY feed, margin) - 1) / 2
              AS mid_rank
    FROM labelled
) GROUP BY feed
"""
