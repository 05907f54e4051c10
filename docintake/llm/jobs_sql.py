"""Brute-force DuckDB reference queries that define the expected output of the corpus jobs."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_NGRAMS_SQL = "[array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]"

BENCHMARK_HITS_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark
),
windows AS (SELECT item_id, unnest({_NGRAMS_SQL}) AS phrase FROM items WHERE width > 0),
places AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest({_NGRAMS_SQL}) AS phrase
    FROM docs, (SELECT DISTINCT width FROM items WHERE width > 0)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM places JOIN windows USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, list_sort(list_distinct(list(item_id))) AS ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
entries AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM entries),
links AS (
    SELECT one.doc_id, other.doc_id AS other FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS target FROM docs
    UNION SELECT links.other, target FROM reached JOIN links USING (doc_id) WHERE target < links.other
)
SELECT doc_id, (SELECT count(*) FROM entries WHERE entries.doc_id = reached.doc_id) AS n_shingles,
    min(target) AS component_id
FROM reached GROUP BY doc_id
"""

INFILLING_DIGESTS_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens, len(tokens) AS n,
        [('0x' || substr(sha256('42:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
),
parts AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(tokens[:low], ''), '') AS head,
        coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(tokens[high + 1:], ''), '') AS tail,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
             WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                     WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts
"""

# Bitwise CRC-32 of ``word``, least significant bit of the first byte first. 3988292384 is the reflected polynomial.
_WORD_CRC32_SQL = """xor(4294967295, list_reduce(
    [4294967295] || [get_bit(encode(word)::BIT, xor(i, 7)::INT) FOR i IN range(8 * strlen(word))],
    lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384)
))"""

RESAMPLING_RANKS_SQL = f"""
WITH features AS (SELECT doc_id, unnest({_ALPHANUMERIC_WORDS_SQL}) AS word FROM documents),
uses AS (SELECT word, 1 AS s, 0 AS t FROM features UNION ALL SELECT unnest({_ALPHANUMERIC_WORDS_SQL}), 0, 1 FROM benchmark),
words AS (SELECT word, {_WORD_CRC32_SQL} % 10000 AS bucket, sum(s) AS s, sum(t) AS t FROM uses GROUP BY word),
gains AS (
    SELECT word, floor(1000 * ln(
        (sum(t) OVER own + 1) * (sum(s) OVER () + 10000) / ((sum(s) OVER own + 1) * (sum(t) OVER () + 10000))
    ))::BIGINT AS gain
    FROM words WINDOW own AS (PARTITION BY bucket)
),
scored AS (
    SELECT doc_id, count(word) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296 AS uniform,
        weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM documents LEFT JOIN (features JOIN gains USING (word)) USING (doc_id) GROUP BY doc_id
),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20 QUALIFY 10 * rank <= count(*) OVER ()
)
SELECT doc_id, n_features, weight, score, rank FROM scored LEFT JOIN drawn USING (doc_id)
"""
