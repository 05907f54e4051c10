"""DuckDB reference SQL for cross-checking the jobs in :mod:`docintake.plans.mail` that need no MIME parsing."""

# Casting a BLOB to VARCHAR escapes line breaks and tabs as \x0D, \x0A and \x09.
_FETCHES_WITH_HEADERS = r"""
SELECT *, regexp_replace(split_part(
    chr(10) || replace(replace(replace(raw::VARCHAR, '\x0D', ''), '\x0A', chr(10)), '\x09', chr(9)),
    repeat(chr(10), 2), 1
), '\n([ \t])', '\1', 'g') AS headers
FROM mail_fetches WHERE raw IS NOT NULL
"""

MATCHING_FETCHES = rf"""
SELECT *, seen IS NOT TRUE AS unseen,
       contains(regexp_extract(lower(headers), '\nfrom:(.*)', 1), 'broker@agency.example') AS from_sender
FROM ({_FETCHES_WITH_HEADERS}) WHERE upper(folder) = 'INBOX' AND (unseen OR from_sender)
"""

POLL_DELIVERIES = f"""
SELECT mailbox, message_uid,
       CASE WHEN fetched_at < TIMESTAMPTZ '2025-02-01 00:00:00+00' THEN 1
            WHEN fetched_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 2 ELSE 3 END AS poll_no,
       fetch_id, unseen, from_sender
FROM ({MATCHING_FETCHES}) QUALIFY row_number() OVER (PARTITION BY mailbox, message_uid ORDER BY poll_no, fetch_id) = 1
"""

REPLY_THREADS = rf"""
WITH RECURSIVE messages AS (
    SELECT * FROM ({_FETCHES_WITH_HEADERS}) QUALIFY row_number() OVER (PARTITION BY mailbox, message_uid ORDER BY fetch_id) = 1
), uses AS MATERIALIZED (
    SELECT * FROM (
        SELECT mailbox, message_uid, trim(unnest([
            regexp_extract(headers, '(?i)\nmessage-id:(.*)', 1), regexp_extract(headers, '(?i)\nin-reply-to:(.*)', 1)
        ]), ' ' || chr(9)) AS identifier FROM messages
    ) WHERE identifier <> ''
), reached(mailbox, message_uid, origin) AS (
    SELECT mailbox, message_uid, message_uid FROM messages
    UNION
    SELECT mailbox, other.message_uid, origin
    FROM reached JOIN uses USING (mailbox, message_uid) JOIN uses other USING (mailbox, identifier)
)
SELECT mailbox, message_uid, min(origin) AS thread_uid, count(*) AS thread_size FROM reached GROUP BY ALL
"""
