"""DuckDB reference SQL for cross-checking the jobs in :mod:`docintake.plans.mail_api`."""

_PARSED_RESPONSES = """
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS answer
FROM mail_api_responses
"""

_VALID_RESPONSES = f"SELECT * FROM ({_PARSED_RESPONSES}) WHERE answer IS NOT NULL AND NOT list_contains(json_keys(answer), 'error')"

FAILED_CALLS = f"""
SELECT response_id, mailbox, endpoint,
       CASE WHEN body IS NULL THEN 'no_body' WHEN answer IS NULL THEN 'malformed' ELSE 'api_error' END AS kind,
       try_cast(answer ->> '$.error.code' AS INT) AS error_code, answer ->> '$.error.message' AS error_message
FROM ({_PARSED_RESPONSES}) WHERE response_id NOT IN (SELECT response_id FROM ({_VALID_RESPONSES}))
"""

CURRENT_LABELS = f"""
SELECT mailbox, label_idx, entry ->> 'id' AS label_id, entry ->> 'name' AS name, entry ->> 'type' AS label_type
FROM (
    SELECT mailbox, (generate_subscripts(entries, 1) - 1)::INT AS label_idx, unnest(entries) AS entry
    FROM (
        SELECT mailbox, json_extract(answer, '$.labels[*]') AS entries FROM ({_VALID_RESPONSES}) WHERE endpoint = 'labels'
        QUALIFY row_number() OVER (PARTITION BY mailbox ORDER BY fetched_at DESC, response_id DESC) = 1
    )
)
"""

_RECORDS = f"""
SELECT *, answer ->> 'id' AS message_id, answer ->> 'threadId' AS thread_id, answer ->> '$.labelIds[*]' AS label_ids,
       epoch_ms(try_cast(answer ->> 'internalDate' AS BIGINT)) AS internal_date,
       json_extract(answer, '$.payload.headers[*]') AS headers
FROM ({_VALID_RESPONSES}) WHERE endpoint = 'message'
"""

MESSAGE_RECORDS = f"""
SELECT response_id, mailbox, message_id, thread_id, internal_date, label_ids,
       answer ->> '$.payload.mimeType' AS mime_type,
       [(h ->> 'value') FOR h IN headers IF lower(h ->> 'name') = 'from'][1] AS from_header,
       [(h ->> 'value') FOR h IN headers IF lower(h ->> 'name') = 'subject'][1] AS subject
FROM ({_RECORDS})
"""

RECORD_PARTS = f"""
WITH RECURSIVE nodes(response_id, trail, node) AS (
    SELECT response_id, []::BIGINT[], json_extract(answer, '$.payload') FROM ({_RECORDS})
    WHERE json_type(answer, '$.payload') = 'OBJECT'
    UNION ALL
    SELECT response_id, trail || [generate_subscripts(children, 1)], unnest(children)
    FROM (SELECT *, json_extract(node, '$.parts[*]') AS children FROM nodes)
), decoded AS (
    SELECT *, translate(node ->> '$.body.data', '-_=', '+/') AS bare,
           try(from_base64(bare || repeat('=', (4 - length(bare) % 4) % 4))) AS data
    FROM nodes
)
SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY trail) - 1)::INT AS part_idx,
       len(trail)::INT AS depth, node ->> 'mimeType' AS mime_type, nullif(node ->> 'filename', '') AS filename,
       node ->> '$.body.attachmentId' AS attachment_id, octet_length(data) AS data_size, sha256(data) AS data_sha256
FROM decoded
"""

_CURRENT_MESSAGES = f"""
SELECT * FROM ({_RECORDS}) WHERE message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY mailbox, message_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""


def _messages_with_labels_sql(label_names: str) -> str:
    return f"""
    SELECT * FROM ({_CURRENT_MESSAGES}) JOIN (
        SELECT mailbox, list(DISTINCT label_id ORDER BY label_id) AS resolved_ids
        FROM ({CURRENT_LABELS}) WHERE name IN ({label_names}) AND label_id IS NOT NULL GROUP BY mailbox
    ) USING (mailbox) WHERE list_has_all(label_ids, resolved_ids)
    """


INSURANCE_RECORDS = f"""
SELECT mailbox, message_id, thread_id, internal_date, answer ->> 'snippet' AS snippet, body AS record
FROM ({_messages_with_labels_sql("'Insurance'")})
"""

URGENT_INSURANCE_MESSAGES = f"""
SELECT mailbox, message_id, thread_id, resolved_ids FROM ({_messages_with_labels_sql("'Insurance', 'Urgent', 'Unknown'")})
"""

LABEL_BACKLOG = f"""
SELECT labels.mailbox, label_id, name, count(message_id) AS n_messages, count(DISTINCT thread_id) AS n_threads,
       count(*) FILTER (list_contains(label_ids, 'UNREAD')) AS n_unread
FROM (
    SELECT * FROM ({CURRENT_LABELS}) WHERE label_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mailbox, label_id ORDER BY label_idx) = 1
) labels
LEFT JOIN ({_CURRENT_MESSAGES}) messages ON labels.mailbox = messages.mailbox AND list_contains(label_ids, label_id)
GROUP BY ALL
"""
