"""DuckDB reference SQL for cross-checking the jobs in :mod:`docintake.plans.clients`."""

from docintake.sources.registry import TABLES

_MANDATORY_COLUMNS = {
    "ref_country": "two_digit_country_code three_digit_country_code first_updated last_updated",
    "client_address": "address state city country_id first_updated last_updated",
    "client_entity": "entity_name legal_name short_name address_id first_updated last_updated",
    "client_engagement": "name client_id doc_class first_updated last_updated",
}
_IS_BEFORE_CUTOFF = (
    "coalesce(last_updated < TIMESTAMPTZ '2025-02-15 00:00:00+00', false)"
)


def _not_null_sql(columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns.split())


def current_rows_sql(relation: str) -> str:
    """Build a subquery that selects the latest row in ``relation`` for each non-null id."""
    return f"""(
        SELECT * FROM {relation} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_updated DESC NULLS LAST, row_id DESC) = 1
    )"""


def merged_rows_sql(table: str, columns: str, condition: str = "true") -> str:
    """Build a query for ``columns`` of each id's latest valid row, with the id's earliest and latest timestamps."""
    valid_rows_sql = f"""(
        SELECT *, min(first_updated) OVER (PARTITION BY id) AS earliest
        FROM {table} WHERE {_not_null_sql(_MANDATORY_COLUMNS[table])} AND {condition}
    )"""
    return f"""
    SELECT id, {columns}, timezone('UTC', earliest) AS first_updated, timezone('UTC', last_updated) AS last_updated
    FROM {current_rows_sql(valid_rows_sql)}
    """


MISSING_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, row_id, '{column}' AS column_name, id FROM {table} WHERE {column} IS NULL"
    for table in ("client_address", "client_entity", "client_engagement")
    for column in _MANDATORY_COLUMNS[table].split()
)

KEY_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem,
           count(*) AS n_rows
    FROM {table} GROUP BY id HAVING id IS NULL OR count(*) > 1
    """ for table in ("ref_country", "client_address", "client_entity"))

BROKEN_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, row_id, '{foreign_key}' AS column_name, {foreign_key} AS missing_id FROM {table} child
    WHERE {foreign_key} IS NOT NULL AND NOT EXISTS (FROM {parent_table} WHERE id = child.{foreign_key})
    """
    for table, foreign_key, parent_table in (
        ("client_address", "country_id", "ref_country"),
        ("client_entity", "address_id", "client_address"),
        ("client_engagement", "client_id", "client_entity"),
    )
)

BROKEN_PARENT_KEYS = """
SELECT row_id, id, parent_id FROM client_entity child
WHERE parent_id <> -1 AND NOT EXISTS (FROM client_entity WHERE id = child.parent_id)
"""

_VIOLATION_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) FILTER (NOT ({_not_null_sql(columns)})) AS n_null_rows,
           (SELECT coalesce(sum(n_rows), 0)::BIGINT FROM key_rows WHERE table_name = '{table}') AS n_key_rows,
           (SELECT count(*) FROM orphan_rows WHERE table_name = '{table}') AS n_orphan_rows
    FROM {table}
    """ for table, columns in _MANDATORY_COLUMNS.items())

LOAD_VALIDATION_REPORT = f"""
WITH key_rows AS ({KEY_VIOLATIONS}), orphan_rows AS (
    SELECT table_name, row_id FROM ({BROKEN_FOREIGN_KEYS})
    UNION SELECT 'client_entity', row_id FROM ({BROKEN_PARENT_KEYS})
)
SELECT *, CASE WHEN bool_and(passed) OVER () THEN n_rows ELSE 0 END AS n_written
FROM (SELECT *, n_null_rows + n_key_rows + n_orphan_rows = 0 AS passed FROM ({_VIOLATION_COUNTS}))
"""

ACCEPTED_CTES = f"""
countries AS (SELECT * FROM ref_country), addresses AS (
    SELECT * FROM {current_rows_sql("client_address")}
    WHERE {_not_null_sql(_MANDATORY_COLUMNS["client_address"])} AND country_id IN (SELECT id FROM countries)
), clients AS (
    SELECT * FROM {current_rows_sql("client_entity")}
    WHERE {_not_null_sql(_MANDATORY_COLUMNS["client_entity"])} AND address_id IN (SELECT id FROM addresses)
), engagements AS (
    SELECT * FROM {current_rows_sql("client_engagement")}
    WHERE {_not_null_sql(_MANDATORY_COLUMNS["client_engagement"])} AND client_id IN (SELECT id FROM clients)
)
"""

ONBOARDED_ROWS = f"""
WITH {ACCEPTED_CTES}, loaded(table_name, source_id, ref_source_id, parent_source_id) AS (
    SELECT 'ref_country', id, NULL::BIGINT, NULL::BIGINT FROM ref_country
    UNION ALL SELECT 'client_address', id, country_id, NULL FROM addresses
    UNION ALL SELECT 'client_entity', id, address_id,
                     CASE WHEN parent_id = -1 OR parent_id IN (SELECT id FROM clients) THEN parent_id END FROM clients
    UNION ALL SELECT 'client_engagement', id, client_id, NULL FROM engagements
)
SELECT table_name, source_id, row_number() OVER (PARTITION BY table_name ORDER BY source_id) AS new_id,
       ref_source_id, parent_source_id
FROM loaded
"""


def _rejected(table: str, foreign_key: str, parent_table: str) -> str:
    null_cases = " ".join(
        f"WHEN {column} IS NULL THEN 'missing {column}'"
        for column in ["id", *_MANDATORY_COLUMNS[table].split()]
    )
    return f"""
    SELECT '{table}' AS table_name, row_id, id AS source_id,
           CASE {null_cases} WHEN {foreign_key} NOT IN (SELECT id FROM {parent_table}) THEN 'unknown {foreign_key}' END AS reason
    FROM (FROM {current_rows_sql(table)} UNION ALL FROM {table} WHERE id IS NULL)
    """


REJECTED_ROWS = f"""
WITH {ACCEPTED_CTES} SELECT * FROM (
    {_rejected("client_address", "country_id", "countries")}
    UNION ALL {_rejected("client_entity", "address_id", "addresses")}
    UNION ALL {_rejected("client_engagement", "client_id", "clients")}
) WHERE reason IS NOT NULL
"""

APPENDED_ENGAGEMENTS = f"""
SELECT row_id AS source_row_id, row_number() OVER (ORDER BY clock, row_id) AS id, name, client_id, doc_class,
       clock AS first_updated, clock AS last_updated
FROM (
    SELECT *, CASE WHEN {_IS_BEFORE_CUTOFF} THEN TIMESTAMP '2025-04-01' ELSE TIMESTAMP '2025-04-02' END AS clock
    FROM client_engagement WHERE {_not_null_sql("name client_id doc_class")}
)
"""

OVERWRITTEN_ADDRESSES = f"""
WITH valid AS (SELECT * FROM client_address WHERE {_not_null_sql("address state city country_id")})
SELECT source_id, (SELECT count(*) FROM valid WHERE {_IS_BEFORE_CUTOFF}) + row_number() OVER (ORDER BY source_id) AS id,
       address, state, city, country_id, TIMESTAMP '2025-04-02' AS first_updated, TIMESTAMP '2025-04-02' AS last_updated
FROM (SELECT id AS source_id, address, state, city, country_id FROM {current_rows_sql("valid")})
"""

_CLIENT_VALUE_COLUMNS = "parent_id, entity_name, legal_name, short_name, address_id, setup_complete, is_system_client"

MERGED_CLIENTS = merged_rows_sql("client_entity", _CLIENT_VALUE_COLUMNS)

CLIENT_VERSIONS = f"""
WITH states AS (
    SELECT *, to_json(struct_pack({_CLIENT_VALUE_COLUMNS})) AS state FROM client_entity
    WHERE id IS NOT NULL AND {_not_null_sql(_MANDATORY_COLUMNS["client_entity"])}
    QUALIFY row_id = max(row_id) OVER (PARTITION BY id, last_updated)
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY last_updated)
)
SELECT id, (row_number() OVER in_order)::INT AS version_no, {_CLIENT_VALUE_COLUMNS},
       last_updated AS valid_from, lead(last_updated) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY id ORDER BY last_updated)
"""

CHECKED_INSERTS = f"""
WITH {ACCEPTED_CTES}, feed AS (
    SELECT count(*) AS total, count(*) FILTER (client_id NOT IN (SELECT id FROM clients)) AS orphans
    FROM client_engagement WHERE {_not_null_sql("name client_id doc_class")}
)
SELECT 1 AS insert_no, total AS n_offered, orphans AS n_orphans, orphans = 0 AS accepted,
       if(orphans = 0, total, 0) AS n_stored FROM feed
UNION ALL SELECT 2, total - orphans, 0, true, total - orphans FROM feed
UNION ALL SELECT 3, total, orphans, orphans = 0, total - orphans FROM feed
UNION ALL SELECT 4, orphans, orphans, true, total FROM feed
"""

_GENERATED_ID_CTES = ", ".join(
    f"{cte}_ids AS (SELECT id AS source, row_number() OVER (ORDER BY id) AS stored FROM {cte})"
    for cte in ("countries", "addresses", "clients", "engagements")
)

_STORED_CTES = f"""
{ACCEPTED_CTES}, {_GENERATED_ID_CTES},
country AS (SELECT c.* REPLACE (stored AS id) FROM countries c JOIN countries_ids ON source = id),
address AS (
    SELECT a.* REPLACE (own.stored AS id, other.stored AS country_id)
    FROM addresses a JOIN addresses_ids own ON own.source = id JOIN countries_ids other ON other.source = country_id
), client AS (
    SELECT c.* REPLACE (own.stored AS id, other.stored AS address_id, if(c.parent_id = -1, -1, up.stored) AS parent_id)
    FROM clients c JOIN clients_ids own ON own.source = id JOIN addresses_ids other ON other.source = address_id
    LEFT JOIN clients_ids up ON up.source = parent_id
), engagement AS (
    SELECT e.* REPLACE (own.stored AS id, other.stored AS client_id)
    FROM engagements e JOIN engagements_ids own ON own.source = id JOIN clients_ids other ON other.source = client_id
)
"""

COLUMN_STATISTICS = f"WITH {_STORED_CTES}" + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count(*) - count(value) AS n_nulls,
           min(key) AS min_key, max(key) AS max_key
    FROM (SELECT stored.{column} AS value, {"value" if data_type == "bigint" else "NULL::BIGINT"} AS key FROM {table} stored)
    """ for table in TABLES for column, data_type in table.columns.items())

REKEYED_ROWS = f"""
WITH {ACCEPTED_CTES}, moved AS (
    SELECT id AS source, (SELECT count(*) FROM clients) + row_number() OVER (ORDER BY id) AS stored
    FROM clients WHERE setup_complete IS NOT FALSE
)
SELECT 'client_entity' AS table_name, id AS source_id, if(own.stored IS NULL, 'dropped', 'rekeyed') AS outcome,
       own.stored AS client_id, if(own.stored IS NULL, NULL, if(c.parent_id = -1, -1, up.stored)) AS parent_id
FROM clients c LEFT JOIN moved own ON own.source = id LEFT JOIN moved up ON up.source = c.parent_id
UNION ALL SELECT 'client_engagement', id, if(stored IS NULL, 'set_aside', 'rekeyed'), stored, NULL
FROM engagements LEFT JOIN moved ON source = client_id
"""
