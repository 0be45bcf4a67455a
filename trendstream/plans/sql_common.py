"""Shared DuckDB SQL fragments for the cross-check queries.

The fragments decode records the way the Spark jobs do, but with DuckDB's
own UTF-8 and JSON functions, so a test comparing both checks the decoding
as well as the counting.
"""

# Records decoded as UTF-8 text (null when invalid) and their JSON type.
DECODED_STATUS_WIRE = """
decoded AS (
  SELECT wire_offset, arrived_at, value, TRY(decode(value)) AS s FROM status_wire
),
typed AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) END AS doc_type FROM decoded
)"""

# Objects only.
OBJECTS = """
objects AS (SELECT * FROM typed WHERE doc_type = 'OBJECT')"""

# Statuses: objects with a string top-level text.
STATUSES = DECODED_STATUS_WIRE + "," + OBJECTS + """,
statuses AS (
  SELECT wire_offset, arrived_at, s, json_extract_string(s, '$.text') AS text
  FROM objects WHERE json_type(s, '$.text') = 'VARCHAR'
)"""

# A status's id: its integer id, else its id_str if that is decimal digits.
OWN_ID = """coalesce(
    CASE WHEN json_type(s, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '$.id') AS BIGINT) END,
    CASE WHEN json_type(s, '$.id_str') = 'VARCHAR' AND regexp_full_match(json_extract_string(s, '$.id_str'), '[0-9]+')
         THEN TRY_CAST(json_extract_string(s, '$.id_str') AS BIGINT) END)"""

# Authored objects with the source and the resolved full text.
FULL_TEXT = DECODED_STATUS_WIRE + "," + OBJECTS + """,
authored AS (
  SELECT wire_offset, arrived_at, s, json_extract_string(s, '$.user.screen_name') AS author,
    CASE WHEN json_type(s, '$.extended_tweet') = 'OBJECT' THEN 'own_extended'
         WHEN json_type(s, '$.retweeted_status') = 'OBJECT'
              AND json_type(s, '$.retweeted_status.extended_tweet') = 'OBJECT' THEN 'repost_extended'
         WHEN json_type(s, '$.retweeted_status') = 'OBJECT' THEN 'repost'
         ELSE 'own' END AS source
  FROM objects WHERE json_type(s, '$.user.screen_name') = 'VARCHAR'
),
resolved AS (
  SELECT *, CASE
    WHEN source = 'own_extended' AND json_type(s, '$.extended_tweet.full_text') = 'VARCHAR'
      THEN json_extract_string(s, '$.extended_tweet.full_text')
    WHEN source = 'repost_extended' AND json_type(s, '$.retweeted_status.extended_tweet.full_text') = 'VARCHAR'
      THEN json_extract_string(s, '$.retweeted_status.extended_tweet.full_text')
    WHEN source = 'repost' AND json_type(s, '$.retweeted_status.text') = 'VARCHAR'
      THEN json_extract_string(s, '$.retweeted_status.text')
    WHEN source = 'own' AND json_type(s, '$.text') = 'VARCHAR'
      THEN json_extract_string(s, '$.text')
  END AS full_text FROM authored
),
cleaned AS (
  SELECT wire_offset, arrived_at, author,
    replace(regexp_replace(full_text, '[^\\x00-\\x7F]', '', 'g'), chr(10), ' ') AS text
  FROM resolved WHERE full_text IS NOT NULL
)"""


def ranked(source: str, k: int = 10, partition: str = "") -> str:
    """Rank rows of ``source(token, frequency)`` with the full tie-break."""
    over = f"PARTITION BY {partition} " if partition else ""
    sel = f"{partition}, " if partition else ""
    return f"""
SELECT {sel}CAST(rank AS BIGINT) AS rank, token, frequency FROM (
  SELECT *, row_number() OVER ({over}ORDER BY frequency DESC, token DESC) AS rank FROM {source}
) WHERE rank <= {k}"""
