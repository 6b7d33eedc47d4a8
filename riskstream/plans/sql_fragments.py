"""DuckDB SQL that states, straight from the captured tables, what the decoders compute.

These common table expressions share no code with the Spark operators: they
restate the decoding rules in plain SQL over views named `change_topic`,
`risk_topic` and `profile_snapshot`. Query modules compose them into the
reference SQL of each job, which the tests compare with the job's output.
"""

# Risk records decoded: customer and riskDate as JSON text, score only when it
# is a JSON number, event_time only for an ISO-8601 instant with a zone.
RISK_EVENTS_CTE = r"""
risk_text AS (
  SELECT topic, partition, "offset", "timestamp" AS record_time,
         try(decode(key)) AS key_text, try(decode(value)) AS t, value IS NULL AS null_value
  FROM risk_topic
),
risk_objects AS (
  SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS is_object
  FROM risk_text
),
risk_events AS (
  SELECT topic, partition, "offset", record_time, key_text, is_object, null_value,
         CASE WHEN is_object THEN t ->> '$.customer' END AS customer,
         CASE WHEN is_object THEN
           CASE WHEN json_type(t, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(CAST(json_extract(t, '$.score') AS DOUBLE) AS FLOAT) END END AS score,
         CASE WHEN is_object THEN t ->> '$.riskDate' END AS riskDate,
         CASE WHEN is_object THEN json_type(t, '$.customer') END AS customer_type,
         CASE WHEN is_object THEN json_type(t, '$.score') END AS score_type
  FROM risk_objects
),
risk_parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(riskDate,
                '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
              THEN try_cast(riskDate AS TIMESTAMPTZ) END AS event_time
  FROM risk_events
)"""

# Both deliveries of the risk topic in place of the first one; stands before RISK_EVENTS_CTE.
BOTH_DELIVERIES_CTE = "risk_topic AS (SELECT * FROM main.risk_topic UNION ALL SELECT * FROM main.risk_topic_next)"

# Strict base64 with optional padding, as bytes; null when invalid.
_STRICT_BASE64 = r"""CASE WHEN regexp_matches({s}, '^[A-Za-z0-9+/]*={{0,2}}$')
       AND CASE WHEN {s} LIKE '%=' THEN length({s}) % 4 = 0 ELSE length({s}) % 4 <> 1 END
     THEN try(from_base64({s} || repeat('=', CAST((4 - length({s}) % 4) % 4 AS INTEGER))))
END"""


def strict_base64_bytes(expr: str) -> str:
    """SQL expression: `expr` decoded as strict base64 to bytes."""
    return _STRICT_BASE64.format(s=expr)


def strict_base64_text(expr: str) -> str:
    """SQL expression: `expr` decoded as strict base64 to UTF-8 text."""
    return "try(decode(" + strict_base64_bytes(expr) + "))"


# Change records through every decoding step; each step's outcome is kept so
# that quarantine labels and decoded documents come from the same rows.
CHANGE_DOCS_CTE = r"""
change_text AS (
  SELECT topic, partition, "offset", "timestamp", key, value, try(decode(value)) AS t
  FROM change_topic
),
change_envelopes AS (
  SELECT *, coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS is_envelope
  FROM change_text
),
change_entries AS (
  SELECT *,
         CASE WHEN is_envelope THEN t ->> '$.key' END AS envelope_key,
         CASE WHEN is_envelope THEN
           CASE WHEN json_type(t, '$.zSetEntries') = 'ARRAY'
                THEN json_array_length(t, '$.zSetEntries') END END AS entry_count,
         CASE WHEN is_envelope THEN t ->> '$.zSetEntries[0].element' END AS element
  FROM change_envelopes
),
change_bytes AS (
  SELECT *, """ + strict_base64_bytes("element") + r""" AS doc_bytes,
         """ + strict_base64_text("envelope_key") + r""" AS set_key
  FROM change_entries
),
change_decoded AS (
  SELECT *, try(decode(doc_bytes)) AS doc FROM change_bytes
),
change_docs AS (
  SELECT *, coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END, false) AS is_document
  FROM change_decoded
),
change_fields AS (
  SELECT *,
         CASE WHEN is_document THEN doc ->> '$.customerName' END AS customerName,
         CASE WHEN is_document THEN doc ->> '$.email' END AS email,
         CASE WHEN is_document THEN doc ->> '$.phone' END AS phone,
         CASE WHEN is_document THEN doc ->> '$.birthDay' END AS birthDay
  FROM change_docs
),
profiles AS (
  SELECT partition, "offset", "timestamp", set_key, customerName, email, phone, birthDay
  FROM change_fields WHERE is_document
),
birth_years AS (
  SELECT email, split_part(birthDay, '-', 1) AS birthYear
  FROM profiles WHERE email IS NOT NULL AND birthDay IS NOT NULL
)"""

SNAPSHOT_DOCS_CTE = r"""
snapshot_objects AS (
  SELECT *, coalesce(CASE WHEN json_valid(member) THEN json_type(member) = 'OBJECT' END, false) AS is_document
  FROM profile_snapshot WHERE set_key = 'Customer'
),
snapshot_docs AS (
  SELECT email, customerName, phone, birthDay, split_part(birthDay, '-', 1) AS birthYear, score, member
  FROM (
    SELECT CASE WHEN is_document THEN member ->> '$.email' END AS email,
           CASE WHEN is_document THEN member ->> '$.customerName' END AS customerName,
           CASE WHEN is_document THEN member ->> '$.phone' END AS phone,
           CASE WHEN is_document THEN member ->> '$.birthDay' END AS birthDay,
           score, member, is_document
    FROM snapshot_objects
  ) WHERE is_document
)"""

PAIRS_CTE = r"""
pairs AS (
  SELECT b.email, b.birthYear, r.customer, r.score
  FROM birth_years b JOIN risk_events r ON b.email = r.customer
)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause holding the given common table expressions, in order."""
    return "WITH " + ",".join(ctes) + "\n"

# Current profile per email: the latest change document, else the snapshot
# document with the greatest member text. Needs CHANGE_DOCS_CTE and SNAPSHOT_DOCS_CTE.
CURRENT_PROFILES_CTE = r"""
all_documents AS (
  SELECT email, customerName, phone, birthDay, 'change' AS source, "timestamp" AS updated_at,
         1 AS source_rank, partition AS p, "offset" AS o, CAST(NULL AS VARCHAR) AS member
  FROM profiles WHERE email IS NOT NULL
  UNION ALL
  SELECT email, customerName, phone, birthDay, 'snapshot', CAST(NULL AS TIMESTAMPTZ), 0, NULL, NULL, member
  FROM snapshot_docs WHERE email IS NOT NULL
),
ranked_documents AS (
  SELECT *, row_number() OVER (
           PARTITION BY email
           ORDER BY source_rank DESC, updated_at DESC NULLS LAST, p DESC NULLS LAST,
                    o DESC NULLS LAST, member DESC NULLS LAST) AS rn
  FROM all_documents
),
current_profiles AS (
  SELECT email, customerName, phone, birthDay, split_part(birthDay, '-', 1) AS birthYear, source, updated_at
  FROM ranked_documents WHERE rn = 1
),
snapshot_chosen AS (
  SELECT email, customerName, phone, birthDay FROM (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY member DESC) AS rn
    FROM snapshot_docs WHERE email IS NOT NULL
  ) WHERE rn = 1
)"""

# Versions of each email's profile from the change feed. Needs CHANGE_DOCS_CTE.
PROFILE_HISTORY_CTE = r"""
history_records AS (
  SELECT DISTINCT partition, "offset", "timestamp", email, customerName, phone, birthDay
  FROM profiles WHERE email IS NOT NULL
),
history_marked AS (
  SELECT *, row_number() OVER w AS rn, lag(customerName) OVER w AS prev_name,
         lag(phone) OVER w AS prev_phone, lag(birthDay) OVER w AS prev_birthday
  FROM history_records
  WINDOW w AS (PARTITION BY email ORDER BY "timestamp", partition, "offset")
),
history AS (
  SELECT partition, "offset", email, customerName, phone, birthDay, "timestamp" AS valid_from,
         lead("timestamp") OVER (PARTITION BY email ORDER BY "timestamp", partition, "offset") AS valid_to
  FROM history_marked
  WHERE rn = 1 OR prev_name IS DISTINCT FROM customerName OR prev_phone IS DISTINCT FROM phone
        OR prev_birthday IS DISTINCT FROM birthDay
)"""
