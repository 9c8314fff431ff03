"""DuckDB SQL stating what the feed and cell jobs return.

Each query's statement sits beside its job as a constant; these fragments
are the shared parts: checked feed lines, flattened posts, stored posts,
latest versions and posts rebuilt from cells.  They run over tables
registered as views under their own names (feed, post_cells, topic_log).
"""

# Term rule for the default terms, in RE2 syntax (no look-around).
TRACKED_TERMS_RE2 = r"(^|[^\p{L}\p{N}_])(covid|vaccine|pcr)($|[^\p{L}\p{N}_])"

def checked_lines(sfx: str = "", where: str = "") -> str:
    """CTEs lines<sfx>, checked<sfx>: every feed line with its first failing check."""
    return f"""
lines{sfx} AS (
  SELECT seq, value, received_at, CASE WHEN coalesce(json_valid(value), false) THEN value END AS j
  FROM feed {where}
),
checked{sfx} AS (
  SELECT seq, value, received_at, j,
    CASE WHEN j IS NULL THEN 'malformed_json'
         WHEN json_type(j) <> 'OBJECT' THEN 'malformed_json'
         WHEN len(json_keys(j)) <> len(list_distinct(json_keys(j))) THEN 'malformed_json'
         WHEN coalesce(json_type(j, '$.id_str'), '') <> 'VARCHAR' THEN 'id_str'
         WHEN coalesce(json_type(j, '$.text'), '') <> 'VARCHAR' THEN 'text'
         WHEN coalesce(json_type(j, '$.in_reply_to_status_id'), '')
              NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'in_reply_to_status_id'
         WHEN coalesce(json_type(j, '$.entities.hashtags'), '') <> 'ARRAY' THEN 'entities.hashtags'
         WHEN coalesce(json_type(j, '$.user.screen_name'), '') <> 'VARCHAR' THEN 'user.screen_name'
         WHEN coalesce(json_type(j, '$.timestamp_ms'), '') <> 'VARCHAR' THEN 'timestamp_ms'
         WHEN coalesce(json_type(j, '$.lang'), '') <> 'VARCHAR' THEN 'lang'
    END AS reason
  FROM lines{sfx}
)"""


def valid_posts(sfx: str = "", where: str = "") -> str:
    """Adds posts<sfx>: valid lines flattened to the post record."""
    return checked_lines(sfx, where) + f""",
posts{sfx} AS (
  SELECT seq, received_at, value,
         json_extract_string(j, '$.id_str') AS id,
         json_extract_string(j, '$.text') AS text,
         starts_with(json_extract_string(j, '$.text'), 'RT @') AS retweet,
         CASE WHEN json_type(j, '$.in_reply_to_status_id') = 'NULL' THEN NULL
              ELSE json_extract_string(j, '$.in_reply_to_status_id') END AS inReplyToStatusId,
         coalesce(json_extract_string(j, '$.entities.hashtags[*].text'), []) AS hashTags,
         json_extract_string(j, '$.user.screen_name') AS username,
         json_extract_string(j, '$.timestamp_ms') AS timeStamp,
         json_extract_string(j, '$.lang') AS lang
  FROM checked{sfx} WHERE reason IS NULL
)"""


def stored_posts(sfx: str = "", where: str = "") -> str:
    """Adds kept<sfx> (tracked English lines) and stored<sfx> (one row per id:
    latest kept line, latest non-null reply id, and its last_seq)."""
    return valid_posts(sfx, where) + f""",
kept{sfx} AS (
  SELECT * FROM posts{sfx}
  WHERE regexp_matches(lower(text), '{TRACKED_TERMS_RE2}') AND lang = 'en'
),
kept_last{sfx} AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM kept{sfx}) WHERE rn = 1
),
kept_reply{sfx} AS (
  SELECT id, inReplyToStatusId AS reply FROM (
    SELECT id, inReplyToStatusId, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
    FROM kept{sfx} WHERE inReplyToStatusId IS NOT NULL) WHERE rn = 1
),
stored{sfx} AS (
  SELECT k.id, k.text, k.retweet, r.reply AS inReplyToStatusId, k.hashTags, k.username, k.timeStamp, k.lang,
         k.seq AS last_seq
  FROM kept_last{sfx} k LEFT JOIN kept_reply{sfx} r USING (id)
)"""


CHECKED_LINES = checked_lines()
VALID_POSTS = valid_posts()
STORED_POSTS = stored_posts()

LATEST_VERSIONS = VALID_POSTS + """,
latest AS (
  SELECT id, text, retweet, inReplyToStatusId, hashTags, username, timeStamp, lang,
         first_seq, seq AS last_seq, versions
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn,
               min(seq) OVER (PARTITION BY id) AS first_seq,
               count(*) OVER (PARTITION BY id) AS versions
        FROM posts) WHERE rn = 1
)"""

# Cell bytes as text.  DuckDB cannot decode invalid UTF-8; its BLOB-to-text
# cast writes each byte at or above 0x80 as an escape like \xE7, and each
# such escape becomes U+FFFD, which is the repair for isolated Latin-1 bytes.
REPAIRED_TEXT = ("coalesce(try(decode(value)), "
                 "regexp_replace(CAST(value AS VARCHAR), '\\\\x[89A-Fa-f][0-9A-Fa-f]', '\ufffd', 'g'))")

CELL_POSTS = """
newest AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value
  FROM post_cells GROUP BY row_key, family, qualifier
),
cell_text AS (
  SELECT row_key, family, qualifier, """ + REPAIRED_TEXT + """ AS v FROM newest
),
cell_posts AS (
  SELECT row_key AS id,
    max(CASE WHEN family = 'tweet-info' AND qualifier = 'text' THEN v END) AS text,
    coalesce(max(CASE WHEN family = 'tweet-info' AND qualifier = 'is_retweet' THEN v END) = 'true', false) AS retweet,
    max(CASE WHEN family = 'tweet-info' AND qualifier = 'reply_to' AND v <> 'null' THEN v END) AS inReplyToStatusId,
    max(CASE WHEN family = 'tweet-info' AND qualifier = 'hashtags' THEN v END) AS tags_cell,
    max(CASE WHEN family = 'general-info' AND qualifier = 'username' THEN v END) AS username,
    max(CASE WHEN family = 'general-info' AND qualifier = 'timestamp_ms' THEN v END) AS timeStamp,
    max(CASE WHEN family = 'general-info' AND qualifier = 'lang' THEN v END) AS lang
  FROM cell_text GROUP BY row_key
),
stored_cells AS (
  SELECT id, text, retweet, inReplyToStatusId,
    CASE WHEN tags_cell IS NULL OR tags_cell = '' THEN []::VARCHAR[]
         ELSE list_transform(string_split(tags_cell, ', '),
              lambda x: CASE WHEN json_valid(x) AND json_type(x) = 'OBJECT' THEN json_extract_string(x, '$.text') ELSE x END)
    END AS hashTags,
    username, timeStamp, lang
  FROM cell_posts
)"""


def with_ctes(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip()

DECODED_MESSAGES = """
topic_json AS (
  SELECT seq, "partition", "offset", key, value, published_at,
         CASE WHEN value IS NOT NULL AND coalesce(json_valid(value), false) THEN value END AS j
  FROM topic_log
),
topic_checked AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN j IS NULL THEN 'malformed_json'
         WHEN json_type(j) <> 'OBJECT' THEN 'malformed_json'
         WHEN len(json_keys(j)) <> len(list_distinct(json_keys(j))) THEN 'malformed_json'
         WHEN coalesce(json_type(j, '$.id'), '') <> 'VARCHAR' THEN 'id'
         WHEN json_extract_string(j, '$.id') = '' THEN 'id'
    END AS reason
  FROM topic_json
),
messages AS (
  SELECT seq, "partition", "offset", published_at, reason IS NULL AS ok, reason,
    CASE WHEN reason IS NULL THEN json_extract_string(j, '$.id') END AS id,
    CASE WHEN reason IS NULL AND json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text,
    CASE WHEN reason IS NULL THEN coalesce(
      CASE json_type(j, '$.isRetweet') WHEN 'BOOLEAN' THEN CAST(json_extract(j, '$.isRetweet') AS BOOLEAN)
                                       WHEN 'VARCHAR' THEN lower(json_extract_string(j, '$.isRetweet')) = 'true' END,
      false) END AS retweet,
    CASE WHEN reason IS NULL AND json_type(j, '$.inReplyStsId') <> 'NULL'
              AND json_extract_string(j, '$.inReplyStsId') <> 'null'
         THEN json_extract_string(j, '$.inReplyStsId') END AS inReplyToStatusId,
    CASE WHEN reason IS NULL THEN coalesce(
      CASE WHEN json_type(j, '$.hashTagList') = 'ARRAY' THEN list_transform(
        json_extract_string(j, '$.hashTagList[*]'),
        lambda x: CASE WHEN json_valid(x) AND json_type(x) = 'OBJECT' THEN json_extract_string(x, '$.text') ELSE x END)
      END, []::VARCHAR[]) END AS hashTags,
    CASE WHEN reason IS NULL AND json_type(j, '$.username') = 'VARCHAR' THEN json_extract_string(j, '$.username') END
      AS username,
    CASE WHEN reason IS NULL AND json_type(j, '$.timeStamp') = 'VARCHAR' THEN json_extract_string(j, '$.timeStamp') END
      AS timeStamp,
    CASE WHEN reason IS NULL AND json_type(j, '$.lang') = 'VARCHAR' THEN json_extract_string(j, '$.lang') END AS lang
  FROM topic_checked
)"""


def topic_table(source: str) -> str:
    """The consumer's rule over decoded rows of `source`: each column's last
    non-null value by seq; retweet and hashTags from the latest message."""
    cols = ["text", "inReplyToStatusId", "username", "timeStamp", "lang"]
    sticky = ",\n".join(
        f"  (SELECT {c} FROM {source} s WHERE s.id = i.id AND s.{c} IS NOT NULL ORDER BY seq DESC LIMIT 1) AS {c}"
        for c in cols)
    return f"""
SELECT i.id,
  (SELECT text FROM {source} s WHERE s.id = i.id AND s.text IS NOT NULL ORDER BY seq DESC LIMIT 1) AS text,
  (SELECT retweet FROM {source} s WHERE s.id = i.id ORDER BY seq DESC, retweet DESC LIMIT 1) AS retweet,
  (SELECT inReplyToStatusId FROM {source} s WHERE s.id = i.id AND s.inReplyToStatusId IS NOT NULL
   ORDER BY seq DESC LIMIT 1) AS inReplyToStatusId,
  (SELECT hashTags FROM {source} s WHERE s.id = i.id ORDER BY seq DESC LIMIT 1) AS hashTags,
  (SELECT username FROM {source} s WHERE s.id = i.id AND s.username IS NOT NULL ORDER BY seq DESC LIMIT 1) AS username,
  (SELECT timeStamp FROM {source} s WHERE s.id = i.id AND s.timeStamp IS NOT NULL ORDER BY seq DESC LIMIT 1) AS timeStamp,
  (SELECT lang FROM {source} s WHERE s.id = i.id AND s.lang IS NOT NULL ORDER BY seq DESC LIMIT 1) AS lang
FROM (SELECT DISTINCT id FROM {source}) i"""


ARCHIVE_KEPT = f"""
archive_kept AS (
  SELECT id_str AS id, text, starts_with(text, 'RT @') AS retweet,
         CAST(in_reply_to_status_id AS VARCHAR) AS inReplyToStatusId,
         coalesce(list_transform(entities.hashtags, lambda h: h.text), []::VARCHAR[]) AS hashTags,
         "user".screen_name AS username, timestamp_ms AS timeStamp, lang, exported_at
  FROM feed_archive
  WHERE "user" IS NOT NULL AND "user".screen_name IS NOT NULL AND lang IS NOT NULL AND entities IS NOT NULL
    AND regexp_matches(lower(text), '{TRACKED_TERMS_RE2}') AND lang = 'en'
)"""


CELL_POSTS_AS_WRITTEN = """
newest AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value
  FROM post_cells GROUP BY row_key, family, qualifier
),
cell_text AS (
  SELECT row_key, family, qualifier, """ + REPAIRED_TEXT + """ AS v FROM newest
),
stored_cells AS (
  SELECT row_key AS id,
    max(CASE WHEN family = 'tweet-info' AND qualifier = 'inReplyToStatusId' THEN v END) AS inReplyToStatusId,
    max(CASE WHEN family = 'general-info' AND qualifier = 'username' THEN v END) AS username,
    max(CASE WHEN family = 'general-info' AND qualifier = 'lang' THEN v END) AS lang
  FROM cell_text GROUP BY row_key
)"""
