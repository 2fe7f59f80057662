"""Jobs over the posts topic: decoding, tokens, word counts and lookups.

Each job takes the session and the folder holding the tables.  The SQL
constants state the same results in DuckDB SQL over tables registered as
views under their own names; tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import words as W
from tidepool.sources.topics import read_topic
from tidepool.tables import MESSAGE_KEY, spread

# Words a lookup asks for when the caller names none: frequent words of the
# posts vocabulary, a capitalised and a punctuated variant, an accented
# word, and a word that never occurs.
DEFAULT_LOOKUP = ["sheabeachaebri", "Sheabeachaebri", "bu", "bu,", "rus",
                  "chestágaédrae", "tidepool-never-seen"]


def post_texts(spark: SparkSession, base: str) -> DataFrame:
    """One row per post message with its decoded text (copies of a
    redelivered message are equal rows, so ``distinct`` keeps one)."""
    posts = spread(read_topic(spark, base, "posts"), MESSAGE_KEY)
    return W.decode_text(posts).distinct()


def decode_text(spark: SparkSession, base: str) -> DataFrame:
    """Each post message decoded as UTF-8 text, flagged when it is not text."""
    return post_texts(spark, base)


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """One row per word occurrence with its position in the post."""
    return W.tokenize(post_texts(spark, base))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """All-time occurrences of every word in the posts."""
    return W.count_words(W.words(post_texts(spark, base)))


def phrase_count(spark: SparkSession, base: str, function=W.neighbour_pairs) -> DataFrame:
    """How often a user's function returns each string over all posts; by default
    it returns the two-word phrases."""
    return W.count_outputs(post_texts(spark, base), function)


def word_lookup(spark: SparkSession, base: str,
                requested: list[str] | None = None) -> DataFrame:
    """Counts of requested words, 0 for words never seen."""
    return W.lookup_words(spark, W.words(post_texts(spark, base)),
                          DEFAULT_LOOKUP if requested is None else requested)


def word_count_json(spark: SparkSession, base: str) -> DataFrame:
    """Each word's count as a one-member JSON object."""
    return W.counts_as_json(word_count(spark, base))


def agent_map_forward(spark: SparkSession, base: str, suffix: str = "YOLO") -> DataFrame:
    """Each decodable post with a suffix appended (the forwarded, unchanged
    copy comes from ``operators.words.map_and_forward``)."""
    emitted, _ = W.map_and_forward(post_texts(spark, base), suffix)
    return emitted


# --- expected results, stated in DuckDB SQL ----------------------------------

_WS_RE2 = r"[^\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

_POST_TEXTS = """
WITH msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
  FROM posts
), texts AS (
  SELECT topic, "partition", "offset", try(decode(value)) AS text FROM msgs
)
"""

DECODE_TEXT_SQL = _POST_TEXTS + """
SELECT topic, "partition", "offset", text, text IS NOT NULL AS valid FROM texts
"""

TOKENIZE_SQL = _POST_TEXTS + f"""
SELECT topic, "partition", "offset", CAST(t.i - 1 AS INTEGER) AS pos, t.word
FROM texts, LATERAL (
  SELECT unnest(w) AS word, generate_subscripts(w, 1) AS i
  FROM (SELECT regexp_extract_all(text, '{_WS_RE2}') AS w)
) t
WHERE text IS NOT NULL
"""

WORD_COUNT_SQL = _POST_TEXTS + f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(text, '{_WS_RE2}')) AS word
      FROM texts WHERE text IS NOT NULL)
GROUP BY word
"""

PHRASE_COUNT_SQL = _POST_TEXTS + f"""
, w AS (SELECT regexp_extract_all(text, '{_WS_RE2}') AS words FROM texts WHERE text IS NOT NULL)
SELECT phrase, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS phrase FROM w)
GROUP BY phrase
"""

WORD_COUNT_JSON_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT word, to_json(map([word], [count]))::VARCHAR AS json FROM c
"""

WORD_LOOKUP_SQL = f"""
WITH c AS ({WORD_COUNT_SQL}),
req AS (SELECT DISTINCT unnest([{", ".join("'" + w + "'" for w in DEFAULT_LOOKUP)}]) AS word)
SELECT req.word, CAST(coalesce(c.count, 0) AS BIGINT) AS count
FROM req LEFT JOIN c USING (word)
"""

AGENT_MAP_FORWARD_SQL = _POST_TEXTS + """
SELECT topic, "partition", "offset", text || 'YOLO' AS value FROM texts WHERE text IS NOT NULL
"""
