"""Feature jobs: tokens, filtered tokens, hashed counts, IDF, TF-IDF and assembled vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import features, prepare
from revlens.sources.tables import read_table


def _trainable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.spread(prepare.trainable_rows(read_table(spark, tables_dir, "reviews")))


def _one_per_review(df: DataFrame) -> DataFrame:
    """One row per review id; copies of a review share their body, the greatest is kept."""
    return df.groupBy("review_id").agg(F.max("review_body").alias("review_body"))


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case whitespace tokens of each trainable review body."""
    df = features.tokenizer(out="tokens").transform(_one_per_review(_trainable(spark, tables_dir)))
    return df.select("review_id", "tokens")


def filtered_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each trainable review without English stop words."""
    terms = features.term_pipeline().transform(_one_per_review(_trainable(spark, tables_dir)))
    return terms.select("review_id", F.col("filtered_words").alias("filtered_tokens"))


def hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered-token counts per hash bucket of each trainable review."""
    terms = features.term_pipeline().transform(_one_per_review(_trainable(spark, tables_dir)))
    out = features.explode_vector(terms, ["review_id"], "raw_features")
    return out.select("review_id", F.col("slot").alias("bucket"), F.col("value").alias("count"))


def _fit_idf(spark: SparkSession, tables_dir: str):
    terms = features.term_pipeline().transform(_trainable(spark, tables_dir).select("review_id", "review_body"))
    return features.idf().fit(terms)


def idf_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and IDF of every bucket, every trainable row one document."""
    return features.idf_table(spark, _fit_idf(spark, tables_dir))


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of each review and bucket, IDF fitted over all trainable rows."""
    model = _fit_idf(spark, tables_dir)
    terms = features.term_pipeline().transform(_one_per_review(_trainable(spark, tables_dir)))
    weighted = model.transform(terms)
    out = features.explode_vector(weighted, ["review_id"], "tfidf")
    return out.select("review_id", F.col("slot").alias("bucket"), F.col("value").alias("weight"))


def assembled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-zero (review_id, slot, value) entries of every trainable row's feature vector.

    Vectors stay whole until equal ones of a review have been merged; only the few that are left are compared entry by entry.
    """
    rows = prepare.with_numeric_features(_trainable(spark, tables_dir))
    vectors = features.fit_featurizer(rows).transform(rows).select("review_id", features.vector_entries("features").alias("entries"))
    different = vectors.groupBy("review_id").agg(F.collect_set("entries").alias("entries"))
    return different.select("review_id", F.inline(F.array_distinct(F.flatten("entries"))))


# Expected-result SQL (DuckDB dialect) for the jobs above.

# MLlib's default English stop-word list, in its own order; the tokenizer
# and stop-word stages must drop exactly these words.
ENGLISH_STOP_WORDS = (
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself',
    'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself',
    'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these',
    'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do',
    'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while',
    'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before',
    'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again',
    'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each',
    'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than',
    'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', "i'll", "you'll", "he'll",
    "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's",
    "she's", "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", 'cannot', 'could', "here's", "how's", "let's", 'ought',
    "that's", "there's", "what's", "when's", "where's", "who's", "why's", 'would',
)

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_TRAINABLE = "review_body IS NOT NULL AND review_body <> '' AND star_rating IS NOT NULL"
# Java's \\s: space, tab, newline, vertical tab, form feed, carriage return.
_WS = "[ \\t\\n\\x0B\\f\\r]"


def _tokens(body: str) -> str:
    """Tokenizer: lower-case, split at each ASCII whitespace char, trailing empty tokens dropped."""
    trimmed = f"regexp_replace(lower({body}), '{_WS}+$', '')"
    return f"CASE WHEN {trimmed} = '' AND {body} <> '' THEN [] ELSE string_split_regex({trimmed}, '{_WS}') END"


def _filtered(tokens: str) -> str:
    return f"list_filter({tokens}, lambda x: NOT list_contains({_STOP_LIST}, lower(x)))"


_ONE_PER_REVIEW = f"SELECT review_id, max(review_body) AS review_body FROM reviews WHERE {_TRAINABLE} GROUP BY 1"

# MurmurHash3 x86 32-bit with seed 42 over each term's UTF-8 bytes, then a
# non-negative remainder modulo 10,000: the bucket MLlib's HashingTF assigns.
_BUCKETS = """
x AS (SELECT t, hex(encode(t)) AS hx, strlen(t) AS n FROM terms),
k AS (
  SELECT t, n, list_transform(range(0, n // 4 + 1), lambda i:
    ('0x0' || substr(hx, i * 8 + 7, 2) || substr(hx, i * 8 + 5, 2) || substr(hx, i * 8 + 3, 2)
           || substr(hx, i * 8 + 1, 2))::HUGEINT * 3432918353 % 4294967296) AS ks
  FROM x
),
m AS (
  SELECT t, n, list_transform(ks, lambda z: (z * 32768 % 4294967296 + z // 131072) * 461845907 % 4294967296) AS ks
  FROM k
),
h AS (
  SELECT t, xor(xor(list_reduce(list_prepend(42::HUGEINT, ks[1:n // 4]), lambda a, z:
    ((xor(a, z) * 8192 % 4294967296 + xor(a, z) // 524288) * 5 + 3864292196) % 4294967296),
    ks[n // 4 + 1]), n::HUGEINT) AS h
  FROM m
),
f1 AS (SELECT t, xor(h, h // 65536) * 2246822507 % 4294967296 AS h FROM h),
f2 AS (SELECT t, xor(h, h // 8192) * 3266489909 % 4294967296 AS h FROM f1),
f3 AS (SELECT t, xor(h, h // 65536) AS h FROM f2),
buckets AS (
  SELECT t, (((CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END) % 10000 + 10000) % 10000)::INTEGER AS bucket
  FROM f3
)
"""

REVIEW_TOKENS_SQL = f"SELECT review_id, {_tokens('review_body')} AS tokens FROM ({_ONE_PER_REVIEW})"

FILTERED_TOKENS_SQL = f"""
SELECT review_id, {_filtered(_tokens('review_body'))} AS filtered_tokens FROM ({_ONE_PER_REVIEW})
"""

_TERM_ROWS = f"""
one AS ({_ONE_PER_REVIEW}),
u AS (SELECT review_id, unnest({_filtered(_tokens('review_body'))}) AS t FROM one),
terms AS (SELECT DISTINCT t FROM u),
{_BUCKETS},
counts AS (SELECT review_id, bucket, count(*)::DOUBLE AS count FROM u JOIN buckets USING (t) GROUP BY 1, 2)
"""

HASHED_TERM_COUNTS_SQL = f"WITH {_TERM_ROWS} SELECT review_id, bucket, count FROM counts"

IDF_BY_BUCKET_SQL = (
    "WITH "
    + f"""docs AS (SELECT row_number() OVER () AS doc, review_body FROM reviews WHERE {_TRAINABLE}),
du AS (SELECT doc, unnest({_filtered(_tokens('review_body'))}) AS t FROM docs),
terms AS (SELECT DISTINCT t FROM du),
{_BUCKETS},
df AS (SELECT bucket, count(DISTINCT doc) AS doc_freq FROM du JOIN buckets USING (t) GROUP BY 1)
SELECT bucket, doc_freq, ln(((SELECT count(*) FROM docs) + 1.0) / (doc_freq + 1.0)) AS idf FROM df
"""
)

_IDF_CTES = f"""
docs AS (SELECT row_number() OVER () AS doc, review_body FROM reviews WHERE {_TRAINABLE}),
du AS (SELECT doc, unnest({_filtered(_tokens('review_body'))}) AS t FROM docs),
one AS ({_ONE_PER_REVIEW}),
u AS (SELECT review_id, unnest({_filtered(_tokens('review_body'))}) AS t FROM one),
terms AS (SELECT DISTINCT t FROM du UNION SELECT DISTINCT t FROM u),
{_BUCKETS},
df AS (SELECT bucket, count(DISTINCT doc) AS doc_freq FROM du JOIN buckets USING (t) GROUP BY 1),
idf AS (SELECT bucket, ln(((SELECT count(*) FROM docs) + 1.0) / (doc_freq + 1.0)) AS idf FROM df),
counts AS (SELECT review_id, bucket, count(*)::DOUBLE AS count FROM u JOIN buckets USING (t) GROUP BY 1, 2),
weights AS (SELECT review_id, bucket, count * idf AS weight FROM counts JOIN idf USING (bucket))
"""

TFIDF_WEIGHTS_SQL = f"WITH {_IDF_CTES} SELECT review_id, bucket, weight FROM weights WHERE weight <> 0"

ASSEMBLED_FEATURES_SQL = f"""
WITH {_IDF_CTES},
nums AS (
  SELECT review_id, length(review_body)::DOUBLE AS f0, len(string_split(review_body, ' '))::DOUBLE AS f1,
         CASE WHEN total_votes > 0 THEN coalesce(helpful_votes::DOUBLE / total_votes, 0.0) ELSE 0.0 END AS f2,
         CASE WHEN verified_purchase = 'Y' THEN 1.0 ELSE 0.0 END AS f3
  FROM reviews WHERE {_TRAINABLE}
),
slots AS (
  SELECT review_id, bucket AS slot, weight AS value FROM weights
  UNION ALL SELECT review_id, 10000, f0 FROM nums
  UNION ALL SELECT review_id, 10001, f1 FROM nums
  UNION ALL SELECT review_id, 10002, f2 FROM nums
  UNION ALL SELECT review_id, 10003, f3 FROM nums
)
SELECT DISTINCT review_id, CAST(slot AS INTEGER) AS slot, value FROM slots WHERE value <> 0
"""
