"""Finds personal data in texts by weak supervision, with DataFrame functions only.

Four fixed patterns give the base spans, which always stay: e-mail and IP addresses,
card and phone numbers. Looser patterns propose more candidates: phone numbers without a
plus sign and secrets such as access tokens. Nobody labels them by hand:

1. Labelers vote on every candidate, base ones included, or abstain: a strict format, a
   gazetteer of cue words just before it, the words around it, and its make-up.
2. Expectation-maximisation estimates how reliable each labeler is, from how the votes
   agree. It needs only the count of each vote pattern, a table of at most 3**4 rows.
3. A logistic classifier learns the resulting probabilities from the span's features and
   decides on the candidates.
"""

from __future__ import annotations

from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import materialize, read_documents

#: Stands for a single space or hyphen between digits while card numbers are looked for.
JOINT = "\uE000"
#: A match starts where the last one ended or where no run of its own characters is under way, which spares retries.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+",
    "card": "[0-9][0-9]{12,}",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "number": r"(?<![\w+.-])(?<![0-9)][ .-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-]|[ .][0-9])",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,40}[0-9])[A-Za-z0-9_-]{20,}",
}
KINDS = [*BASE_PATTERNS, *LOOSE_PATTERNS]
#: Words that announce personal data.
CUES = ["account", "call", "card", "contact", "credential", "email", "fax", "host", "key", "mail", "mobile", "password", "phone", "secret", "tel", "token"]
LABELERS = ["strict", "gazetteer", "context", "makeup"]
ROUNDS = 25


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches as (kind, start, stop, value, before), from the pieces of text between them."""
    step = lambda done, x: F.struct(
        (done["at"] + F.length(x["piece"]) + F.length(x["value"])).alias("at"), F.concat(done["found"], F.array(F.struct(
            F.lit(kind).alias("kind"), (done["at"] + F.length(x["piece"])).alias("start"),
            (done["at"] + F.length(x["piece"]) + F.length(x["value"])).alias("stop"), x["value"].alias("value"),
            F.lower(F.right(x["piece"], F.lit(24))).alias("before")))).alias("found"))
    empty = F.expr("cast(array() as array<struct<kind:string,start:int,stop:int,value:string,before:string>>)")
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(values, F.split(text, pattern, -1), lambda a, b: F.struct(a.alias("value"), b.alias("piece")))
    return F.aggregate(F.filter(pairs, lambda x: x["value"].isNotNull()), F.struct(F.lit(0).alias("at"), empty.alias("found")), step)["found"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn checksum."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, doubled(d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(x: Column) -> Column:
    """Whether a match of a base pattern counts."""
    digits = _digits(x["value"])
    parts = F.transform(F.split(x["value"], r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return (F.when(x["kind"] == "ip", F.forall(parts, lambda p: (F.length(p) <= 3) & (p.cast("int") <= 255)))
            .when(x["kind"] == "card", F.length(digits).between(13, 19) & _luhn(digits))
            .when(x["kind"] == "phone", F.length(digits).between(9, 15)).otherwise(True))


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: valid base spans and loose candidates that do not overlap them."""
    text = F.coalesce("text", F.lit(""))
    none = _matches(F.lit(""), "x", "none")
    joined = F.regexp_replace(text, "(?<=[0-9])[ -](?=[0-9])", "")
    gates = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]+\.[0-9]"), "card": text.rlike("[0-9](?:[ -]?[0-9]){12}"), "phone": text.rlike(r"\+[0-9]"),
             "number": text.rlike("[0-9]{3}[ .-][0-9]{3}"), "secret": text.rlike("[A-Za-z0-9_-]{20}")}
    found = {k: F.when(gates[k], _matches(joined if k == "card" else text, p, k)).otherwise(none) for k, p in (BASE_PATTERNS | LOOSE_PATTERNS).items()}
    rows = docs.select("doc_id", F.concat(*(found[k] for k in BASE_PATTERNS)).alias("base"), F.concat(*(found[k] for k in LOOSE_PATTERNS)).alias("loose"))
    rows = rows.withColumn("base", F.filter("base", _valid))
    apart = F.filter("loose", lambda x: ~F.exists("base", lambda y: (x["start"] < y["stop"]) & (y["start"] < x["stop"])))
    return rows.select("doc_id", F.concat("base", apart).alias("spans"))


def _votes(spans: DataFrame) -> DataFrame:
    """1 for personal data, 0 against it, -1 for no opinion, by labeler."""
    value, before, kind = F.col("value"), F.col("before"), F.col("kind")
    letters, digits = F.length(F.regexp_replace("value", "[^A-Za-z]", "")), F.length(_digits(value))
    cue = before.rlike(r"(?:^|[^a-z])(?:" + "|".join(CUES) + r")[^a-z]*$")
    return (spans.withColumn("strict", F.when(kind.isin(*BASE_PATTERNS), 1).when(value.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"), 1).otherwise(-1))
            .withColumn("gazetteer", F.when(cue, 1).otherwise(-1))
            .withColumn("context", F.when(before.rlike(r"[:=]\s*[\"']?$"), 1).when(before.rlike(r"[0-9][ ,;|/]*$"), 0).otherwise(-1))
            .withColumn("makeup", F.when(kind.isin("email", "phone", "card", "ip"), 1).when((kind == "secret") & (digits >= 6) & (letters >= 4), 1)
                        .when(kind == "secret", 0).when(digits.between(9, 15), 1).otherwise(0)))


def _probabilities(patterns: list[tuple[tuple[int, ...], int]]) -> dict[tuple[int, ...], float]:
    """Probability of personal data for each vote pattern, by expectation-maximisation over their counts."""
    share, right = 0.5, [[0.8, 0.8] for _ in LABELERS]
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for votes, _n in patterns:
            yes = share * prod(r[1] if v else 1 - r[1] for v, r in zip(votes, right) if v >= 0)
            no = (1 - share) * prod(1 - r[0] if v else r[0] for v, r in zip(votes, right) if v >= 0)
            chance[votes] = yes / (yes + no)
        share = (1 + sum(n * chance[v] for v, n in patterns)) / (2 + sum(n for _, n in patterns))
        for k, own in enumerate(right):
            for side in (0, 1):
                weight = [(n * (chance[v] if side else 1 - chance[v]), v[k] == side) for v, n in patterns if v[k] >= 0]
                own[side] = min(0.99, (8 + sum(w for w, hit in weight if hit)) / (10 + sum(w for w, _ in weight)))
    return chance


def classify(spans: DataFrame) -> DataFrame:
    """``spans`` (one row each) with ``chance``, the classifier's probability of personal data."""
    voted = _votes(spans)
    patterns = [(tuple(x[k] for k in LABELERS), x["count"]) for x in voted.groupBy(*LABELERS).count().collect()]
    if not patterns:
        return spans.withColumn("chance", F.lit(0.0))
    known = spans.sparkSession.createDataFrame([(*v, p) for v, p in _probabilities(patterns).items()], [*LABELERS, "target"])
    voted = voted.join(F.broadcast(known), LABELERS).withColumns({
        "shape": F.concat("kind", F.lit(" "), F.regexp_replace(F.regexp_replace("value", "[A-Za-z]+", "a"), "[0-9]+", "9")),
        "word": F.regexp_extract("before", r"([a-z]+)[^a-z]*$", 1), "sign": F.right("before", F.lit(1)), "size": F.length("value") / 40})
    hashed = FeatureHasher(inputCols=["kind", "shape", "word", "sign", "size"], outputCol="features", numFeatures=4096).transform(voted)
    both = hashed.select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("target").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("target")).alias("weight")))).alias("x"))
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=30).fit(both.select("features", "x.label", "x.weight").where("weight > 0"))
    scored = model.transform(hashed).withColumn("chance", vector_to_array("probability")[1])
    return scored.select(*spans.columns, "chance")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``spans`` is an array of (kind, start, stop), by kind and then start, in code points with the end
    exclusive. Null, empty and clean texts have an empty array. Repeated rows get equal results, rows
    with a null id only base spans, and an empty table gives an empty result.
    """
    found = materialize(find_candidates(docs), "personal-data-candidates")
    spans = found.where("size(spans) > 0").select("doc_id", F.explode("spans").alias("x")).select("doc_id", "x.*")
    loose = classify(spans).where(~F.col("kind").isin(*BASE_PATTERNS) & (F.col("chance") >= 0.5))
    added = loose.groupBy("doc_id").agg(F.collect_set(F.struct("kind", "start", "stop")).alias("added"))
    kept = F.transform(F.filter("spans", lambda x: x["kind"].isin(*BASE_PATTERNS)), lambda x: F.struct(x["kind"], x["start"], x["stop"]))
    every = F.concat(kept, F.coalesce("added", F.expr("cast(array() as array<struct<kind:string,start:int,stop:int>>)")))
    order = F.array(*map(F.lit, KINDS))
    ranked = F.array_sort(F.transform(every, lambda x: F.struct(F.array_position(order, x["kind"]).alias("rank"), x["start"], x["stop"], x["kind"])))
    return found.join(added, "doc_id", "left").select("doc_id", F.transform(ranked, lambda x: F.struct(x["kind"], x["start"], x["stop"])).alias("spans"))


def _is(kind: str):
    return lambda span: span["kind"] == kind


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each base kind, a digest of the base spans, and all spans of every document."""
    found = find_personal_data(read_documents(spark, tables_dir))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
    base = F.filter("spans", lambda x: x["kind"].isin(*BASE_PATTERNS))
    counts = [F.size(F.filter("spans", _is(k))).cast("long").alias(f"n_{k}") for k in BASE_PATTERNS]
    return found.select("doc_id", *counts, F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))
