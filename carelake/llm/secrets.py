"""Secret scan: a random forest tells secrets from look-alikes.

A finding is a run of 16 or more letters, digits and key characters with at least one digit,
or any value of four or more characters that a word like ``password`` introduces; without a
colon, equals sign or arrow between them, the value must hold a digit. It comes with the word
that holds it, the words around it and the path of its text. Many findings are
harmless: digests, card numbers, identifiers. The forest learns from labelled findings which
are secrets, from

* the length, and how often the run changes between capitals, small letters, digits and others;
* which share of its characters belongs to words of a dictionary;
* whether its path looks like tests or examples;
* whether the words before it, or the part of its own word before it, speak of secrets or of
  examples and digests;
* whether the word after it does.

All steps are DataFrame functions and Spark's own machine learning. Null and empty texts have
no findings; repeated rows are all scanned. Without labelled findings of both kinds every
finding counts as a secret, with score 1. Columns other than those named are not read.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}"
#: A value after a credential word; both may lie in one word, or up to two words before a
#: line feed hold the credential word. The value itself never lies before a line feed.
ASSIGNED = r"\s*(?::=|=>|[:=])\s*"
CREDENTIAL = (r"(?i)(?:passw(?:or)?d|passphrase|passcode|(?<![a-z])pass|pwd|secret|token|credentials?|bearer"
              r"|(?:api|access|private|auth|secret)[_-]?key)s?[\"'`\]]*")
INTRODUCED = (CREDENTIAL + rf"(?:{ASSIGNED}|\s+(?:(?:is|was)\s+)?(?=[^\s\"'`]*[0-9]|[\"'`][^\s\"'`]*[0-9]))[\"'`(]*"
              r"([^\s\"'`<>]{3,}[^\s\"'`<>.,;:)\]}])(?![^\n]*\n)")
WORD_GAP = r"[\x20\x09-\x0D]+"
SECRET_WORDS = "pass|pwd|secret|token|key|auth|credential|bearer"
HARMLESS_WORDS = "example|sample|dummy|placeholder|sha|md5|digest|checksum|commit|uuid|card|account|order"
TEST_PATHS = r"(^|[/_.-])(tests?|specs?|examples?|fixtures?|docs?|samples?)([/_.-]|$)"
MAX_LABELLED = 50_000
FEATURES = ["size", "transitions", "digits", "capitals", "variety", "dictionary", "test_path", "speaks_of_secrets",
            "speaks_of_harmless", "secrets_follow", "harmless_follows"]


def find_candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """All findings with their place (``word_number``), own word and neighbours."""
    hits = docs.select("doc_id", "text", (F.lit("") if path is None else path.cast("string")).alias("path")) \
        .where(F.col("text").rlike(RUN) | F.col("text").rlike(CREDENTIAL))
    words = hits.withColumn("words", F.split("text", WORD_GAP)).drop("text")
    around = lambda i, step: F.coalesce(F.get("words", i + step), F.lit(""))
    before = lambda i: F.concat_ws(" ", around(i, -2), around(i, -1))
    found = F.filter(F.transform("words", lambda word, i: F.when(
        word.rlike(RUN) | introduced_by(before(i), word).rlike(INTRODUCED), F.struct(
            i.alias("word_number"), word.alias("word"), before(i).alias("before"), around(i, 1).alias("after")))),
        lambda finding: finding.isNotNull())
    given = F.regexp_extract_all(introduced_by(F.col("before"), F.col("word")), F.lit(INTRODUCED), F.lit(1))
    runs = F.filter(F.regexp_extract_all("word", F.lit(RUN), F.lit(0)),
                    lambda run: ~F.exists("given", lambda value: value.contains(run)))
    return (words.select("doc_id", "path", F.explode(found).alias("f")).select("doc_id", "path", "f.*")
            .withColumn("given", given).withColumn("value", F.explode(F.concat("given", runs))).drop("given"))


def introduced_by(before: Column, word: Column) -> Column:
    """The words before a word and the word itself, as ``INTRODUCED`` reads them."""
    return F.concat(before, F.lit("\n"), word)


def corpus_dictionary(docs: DataFrame, min_count: int = 50) -> DataFrame:
    """Words of three letters or more that occur ``min_count`` times or more."""
    return (docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,}\b"), F.lit(0))).alias("entry"))
            .groupBy("entry").count().where(F.col("count") >= min_count).select("entry"))


def described(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Findings with the numbers that the forest learns from; ``dictionary`` has ``entry``."""
    value, size = F.col("value"), F.length("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    pieces = findings.select("value", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0)))).alias("entry")).distinct()
    covered = (pieces.join(dictionary, "entry").groupBy("value").agg(F.sum(F.length("entry")).alias("covered")))
    context = F.lower(F.concat_ws(" ", "before", F.call_function("substring_index", F.col("word"), value, F.lit(1))))
    count = lambda shape: F.regexp_count(value, F.lit(shape))
    return findings.join(covered, "value", "left").select(
        *findings.columns, size.cast("double").alias("size"),
        (F.regexp_count(kinds, F.lit(r"(.)(?!\1|$)")) / size).alias("transitions"),
        (count("[0-9]") / size).alias("digits"), (count("[A-Z]") / size).alias("capitals"),
        (F.size(F.array_distinct(F.split(value, ""))) / size).alias("variety"),
        F.least(F.lit(1.0), F.coalesce("covered", F.lit(0)) / size).alias("dictionary"),
        F.coalesce(F.lower("path").rlike(TEST_PATHS), F.lit(False)).cast("double").alias("test_path"),
        context.rlike(SECRET_WORDS).cast("double").alias("speaks_of_secrets"),
        context.rlike(HARMLESS_WORDS).cast("double").alias("speaks_of_harmless"),
        F.lower("after").rlike(SECRET_WORDS).cast("double").alias("secrets_follow"),
        F.lower("after").rlike(HARMLESS_WORDS).cast("double").alias("harmless_follows"))


def scan_secrets(docs: DataFrame, labelled: DataFrame, dictionary: DataFrame, path: Column | None = None) -> DataFrame:
    """All findings with the forest's ``score`` and verdict (``is_secret``).

    ``labelled`` has findings as ``find_candidates`` gives them, and ``label`` (1: a secret).
    The forest is fitted on at most ``MAX_LABELLED`` of them; all findings are scored.
    """
    found = described(find_candidates(docs, path), dictionary)
    known = described(labelled.where("label in (0, 1)"), dictionary).select("label", *FEATURES)
    known = known.orderBy(F.xxhash64(*FEATURES)).limit(MAX_LABELLED)
    kept = [c for c in found.columns if c not in FEATURES]
    if known.select("label").distinct().count() < 2:
        return found.select(*kept).withColumn("score", F.lit(1.0)).withColumn("is_secret", F.lit(True))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7).fit(vectors.transform(known))
    scored = forest.transform(vectors.transform(found))
    return scored.select(*kept, vector_to_array("probability")[1].alias("score")).withColumn(
        "is_secret", F.col("score") >= 0.5)
