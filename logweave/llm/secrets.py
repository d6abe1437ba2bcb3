"""Secret scanning: find strings that may be credentials and remove false positives.

Every long string with a digit is a candidate, and so is whatever is assigned to
a name for credentials. A random forest, trained from
labelled findings, tells secrets from identifiers, numbers, addresses and
placeholders by the string's shape and its surroundings. Only DataFrame
functions and Spark's own learner are used.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.expressions import SPACE, bind
from logweave.llm.storage import stored

SHORTEST = 16               # characters of a candidate
NEIGHBOURS = 3              # words looked at on each side
KNOWN_WORD = 5              # documents that a word of the dictionary is in, at least
MOST_LABELLED = 100_000     # labelled findings that the forest is trained from
CANDIDATE = rf"[A-Za-z0-9+/=_@.~-]{{{SHORTEST},}}"

NAMED = "key|token|secret|passw|pwd|auth|credential|bearer"
ASSIGNED = rf"(?i)((?:{NAMED})[\w.-]*+[\"'`\])]*[:=]+>?)[\"'`]*([^\"'`\s,;&:=>]+[^\"'`\s,;&]*)"      # within a word

FEATURES = ["length", "transitions", "distinct", "digits", "coverage", "in_tests", "named", "assigned", "is_quoted", "placeholder"]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate of every row, in whole texts.

    Returns ``id``, ``path``, ``word_no`` (the place among the text's words),
    ``value``, ``quoted``, and ``before`` and ``after``, the words around it.
    Null and empty texts have none; repeated rows have theirs each.
    """
    unquoted = lambda x: F.regexp_replace(x, "[\"'`]+$", "")

    def follows(words: Column, i: Column) -> Column:
        """Whether the words before end with a name for credentials and an assignment."""
        last = F.get(words, i - 1)
        return F.coalesce(last.rlike("[:=]>?$") & F.concat_ws(" ", F.get(words, i - 2), last).rlike(rf"(?i)(?:{NAMED})\S*\s?[:=]+>?$"), F.lit(False))

    def values(words: Column, i: Column) -> Column:
        """The candidates in a word, each with what stands before it there."""
        word, pair = words[i], lambda value, head: F.struct(value.alias("value"), head.alias("head"))
        long, gaps = F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0)), F.split(word, CANDIDATE)
        by_shape = F.transform(long, lambda x, k: pair(x, F.concat(F.coalesce(F.get(long, k - 1), F.lit("")), F.get(gaps, k))))
        names, given = (F.regexp_extract_all(word, F.lit(ASSIGNED), F.lit(g)) for g in (1, 2))
        by_name = F.transform(given, lambda x, k: pair(x, F.get(names, k)))
        first = F.when(follows(words, i), F.regexp_extract(word, "^[\"'`(\\[{]*([^\"'`,;]+)", 1)).otherwise("")
        own = F.filter(by_shape, lambda x: x["value"].rlike("[0-9]") & ~x["value"].rlike(ASSIGNED))
        return bind(own, lambda own: F.concat(own, F.filter(F.concat(by_name, F.array(pair(first, F.lit("")))), lambda x: (
            x["value"] != "") & ~F.exists(own, lambda y: y["value"] == x["value"]))))

    def of_words(words: Column) -> Column:
        spots = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: (
            (F.length(words[i]) >= SHORTEST) & words[i].rlike("[0-9]") & words[i].rlike(CANDIDATE)) | words[i].rlike(ASSIGNED) | follows(words, i))
        return F.flatten(F.transform(spots, lambda i: F.transform(values(words, i), lambda x: F.struct(
            i.alias("word_no"), x["value"].alias("value"), words[i].rlike("[\"'`]").alias("quoted"),
            F.array_join(F.filter(F.concat(
                F.slice(words, F.greatest(i - NEIGHBOURS + 1, F.lit(1)), F.least(i, F.lit(NEIGHBOURS))),
                F.array(unquoted(x["head"]))), lambda w: w != ""), " ").alias("before"),
            F.array_join(F.slice(words, i + 2, NEIGHBOURS), " ").alias("after")))))

    found = bind(F.split(text_col, f"[{SPACE}]+"), of_words)
    return docs.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.explode(found).alias("found")).select("id", "path", "found.*")


def dictionary(findings: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The letter runs of the findings that are ordinary words: ``word``, in at least ``KNOWN_WORD`` documents.

    Words are counted over all documents before the findings' are looked up, so that a
    frequent word is one row by then.
    """
    runs = stored(findings.select(F.explode(_runs()).alias("word")).distinct(), "letter-runs")
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(text_col), "[^a-z]+"))).alias("word")).where(F.length("word") > 2)
    known = words.groupBy("word").count().where(F.col("count") >= KNOWN_WORD)
    return stored(known.join(runs, "word").select("word"), "dictionary")


def _runs() -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0)))


def describe(findings: DataFrame, known: DataFrame) -> DataFrame:
    """Add the forest's features to findings (as from :func:`find_candidates`).

    ``length``; ``transitions``, how often the kind of character changes, and
    ``distinct`` and ``digits``, all by length; ``coverage``, the part made of
    ``known`` words; ``in_tests``, for paths of tests and examples; and from
    the words around it ``named`` (a word for credentials), ``assigned``,
    ``is_quoted`` and ``placeholder``.
    """
    length, value = F.length("value"), F.col("value")
    covered = findings.select("value", F.explode(_runs()).alias("word")).distinct().join(known, "word") \
        .groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    changes = F.regexp_count(value, F.lit(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"))
    flag = lambda column, words: F.coalesce(F.lower(column).rlike(words), F.lit(False)).cast("double")
    return findings.join(covered, "value", "left").select(
        *findings.columns, length.cast("double").alias("length"), (changes / length).alias("transitions"),
        (F.size(F.array_distinct(F.split(value, ""))) / length).alias("distinct"),
        (F.regexp_count(value, F.lit("[0-9]")) / length).alias("digits"),
        F.coalesce(F.col("covered") / length, F.lit(0.0)).alias("coverage"),
        flag(F.col("path"), "test|example|fixture|sample|mock").alias("in_tests"),
        flag(F.col("before"), NAMED).alias("named"),
        flag(F.col("before"), "[=:]>?[\"'`]?$").alias("assigned"), F.col("quoted").cast("double").alias("is_quoted"),
        flag(F.concat_ws(" ", "before", "value", "after"), "example|dummy|changeme|placeholder|xxxx|1234567890").alias("placeholder"))


def _vectors(described: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(described)


def train(labelled: DataFrame, trees: int = 30, seed: int = 1) -> RandomForestClassificationModel:
    """Fit the forest to described findings with a boolean ``is_secret``; rows where it is null are left out.

    Of more than ``MOST_LABELLED`` findings, as many are taken by the hash of their value and surroundings.
    """
    rows = labelled.where("is_secret IS NOT NULL").withColumn("label", F.col("is_secret").cast("double")) \
        .orderBy(F.xxhash64("value", "before", "after"), "id", "word_no").limit(MOST_LABELLED)
    learner = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed, minInstancesPerNode=2)
    return learner.fit(_vectors(stored(rows, "labelled-findings")))


def scan(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """All candidates in ``docs`` with the forest's verdict, see :func:`judge`."""
    found = stored(find_candidates(docs, id_col, text_col, path_col), "candidates")
    return judge(found, labelled, docs, text_col).withColumnRenamed("id", id_col)


def judge(found: DataFrame, labelled: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The verdict on stored candidates ``found``, by a forest that learns from ``labelled``.

    ``labelled`` has the columns of :func:`find_candidates` and ``is_secret``,
    with at least one finding of either kind unless there are no candidates.
    ``docs`` are the texts that ordinary words are taken from. Returns per
    candidate the id, ``word_no``, ``length``, ``value_sha256`` (secrets are not
    repeated in the result), ``probability`` and ``is_secret``.
    """
    result = ["id", "word_no", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256")]
    if found.isEmpty():
        return found.select(*result, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("boolean").alias("is_secret"))
    labelled = stored(labelled.select(*found.columns, "is_secret"), "labelled")
    known = dictionary(found.union(labelled.select(found.columns)), docs, text_col)
    forest = train(describe(labelled, known))
    scored = forest.transform(_vectors(describe(found, known)))
    return scored.select(*result, vector_to_array("probability")[1].alias("probability"), (F.col("prediction") == 1).alias("is_secret"))
