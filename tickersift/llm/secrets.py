"""Keys, tokens and passwords in texts, told from harmless look-alikes by a random forest.

Every long run of key characters is a candidate, and so is every value assigned to a word such as "password". What surrounds it and how it is built become numbers; a random
forest trained on labelled findings decides which candidates are secrets. All of it is DataFrame expressions and
MLlib, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickersift.llm.tables import read_documents
from tickersift.session import cut_lineage

#: Words that announce a secret, with what their names may end in.
_ANNOUNCING = r"(?:api|key(?!word|board|note)|token|secret|passw|passphrase|pwd|credential|bearer|auth(?!or))[a-z_-]{0,30}[\"']?\s{0,3}"
#: A value of 4 or more characters without blanks, up to its closing quote or the punctuation that ends it.
_VALUE = r"""(?:(?<=")[^"\s]{4,}+|(?<=')[^'\s]{4,}+|(?<!["'])[^\s"'=:]\S{2,}[^\s"'.,;:)\]}])"""
#: A candidate: a value assigned to an announcing word, or 16 or more key characters, not within a longer run of them.
CANDIDATE = (rf"""(?<=[=:\s"'])(?<=[=:]\s{{0,3}}["']?)(?<=(?i:{_ANNOUNCING})[=:]\s{{0,3}}["']?){_VALUE}"""
             r"|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+")
#: Characters of the text kept on either side of a candidate.
AROUND = 48
#: An announcing word right before a candidate; one that assigns it; and one that assigns a password.
ANNOUNCED = rf"(?i){_ANNOUNCING}[=:]?\s{{0,3}}[\"']?$"
ASSIGNED = rf"(?i){_ANNOUNCING}[=:]\s{{0,3}}[\"']?$"
PASSWORD = r"(?i)(passw|passphrase|pwd)[a-z_-]*[\"']?\s{0,3}[=:]\s{0,3}[\"']?$"
#: Published formats of issued keys.
ISSUED = r"^((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{35})$"
REPLACEMENT = "[secret removed]"


def common_words(docs: DataFrame, count: int = 300) -> list[str]:
    """The ``count`` most frequent words of 3 to 10 letters (a-z) in all texts: the dictionary for look-alikes."""
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).filter(F.length("word").between(3, 10))
    top = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word").limit(count)
    return [r["word"] for r in top.collect()]


def candidates(docs: DataFrame) -> DataFrame:
    """The candidates in ``docs`` (doc_id, text): doc_id, text_hash, place (from 0), start, token, before and after."""
    pieces = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("text").rlike(CANDIDATE))
              .select("doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"),
                      F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("tokens"),
                      F.split("text", CANDIDATE, -1).alias("between")))
    found = pieces.select("doc_id", "text_hash", "row", F.posexplode(F.transform("tokens", lambda t, i: F.struct(
        t.alias("token"), F.length(F.get("between", i)).alias("gap"),
        F.right(F.concat(F.when(i > 0, F.get("tokens", i - 1)).otherwise(""), F.get("between", i)), F.lit(AROUND)).alias("before"),
        F.left(F.get("between", i + 1), F.lit(AROUND)).alias("after")))).alias("place", "c"))
    found = found.select("doc_id", "text_hash", "row", "place", "c.*")
    # The row's window holds the candidates of one text, without the text.
    so_far = F.sum(F.col("gap") + F.length("token")).over(Window.partitionBy("row").orderBy("place"))
    return found.select("doc_id", "text_hash", "place", (so_far - F.length("token")).alias("start"), "token", "before", "after")


def features(dictionary: list[str]) -> dict[str, Column]:
    token, size = F.col("token"), F.length("token")

    def share(pattern: str) -> Column:
        return F.regexp_count(token, F.lit(pattern)) / size

    covered = (size - F.length(F.regexp_replace(F.lower(token), "|".join(sorted(dictionary, key=len, reverse=True)), ""))) / size \
        if dictionary else F.lit(0.0)
    return {
        "size": F.least(size, F.lit(200)).cast("double"),
        "transitions": share(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "vowels": share("[aeiouAEIOU]"),
        "different": F.size(F.array_distinct(F.split(token, ""))) / size,
        "dictionary": covered.cast("double"),
        "path": (F.regexp_count(token, F.lit("/")) + F.col("before").rlike(r"[/\\.@]$").cast("int")
                 + F.col("after").rlike(r"^[/\\@]|^\.[A-Za-z]").cast("int")).cast("double"),
        "announced": F.col("before").rlike(ANNOUNCED).cast("double"),
        "password": F.col("before").rlike(PASSWORD).cast("double"),
        "quoted": (F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")).cast("double"),
    }


def label_by_format(found: DataFrame) -> DataFrame:
    """Label findings that need no judgement: ``secret`` is 1 for issued formats, for assigned random strings and for
    passwords with a digit or sign; 0 for unannounced tokens that are all letters or all digits and for plain words
    assigned to anything but a password; and null for everything else."""
    token, before = F.col("token"), F.col("before")
    mixed = token.rlike("[0-9!$@#%^&*]")
    random = mixed & token.rlike("[A-Za-z]")
    sure = token.rlike(ISSUED) | (before.rlike(ASSIGNED) & random) | (before.rlike(PASSWORD) & mixed)
    plain = token.rlike("^[A-Z]?[a-z]{1,14}$") & ~before.rlike(PASSWORD)
    return found.withColumn("secret", F.when(sure, 1).when((~random & ~before.rlike(ANNOUNCED)) | plain, 0))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, fit_rows: int = 20_000) -> DataFrame:
    """Judge every candidate in ``docs`` (doc_id, text; other columns are ignored).

    ``labelled`` holds findings with token, before, after and secret (1, 0 or null), as reviewers of earlier scans
    leave them; without it, the documents' own findings are labelled by format. About ``fit_rows`` of them, drawn by a
    hash of the token, train the forest.

    Returns doc_id, text_hash, place (number of the candidate in its text, from 0), start and size (in characters),
    probability and is_secret. Texts without candidates, null and empty ones included, have no rows; repeated documents
    repeat their findings. If the labels know only one answer, or none, there is no forest and labels by format decide.
    """
    found = cut_lineage(candidates(docs))
    names = features([])
    learn = (label_by_format(found) if labelled is None else labelled).filter(F.col("secret").isNotNull())
    sizes = {r["secret"]: r["count"] for r in learn.groupBy("secret").count().collect()}
    columns = ["doc_id", "text_hash", "place", "start", F.length("token").alias("size")]
    if len(sizes) < 2:
        sure = (F.col("secret") == 1) & F.col("secret").isNotNull()
        return label_by_format(found).select(*columns, sure.cast("double").alias("probability"), sure.alias("is_secret"))
    measures = features(common_words(docs))
    inputs = VectorAssembler(inputCols=list(names), outputCol="features")
    share = min(1.0, fit_rows / sum(sizes.values()))
    drawn = learn.filter(F.pmod(F.xxhash64("token", "before"), F.lit(1 << 20)) <= int((1 << 20) * share))
    train = inputs.transform(drawn.select(F.col("secret").cast("double").alias("label"), *(c.alias(n) for n, c in measures.items())))
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=5).fit(train.select("label", "features"))
    judged = forest.transform(inputs.transform(found.select("*", *(c.alias(f"{n}") for n, c in measures.items() if n != "size"),
                                                            measures["size"].alias("size"))))
    probability = vector_to_array("probability")[1]
    return judged.select(*columns, probability.alias("probability"), (probability >= 0.5).alias("is_secret"))


def remove_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with the secrets among ``findings`` replaced in their texts; all rows and columns stay.

    ``findings`` names all candidates of a text, as :func:`scan_secrets` does. Only texts with a candidate are matched with them; the
    others pass as they are.
    """
    flagged = (findings.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
               .agg(F.max("is_secret").alias("_any"), F.array_sort(F.collect_set(F.struct("place", "is_secret"))).alias("_found"))
               .filter("_any").select("_id", "_hash", F.col("_found.is_secret").alias("_secret")))
    has_candidate = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    matched = docs.filter(has_candidate).join(
        flagged, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left")
    # Everything is paired up by position, so a text with very many candidates takes no longer for each of them.
    tokens = F.zip_with(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), F.col("_secret"),
                        lambda token, secret: F.when(secret, REPLACEMENT).otherwise(token))
    cleaned = F.array_join(F.flatten(F.zip_with(F.split("text", CANDIDATE, -1), tokens,
                                                lambda between, token: F.array(between, F.coalesce(token, F.lit(""))))), "")
    matched = matched.withColumn("text", F.when(F.col("_secret").isNotNull(), cleaned).otherwise(F.col("text")))
    return matched.select(docs.columns).union(docs.filter(~has_candidate))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates in the documents table with the forest's verdict."""
    return scan_secrets(read_documents(spark, data_dir))
