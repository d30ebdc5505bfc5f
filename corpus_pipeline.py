"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before it kept. Its result is
written to the shared folder and read again, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickersift.llm.decontamination import benchmark_matches
from tickersift.llm.language_id import UNKNOWN, LanguageModel
from tickersift.llm.minhash import near_duplicates
from tickersift.llm.packing import pack
from tickersift.llm.secrets import remove_secrets, scan_secrets
from tickersift.llm.tables import read_corpus_table, read_documents
from tickersift.llm.tokens import word_tokenizer
from tickersift.session import scratch_path

#: Documents whose language is less certain than this are not usable text in any known language.
LEAST_CERTAINTY = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text and those that resemble no language.

    Languages are learned from the column lang. If it names none, nothing can be told apart and all documents stay. Null texts and texts
    without a letter resemble no language. Repeated rows share their fate. Other columns, whatever their names, come through.
    """
    model = LanguageModel.learn(docs)
    if model.linear is None:
        return docs
    plain = [f"column{i}" for i in range(len(docs.columns))]  # names that the result's own columns don't have
    found = model.predict(docs.select(*(F.col(f"`{c}`").alias(p) for c, p in zip(docs.columns, plain)), "text"), plain)
    known = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAINTY))
    return known.select(*(F.col(p).alias(c) for c, p in zip(docs.columns, plain)))


def with_text_key(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with a hash of the text for an id: ids may be null or repeated, and stages judge texts."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Null and blank texts are in no group and stay. Repeated rows and copies under a null or repeated id are duplicates like others.
    """
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    worded = docs.filter(has_words)
    groups = near_duplicates(with_text_key(worded)).select(F.col("doc_id").alias("_key"), "component_id").distinct()

    def smallest(value: str, doc_id: str) -> Column:
        return F.min_by(value, F.struct(F.col(doc_id).isNull(), F.col(doc_id)))

    # First the text that stays is chosen among ids and keys alone, then one row among those with this text.
    kept = (worded.select(F.xxhash64("text").alias("_key"), "doc_id").join(groups, "_key").groupBy("component_id")
            .agg(smallest("_key", "doc_id").alias("_key")).select("_key"))
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    one = (worded.select(F.xxhash64("text").alias("_key"), whole.alias("_row")).join(kept, "_key", "left_semi")
           .groupBy("_key").agg(smallest("_row", "_row.doc_id").alias("_row")))
    return one.select("_row.*").union(docs.filter(~has_words))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Each row is judged by its own text, also where ids are null or repeated. Null texts contain nothing. Without benchmark items all stay.
    """
    found = benchmark_matches(with_text_key(docs.filter("text IS NOT NULL")), read_corpus_table(spark, data_dir, "benchmark"))
    return docs.join(found.select(F.col("doc_id").alias("_key")).distinct(), F.xxhash64(docs["text"]) == F.col("_key"), "left_anti")


def blank_out_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts; every document stays, null texts and repeated rows included."""
    cleaned = remove_secrets(docs, scan_secrets(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences. A null text is empty; each row is packed, whatever its id."""
    return pack(docs, word_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmarks", drop_benchmark_passages),
    ("secrets", blank_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
