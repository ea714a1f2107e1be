"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before it kept.  All but the
last return the columns of ``documents``.  Stages are written out between each other, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modwarden.llm import language, lines, packing, personal_data, simhash
from modwarden.llm.queries import tokenizer_file
from modwarden.session import temporary_dir
from modwarden.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The columns of ``documents`` with a new text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Label each document with its predicted language; documents without any letter go.

    Where no document has a label to learn from, the others stay without one.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = language.identify(docs.select(*COLUMNS), model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove runs of lines that an earlier document has; a document with nothing left goes."""
    cleaned = lines.drop_repeated_lines(docs.select(*COLUMNS))
    return _with_text(cleaned.where("lines_removed = 0 OR text <> ''"), F.col("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    found = simhash.near_duplicates(docs, shingle_words=3, distance=3)
    others = found.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each piece of personal data by its kind in brackets; every document stays."""
    folder = f"{temporary_dir(spark, 'personal_data')}/spans"
    spans = docs.select(*COLUMNS, personal_data.strict_spans(F.col("text")).alias("strict"))
    spans.withColumn("candidates", personal_data.candidates(F.col("text"), F.col("strict"))).write.parquet(folder)
    found = spark.read.parquet(folder)
    added = F.filter("candidates", personal_data.train(found).accepts)
    return _with_text(found, personal_data.redact(F.col("text"), F.col("strict"), added))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return packing.pack(packing.pieces(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048), capacity=2048)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs, folder = read_table(spark, sf_dir, "documents"), temporary_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
