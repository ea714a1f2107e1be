"""One query per operator over a folder of stored tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modwarden.llm import (
    divergence, exact, language, lines, packing, personal_data, phrases, secrets, segmentation, simhash, vectors, warc,
)
from modwarden.session import cut_lineage, temporary_dir
from modwarden.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.train(docs.where("NOT held_out"))
    return language.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents")
    found = simhash.near_duplicates(docs, shingle_words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text is kept."""
    return exact.exact_duplicates(read_table(spark, data_dir, "documents"))


def _joined(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as kind:start:end."""
    found = cut_lineage(personal_data.find(read_table(spark, data_dir, "documents")))
    model = personal_data.train(found)
    strict = F.concat(*[_joined(F.col("strict")[k], k) for k in personal_data.KINDS])
    added = _joined(F.filter("candidates", model.accepts), personal_data.ADDED)
    return found.select(
        "doc_id", *[F.size(F.col("strict")[k]).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(F.array_join(strict, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(strict, added), ",").alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document and its place in a sequence of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(packing.pieces(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048), capacity=2048)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occur in an earlier one."""
    return lines.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and list what the archives hold."""
    warc.register(spark)
    folder = f"{temporary_dir(spark, 'archives')}/pages"
    warc.page_records(read_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(folder)
    responses = spark.read.format("warc").load(folder).where("record_type = 'response'").drop("payload")
    headers = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long"
    revisits = spark.read.format("warc").schema(headers).load(folder).where("record_type = 'revisit'")
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return responses.select(revisits.columns).unionByName(revisits).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, at a cosine of 0.95 or more."""
    return vectors.similar_vectors(read_table(spark, data_dir, "embeddings"), least=0.95)


def segmented_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of every document into vocabulary pieces (the ids of the first, the
    scores of all, and where the others differ), and whether decoding gives the text back."""
    docs, model = read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")
    decoded = segmentation.encode(docs, model, decoded_out="decoded")
    return decoded.select("doc_id", "ids", "scores", "others", F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans as kind:start:end, and how many credentials are easy to guess."""
    names = F.array(*[F.lit(k) for k in (*secrets.KINDS, secrets.ADDED)])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    strict = F.filter("spans", lambda s: s["kind"] < len(secrets.KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return secrets.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[count(kind).alias(f"n_{name}") for kind, name in enumerate(secrets.KINDS)],
        F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        F.size(F.filter("credentials", lambda c: c["bits"] < secrets.LEAST_BITS)).alias("n_guessable"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, the others of its language by how much their words differ, and the ten terms that mark it."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
