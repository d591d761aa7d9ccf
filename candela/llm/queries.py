"""One job per operator over the shared tables: (spark, tables_dir) in, the
operator's result with its digests and counts out."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import decontamination, language, packing, quality, repeats, similarity, toxicity, warc
from candela.llm.bpe import Tokenizer
from candela.llm.staging import text_session
from candela.sources.tables import read_table

#: The first id that the rank files leave free.
END_OF_TEXT = 50256


def default_rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules, per document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.judge(quality.text_measures(docs)).drop("text")


def tokenize_round_trip(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per document."""
    bpe = Tokenizer(spark, rank_file or default_rank_file())
    docs = read_table(spark, tables_dir, "documents")
    text_session(docs)
    ids = docs.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("decoded")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, tables_dir: str, length: int = 2048, rank_file: str | None = None) -> DataFrame:
    """Every document's token ids in rows of equal length."""
    bpe = Tokenizer(spark, rank_file or default_rank_file())
    docs = read_table(spark, tables_dir, "documents")
    text_session(docs)
    return packing.pack(docs.select("doc_id", bpe.encode(F.col("text")).alias("ids")), length, pad=END_OF_TEXT)


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it reads back from its WARC record."""
    archives = warc.archive_pages(read_table(spark, tables_dir, "pages"))
    records = warc.read_archives(archives.repartition(max(1, archives.count())))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def held_out() -> Column:
    """True for the fifth of the documents whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model of the labels not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return model.score(docs).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    kept_back = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit_languages(docs.where(~kept_back))
    return model.predict(docs.select("doc_id", "text", kept_back.alias("held_out"))).drop("text")


def find_leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    docs = read_table(spark, tables_dir, "documents")
    return decontamination.find_benchmark_items(docs, read_table(spark, tables_dir, "benchmark"))


def group_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return similarity.similar_documents(read_table(spark, tables_dir, "documents"))


def cut_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
