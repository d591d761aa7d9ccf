"""From raw documents to token ids: toxic documents, near duplicates, repeated
passages and documents with benchmark items go, and the rest is encoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import decontamination, repeats, similarity, toxicity
from candela.llm.bpe import Tokenizer
from candela.llm.queries import default_rank_file, held_out
from candela.llm.staging import stage
from candela.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labels does not find toxic."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    # Whole rows in one column, so that the scores replace none of theirs.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    return toxicity.fit_toxicity(docs, labels).score(rows, "row.text").where("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similarity.keep_one_of_similar(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier text holds already."""
    return repeats.drop_repeats(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id and the text's token ids, little-endian unsigned 32-bit."""
    ids = Tokenizer(spark, default_rank_file()).encode(F.col("text"))
    return docs.select("doc_id", ids.alias("ids")).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written
    to the shared folder before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
