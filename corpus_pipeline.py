"""From raw documents to packed training sequences, in five stages.

Every stage is a function of (spark, docs, folder): ``docs`` is what the stage before has
kept, and ``folder`` holds the other tables (labels, benchmark). All but the last return the
columns of documents, whatever their names. Null texts count as empty and stay null; empty texts
are neither toxic nor copies of each other. Every stage accepts a table without rows.

    toxicity          drops documents that the classifier rejects
    near_duplicates   keeps the first document of each group of near-equal texts
    decontamination   drops documents that hold a benchmark item
    secrets           masks credentials inside the texts
    packing           cuts the documents into tokens and packs them into sequences
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import contamination, jobs, near_text, packing, secret_scan, toxicity
from paylens.llm.storage import Workspace, broadcast_if_small, free_name, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    model = jobs.toxicity_model(docs, read_table(spark, folder, "labels"))
    score = free_name(docs, "toxicity score")
    scored = toxicity.with_toxicity(docs, model, score_col=score)
    return scored.where(~toxicity.rejected(model, score)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are at least 80 % alike."""
    copies = near_text.near_duplicates(docs).where("not kept").select("doc_id")
    copies = broadcast_if_small(Workspace(spark, "copies").store(copies, "ids"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of any benchmark item."""
    return contamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their credentials masked and their lengths counted anew."""
    masked = secret_scan.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents' tokens in sequences of at most 2048."""
    return packing.pack(spark, packing.pieces(docs, jobs.tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next one reads it."""
    space = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = space.store(stage(spark, docs, sf_dir), name)
    return docs
