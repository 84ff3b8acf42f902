"""The operators applied to a folder of tables, one function of (spark, folder) per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import (
    chat,
    common_lines,
    contamination,
    infill,
    near_text,
    near_vectors,
    packing,
    quality,
    repeated_text,
    secret_scan,
    token_counts,
    toxicity,
)
from paylens.llm.storage import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str) -> Column:
    """One third of the ids, by the CRC of their decimal text, is never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_documents(documents: DataFrame, labels: DataFrame, label: Column, per_label: int = 4000) -> DataFrame:
    """Texts of at most ``per_label`` documents of each of the labels 0, 1 and 2, none of them
    held out. The sample is drawn from the labels alone and is small enough to broadcast."""
    known = labels.where(~held_out("doc_id")).select("doc_id", label.alias("label"))
    drawn = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in range(3)]
    sample = drawn[0].union(drawn[1]).union(drawn[2])
    return documents.select("doc_id", "text", "lang").join(F.broadcast(sample), "doc_id")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and places of known forms, a digest of those places,
    and all places with the random-looking strings."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    known = F.col("known_secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.span_list(known).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.span_list(F.array_sort(F.concat(known, "random_secrets"))).alias("spans"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents, by sets of four-word shingles."""
    return near_text.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal embeddings with the same label."""
    return near_vectors.link_vectors(spark, read_table(spark, folder, "embeddings"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is worth keeping.

    The labels give three grades: 0 for poor text, 1 for good but toxic text, 2 for good text.
    Documents that reach grade 1 with a probability of one half or more are kept.
    """
    docs = read_table(spark, folder, "documents")
    rating = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))
    rated = labelled_documents(docs, read_table(spark, folder, "labels"), rating)
    graded = quality.with_quality(docs, quality.fit_quality(rated, grades=3, rating_col="label"), keep=["doc_id"])
    return graded.withColumn("keep", F.col("p_tail") >= 0.5)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold the passages of a benchmark item, in any order."""
    return contamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that an earlier one holds in passages of 50 bytes or more."""
    return repeated_text.remove_repeats(read_table(spark, folder, "documents"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit on the labelled documents outside the held-out third."""
    return toxicity.fit_toxicity(labelled_documents(documents, labels, F.col("toxic")), label_col="label")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and the decision at 0.7."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = toxicity.with_toxicity(docs, model, keep=["doc_id", "lang"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), toxicity.rejected(model).alias("rejected"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as seen by each of its speakers, with loss masks."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    cut = packing.pieces(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(spark, cut)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: where it was cut, a digest of the text, and
    one of the text restored from it."""
    cut = infill.fill_in_middle(read_table(spark, folder, "documents"), keep=["doc_id"])
    back = infill.restore(cut)

    def digest(text: str) -> Column:
        return F.sha2(F.col(text).cast("binary"), 256)

    return back.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       digest("infill").alias("output_sha256"), digest("restored").alias("restored_sha256"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them five or more documents share, and a digest of the rest."""
    cleaned = common_lines.drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
