"""The operators applied to a folder of tables, with production parameters.

Every job is a function of (spark, folder) and reads the whole documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import (credentials, exact, hard_negatives, language_model, mixing, near_copies, packing,
                          quality_model, repeated_passages, rules, spelling, token_files, top_products)
from cartlens.llm.shared import documents
from cartlens.llm.tokens import default_tokenizer


def _fold(n: int) -> Column:
    """A fixed part of the documents, from 0 to ``n`` - 1, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return near_copies.near_copies(documents(spark, folder))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in several documents."""
    return repeated_passages.repeated_spans(documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = quality_model.train(docs, labels.where(~held_out))
    return (quality_model.score(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The reading plan of a mix in which no source is read more than twice."""
    docs = documents(spark, folder).select("doc_id", "source", "text")
    return mixing.mix_sources(docs, max_passes=2.0).drop("text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    model = language_model.train(docs.where(~held_out))
    return (language_model.score(docs, model)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the plain ones, and all spans."""
    found = credentials.find_credentials(documents(spark, folder))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, credentials.STRONG),
                        F.sha2(listed("strong"), 256).alias("base_sha256"), listed("found").alias("spans"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the rule cascade keeps it."""
    docs = documents(spark, folder)
    return (rules.measured(docs, rules.cascade(docs))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    ((F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20))
                    .alias("base_failed"), F.col("rejected_by").isNull().alias("kept")))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact.exact_copies(documents(spark, folder))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences; return each document as the files hold it."""
    written, runs = token_files.write_sequences(documents(spark, folder), default_tokenizer())
    return token_files.read_documents(written, runs)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(documents(spark, folder), default_tokenizer(), 4096)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; one label in seven is moved on, as a labelling mistake would."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return top_products.largest_products(vectors, F.col("vec_id") % 50 == 0)


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The standard form of every word of the documents, after one word in 97 has lost a letter."""
    return spelling.spelling_variants(spelling.word_counts(documents(spark, folder), slip_every=97))
