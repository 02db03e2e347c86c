"""Ready-to-run corpus jobs.

Each takes a Spark session and ``base``, the folder holding ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as ``<table>.parquet``, and works on whole
tables and whole texts.
"""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm import quality_rules as rules
from forumlens.llm import simhash_dedup as simhash
from forumlens.llm import warc
from forumlens.llm.byte_bpe import decoded, encoded, read_vocabulary
from forumlens.llm.centroid_clusters import cluster_vectors
from forumlens.llm.decontamination import contaminated_passages
from forumlens.llm.labelled import agreed_labels, fold
from forumlens.llm.language_id import fit_language_model, language
from forumlens.llm.personal_data import BASE_KINDS, personal_data, spans_text
from forumlens.llm.quality_classifier import QualityModel, fit_quality_classifier, quality_score
from forumlens.llm.repeated_passages import remove_repeated_passages
from forumlens.llm.source_mixing import words_taken
from forumlens.llm.storage import stored
from forumlens.llm.toxicity import fit_toxicity_model, toxicity
from forumlens.llm.vector_codes import compress_vectors
from forumlens.sources.tables import read_export
from forumlens.workspace import run_path

LABEL_FOLDS = 5
LANGUAGE_FOLDS = 3
KEEP_QUALITY = 0.3  # a document is kept from this quality score on
CALL_TOXIC = 0.5
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def quality_rule_report(spark: SparkSession, base: str) -> DataFrame:
    """What the quality rules measure in every document, and whether they keep it."""
    docs = read_export(spark, base, "documents")
    verdict = rules.quality_verdict(rules.order_rules(docs, rules.RULES), rules.BASE_RULES, rules.MEASURES)
    judged = docs.select("doc_id", verdict.alias("v"))
    return judged.select(
        "doc_id",
        *[F.col(f"v.{m}") for m in rules.MEASURES],
        F.col("v.always_failed").alias("base_failed"),
        (~F.col("v.always_failed") & F.col("v.broken").isNull()).alias("kept"),
    )


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A classifier learned from ``labels.quality`` outside the fold that is held out."""
    known = agreed_labels(labels, "quality").where(fold(F.col("doc_id"), LABEL_FOLDS) != 0)
    return fit_quality_classifier(docs, known)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels, by id, is never learned from."""
    docs = read_export(spark, base, "documents")
    model = learn_quality(docs, read_export(spark, base, "labels"))
    return _scored(docs.select("doc_id", quality_score(docs, model).alias("score")), KEEP_QUALITY)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is toxic; a fifth of the labels, by id, is never learned from."""
    docs = read_export(spark, base, "documents")
    labels = agreed_labels(read_export(spark, base, "labels"), "toxic")
    model = fit_toxicity_model(docs, labels.where(fold(F.col("doc_id"), LABEL_FOLDS) != 0))
    return _scored(docs.select("doc_id", toxicity(docs, model).alias("score")), CALL_TOXIC)


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        (fold(F.col("doc_id"), LABEL_FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a third of them, by id, is never learned from."""
    docs = read_export(spark, base, "documents")
    held_out = fold(F.col("doc_id"), LANGUAGE_FOLDS) == 1
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the least id among the documents linked with it."""
    docs = read_export(spark, base, "documents")
    keyed = stored(docs.select("doc_id", simhash.fingerprint().alias("fingerprint")), "document_fingerprints")
    grouped = simhash.near_duplicate_groups(keyed, "doc_id")
    return grouped.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("group").alias("component_id"),
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Mix all sources by weight, and count the words that the mix has from every document."""
    return words_taken(read_export(spark, base, "documents"), ["doc_id"])


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or edited, with the item and how alike they are."""
    return contaminated_passages(read_export(spark, base, "documents"), read_export(spark, base, "benchmark"))


def page_captures(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages into WARC files, read them back, and list every capture by URL and time.

    The pages carry no time of capture.  Their ids rise with it, so a page's id stands
    in for the seconds.
    """
    pages = read_export(spark, base, "pages")
    archives = run_path(spark, "archives")
    warc.write_archives(pages, archives, F.timestamp_seconds(F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(1 << 31))))
    index = warc.capture_index(warc.read_archives(spark, archives))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def repeated_passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that stand elsewhere too."""
    docs = read_export(spark, base, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs)
    return cut.select("doc.doc_id", *[F.col(f"cut.{c}") for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")])


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: numbers by kind, and where it stands."""
    docs = read_export(spark, base, "documents").select("doc_id", personal_data(F.col("text")).alias("spans"))
    found = docs.select("doc_id", "spans", F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS)).alias("base"))
    number = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    counts = [number(rank).alias(f"n_{kind}") for rank, kind in enumerate(BASE_KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans")
    )


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every vector as eight bytes, with what the codes lose of it and of all vectors with its label."""
    vectors = read_export(spark, base, "embeddings")
    found = compress_vectors(vectors, "embedding", ["vec_id", "label"], F.col("vec_id"))
    # A null label is a label of its own.
    by_label = found.assigned.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return found.assigned.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(_digest(found.codebooks)).alias("codebooks_sha256"),
    )


def token_ids(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them.

    ``vocabulary`` is the path of a rank file; the default lies in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    bpe = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = read_export(spark, base, "documents").select("doc_id", encoded(spark, "text", bpe).alias("ids"))
    return docs.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(spark, "ids", bpe), 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every vector, how far it lies from the centroid, and these distances summed up."""
    vectors = read_export(spark, base, "embeddings")
    first = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = cluster_vectors(vectors, "embedding", ["vec_id"], first)
    sums = {r["cluster"]: r["total"] for r in found.assigned.groupBy("cluster").agg(F.try_sum("distance").alias("total")).collect()}
    clusters = [(k, total, _digest(found.centroids[k])) for k, total in sums.items()]
    by_cluster = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, centroid_sha256 string")
    whole = None if None in sums.values() else sum(sums.values())
    return found.assigned.join(F.broadcast(by_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(whole).cast("long").alias("inertia"), "centroid_sha256"
    )


def _digest(numbers: np.ndarray) -> str:
    """SHA-256 of whole numbers in decimal, joined by commas."""
    return sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()
