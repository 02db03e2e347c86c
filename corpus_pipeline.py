"""From raw documents to a training mix, stage by stage.

``STAGES`` lists the stages in order.  Each takes the session, the documents that the
stage before it kept, and the folder with the other tables (``labels``,
``benchmark``).  All but the last return documents with the columns that they came
with; the last returns the mix, piece by piece in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.decontamination import drop_contaminated
from forumlens.llm.jobs import KEEP_QUALITY, learn_quality
from forumlens.llm.personal_data import personal_data, redact
from forumlens.llm.quality_classifier import quality_score
from forumlens.llm.simhash_dedup import drop_near_duplicates
from forumlens.llm.source_mixing import mix_sources
from forumlens.sources.tables import read_export
from forumlens.workspace import delete_run_path, run_path, temporary_folders


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = learn_quality(docs, read_export(spark, base, "labels"))
    return docs.where(quality_score(docs, model) >= KEEP_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the least id from every group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    return drop_contaminated(docs, read_export(spark, base, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with personal data in their texts replaced and ``n_chars`` adapted."""
    text = redact(F.col("text"), F.col("_spans"))
    redacted = docs.withColumn("_spans", personal_data(F.col("text"))).withColumn("text", text).drop("_spans")
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The texts of a mix of the sources by weight, in its order, with ``n_chars`` adapted."""
    return mix_sources(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", redact_personal_data),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Send ``documents`` through all stages; each stage's result is stored before the next one reads it.

    What a stage needed on the way, and the result that it read, are deleted then.
    """
    docs, former = read_export(spark, base, "documents"), None
    for _, stage in STAGES:
        folder = run_path(spark, "corpus_pipeline")
        with temporary_folders(spark):
            stage(spark, docs, base).write.parquet(folder)
        if former:
            delete_run_path(spark, former)
        docs, former = spark.read.parquet(folder), folder
    return docs
