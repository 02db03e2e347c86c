"""Full-text search over questions: a stored index with word positions, exact phrases and ranking.

The index has three tables: ``postings`` (per word and question: where the word stands,
and the question's length), ``words`` (questions per word) and ``size`` (number of
questions and their mean length).  Postings are stored in order of word, so that a
search skips most of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.columns import utc_day
from forumlens.functions.text import tokenize
from forumlens.workspace import checkpointed, delete_run_path, run_path

SATURATION = 1.2  # how soon further occurrences of a word stop counting
LENGTH_WEIGHT = 0.75  # how much long texts are held back
RESULTS = 10


def build_index(texts: DataFrame, folder: str) -> None:
    """Index ``texts`` (question_id, tokens: array<string>, one row per id) into a new folder."""
    texts = texts.select("question_id", "tokens", F.size("tokens").alias("length"))
    places = texts.select("question_id", "length", F.posexplode_outer("tokens").alias("place", "word"))
    postings = places.groupBy("word", "question_id", "length").agg(F.sort_array(F.collect_list("place")).alias("places"))
    # Sorting reads its input twice.  Stored before that, the texts are read and tokenized only once.
    unsorted = run_path(texts.sparkSession, "unsorted_postings")
    postings.write.parquet(unsorted)
    postings = texts.sparkSession.read.schema(postings.schema).parquet(unsorted)
    # Each question has one row with its first place, or one without places if it has no words.
    questions = postings.where(F.coalesce(F.get("places", F.lit(0)), F.lit(0)) == 0)
    size = questions.agg(F.count(F.lit(1)).alias("questions"), F.coalesce(F.avg("length"), F.lit(0.0)).alias("mean_length"))
    size.write.parquet(f"{folder}/size")
    postings = postings.where(F.size("places") > 0)
    # By word and question, so that a word in every question fills several files.
    postings = postings.repartitionByRange("word", "question_id").sortWithinPartitions("word", "question_id")
    postings.write.parquet(f"{folder}/postings")
    delete_run_path(texts.sparkSession, unsorted)
    stored = texts.sparkSession.read.parquet(f"{folder}/postings")
    stored.groupBy("word").agg(F.count(F.lit(1)).alias("found_in")).write.parquet(f"{folder}/words")


def phrase_matches(postings: DataFrame, words: DataFrame, phrases: DataFrame) -> DataFrame:
    """(phrase, question_id) for every question with the words of ``phrase`` (array<string>) side by side, in order.

    The rarest word of a phrase proposes questions and places where it could begin; the
    other words are looked up in those questions only.
    """
    parts = phrases.select("phrase").distinct().select("phrase", F.posexplode("phrase").alias("offset", "word"))
    parts = parts.join(words, "word", "left")
    rarest = parts.groupBy("phrase").agg(
        F.min(F.struct(F.coalesce("found_in", F.lit(0)).alias("found_in"), "word", "offset")).alias("r")
    )
    begins = F.filter(F.transform("places", lambda p: p - F.col("offset")), lambda b: b >= 0)
    proposed = rarest.select("phrase", F.col("r.word").alias("word"), F.col("r.offset").alias("offset")).join(postings, "word")
    proposed = proposed.select("phrase", "question_id", begins.alias("begins"), F.col("offset").alias("_known"))
    proposed = checkpointed(proposed.where(F.size("begins") > 0))
    lookups = proposed.select("phrase", "question_id", "begins", "_known", F.posexplode("phrase").alias("offset", "word"))
    standing = lookups.where("offset != _known").join(postings.select("word", "question_id", "places"), ["word", "question_id"])
    fitting = F.filter("begins", lambda b: F.array_contains("places", b + F.col("offset")))
    standing = standing.select("phrase", "question_id", F.explode(fitting).alias("begin"))
    complete = standing.groupBy("phrase", "question_id", "begin").agg(F.count(F.lit(1)).alias("others"))
    complete = complete.where(F.col("others") == F.size("phrase") - 1).select("phrase", "question_id")
    return complete.union(proposed.where(F.size("phrase") == 1).select("phrase", "question_id")).distinct()


def word_score(size: DataFrame) -> Column:
    """What a word adds to the score of a question, from found_in, places and length."""
    questions, mean = size.first()
    rarity = F.log(1 + (questions - F.col("found_in") + 0.5) / (F.col("found_in") + 0.5))
    times = F.size("places").cast("double")
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / (mean or 1.0))
    return rarity * (SATURATION + 1) * times / (times + held_back)


def search(spark: SparkSession, folder: str, searches: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best matches of each search: key, rank from 1, question_id, score.

    ``searches`` has a unique ``key``, the free ``words`` that rank a question and the
    ``phrase`` that it must contain (both array<string>, the phrase not empty).
    """
    postings, words, size = [spark.read.parquet(f"{folder}/{t}") for t in ("postings", "words", "size")]
    searches = checkpointed(searches.withColumn("words", F.array_distinct("words")))
    matches = checkpointed(phrase_matches(postings, words, searches))
    # What a word adds to a question is the same in every search, so it is looked up once per question.
    wanted = words.join(searches.select(F.explode("words").alias("word")).distinct(), "word")
    found = postings.join(wanted, "word").join(matches.select("question_id").distinct(), "question_id", "left_semi")
    found = found.groupBy("question_id").agg(F.map_from_entries(F.collect_list(F.struct("word", word_score(size)))).alias("adds"))
    scored = matches.join(found, "question_id", "left").join(searches, "phrase")
    scored = scored.select("key", "question_id", "adds", F.explode_outer("words").alias("word"))
    scored = scored.groupBy("key", "question_id").agg(F.sum(F.coalesce(F.col("adds")[F.col("word")], F.lit(0.0))).alias("score"))
    best = Window.partitionBy("key").orderBy(F.col("score").desc(), "question_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("key", "rank", "question_id", "score")


def daily_title_searches(questions: DataFrame) -> DataFrame:
    """One search per UTC day: the title of the day's most viewed question, its first two words as the phrase.

    It stands in for a log of searches.
    """
    most_viewed = F.min_by("title", F.struct(-F.col("view_count"), "id"))
    titles = questions.groupBy(utc_day("creation_date").alias("key")).agg(most_viewed.alias("title"))
    titles = titles.select("key", tokenize("title").alias("words")).where(F.size("words") >= 2)
    return titles.withColumn("phrase", F.slice("words", 1, 2))
