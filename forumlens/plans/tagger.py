"""Tag classifier: from a post's HTML to one predicted tag.

Steps, each fitted on training rows only:

1. drop posts without a tag, then split by key (``split_posts``): a post is
   held out when ``md5('<seed>:<post_id>')`` falls in the top quarter of 100
   buckets, so the split never depends on partitioning and copies of a post
   land on the same side;
2. number the training tags, most frequent first (``tag_label_index``);
3. HTML to text, tokens, stop words removed, term counts over a vocabulary of
   terms in at least ``min_df`` training posts, IDF weights;
4. a random forest with a fixed seed; predictions are decoded back to tag text.

The vocabulary is ranked in a DataFrame (most frequent first, ties by term)
so its order, and with it every feature index, is the same on every run.
Labels are whole tag values, case and blanks kept.
"""

from __future__ import annotations

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    IDFModel,
    IndexToString,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.columns import keyed_bucket
from forumlens.functions.html import HtmlToText
from forumlens.functions.text import TOKEN_GAPS, english_stop_words
from forumlens.operators.sizing import partitions_for
from forumlens.operators.text_features import term_runs, vocabulary
from forumlens.sources.folders import PREFIX as VERSION_PREFIX
from forumlens.sources.folders import new_version_folder, path_exists

SPLIT_SEED = 100
TRAIN_BUCKETS = 75  # buckets 0..74 of 100 train, 75..99 are held out
FOREST_SEED = 100
FOLDS = 3
FOLD_SEED = 7  # another than the split's, whose buckets the training rows share
FOREST_PARTITION_BYTES = 16 * 1024 * 1024  # of stored posts for each partition that the forest reads
BINNED_PARTITION_BYTES = 256 * 1024 * 1024  # of what the forest makes of such a partition


def labelled_posts(posts: DataFrame) -> DataFrame:
    """Posts that carry a tag, repeats included, columns unchanged."""
    return posts.where(F.col("tags").isNotNull())


def split_posts(posts: DataFrame, seed: int = SPLIT_SEED, train_buckets: int = TRAIN_BUCKETS) -> DataFrame:
    """Labelled posts with ``bucket`` and ``is_train`` from the keyed split."""
    return labelled_posts(posts).withColumn("bucket", keyed_bucket("post_id", seed)).withColumn(
        "is_train", F.col("bucket") < train_buckets
    )


def train_test_split(
    df: DataFrame, train: float = 0.75, seed: int = SPLIT_SEED, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows about ``train`` : ``1 - train``.

    With ``key``, the split is keyed (``keyed_bucket``): repeatable, the same
    on any partitioning, and copies of a row land together.  Without it,
    Spark's seeded ``randomSplit``, whose result depends on partitioning.
    """
    if key is None:
        first, second = df.randomSplit([train, 1.0 - train], seed=seed)
        return first, second
    in_train = keyed_bucket(key, seed) < int(round(train * 100))
    return df.where(in_train), df.where(~in_train)


def tag_label_index(train: DataFrame) -> DataFrame:
    """Per training tag: train_rows and label_index (0.0 for the most frequent, ties by tag).

    The numbering window sees one row per distinct tag, never the posts.
    """
    counts = train.groupBy("tags").agg(F.count(F.lit(1)).alias("train_rows"))
    order = Window.orderBy(F.col("train_rows").desc(), F.col("tags").asc())
    return counts.select(
        "tags", "train_rows", (F.row_number().over(order) - 1).cast("double").alias("label_index")
    )


class RankedVocabulary(Estimator, HasInputCol, HasOutputCol):
    """Count-vectorizer estimator whose vocabulary order is fixed.

    Terms found in at least ``minDF`` rows are ranked by total count, then by
    term; the first ``vocabSize`` form the vocabulary.  The ranking is one
    DataFrame aggregation; only the chosen terms, at most ``vocabSize``,
    reach the driver to build the model.
    """

    minDF = Param(Params._dummy(), "minDF", "minimum rows a term appears in", typeConverter=TypeConverters.toInt)
    vocabSize = Param(Params._dummy(), "vocabSize", "largest vocabulary", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, minDF=5, vocabSize=262_144):
        super().__init__()
        self._setDefault(minDF=5, vocabSize=262_144)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        col = self.getInputCol()
        terms = dataset.select(F.inline(term_runs(F.col(col))))
        kept = vocabulary(terms, self.getOrDefault(self.minDF), self.getOrDefault(self.vocabSize))
        kept = kept.orderBy(F.col("term_count").desc(), F.col("term").asc())
        vocab = [r.term for r in kept.select("term").collect()]
        return CountVectorizerModel.from_vocabulary(vocab, inputCol=col, outputCol=self.getOutputCol())


def forest(num_trees: int = 100, max_depth: int = 4, seed: int = FOREST_SEED) -> RandomForestClassifier:
    return RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=num_trees, maxDepth=max_depth, seed=seed
    )


def logistic(reg_param: float = 0.05, max_iter: int = 30) -> LogisticRegression:
    return LogisticRegression(
        labelCol="label", featuresCol="features", family="multinomial", regParam=reg_param, maxIter=max_iter
    )


def fit_tagger(
    train: DataFrame,
    num_trees: int = 100,
    max_depth: int = 4,
    seed: int = FOREST_SEED,
    min_df: int = 5,
    vocab_size: int = 262_144,
    stop_words: list[str] | None = None,
) -> PipelineModel:
    """Fit the tagger on ``train`` (post, tags); the model adds ``predicted_tag``."""
    return fit_taggers(train, [forest(num_trees, max_depth, seed)], min_df, vocab_size, stop_words)[0]


def fit_taggers(
    train: DataFrame,
    classifiers: list[Estimator],
    min_df: int = 5,
    vocab_size: int = 262_144,
    stop_words: list[str] | None = None,
) -> list[PipelineModel]:
    """Fit a tagger with each of ``classifiers`` on ``train``; they share labels and features.

    The label indexer is fitted first and kept out of the returned models, so
    scoring rows whose tag was never seen in training (or that have none)
    works; its labels decode the predictions.
    """
    words = list(english_stop_words() if stop_words is None else stop_words)
    reading = Pipeline(
        stages=[
            HtmlToText(inputCol="post", outputCol="plain"),
            RegexTokenizer(inputCol="plain", outputCol="words", pattern=TOKEN_GAPS, gaps=True, toLowercase=True),
            StopWordsRemover(inputCol="words", outputCol="filtered", stopWords=words, caseSensitive=False),
        ]
    ).fit(train)
    # The forest draws its samples by partition and row.  Partitions that follow from the data's size and
    # content, in a fixed order, give the same model on any cluster.
    parts = partitions_for(train, FOREST_PARTITION_BYTES)
    rows = reading.transform(train.select("post", "tags")).select("post", "filtered", "tags")
    rows = rows.repartition(parts, "post", "tags").sortWithinPartitions("post", "tags").select("filtered", "tags")
    # Every fitting pass reads the tokens, never the HTML again.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    features = None
    try:
        indexer = StringIndexer(inputCol="tags", outputCol="label", stringOrderType="frequencyDesc").fit(rows)
        labelled = indexer.transform(rows)
        feature_model = Pipeline(
            stages=[
                RankedVocabulary(inputCol="filtered", outputCol="counts", minDF=min_df, vocabSize=vocab_size),
                IDF(inputCol="counts", outputCol="features"),
            ]
        ).fit(labelled)
        # Classifiers make several passes over their input; the feature vectors
        # are kept rather than recomputed on every pass.
        # A forest turns every post into one 4-byte number per term of the vocabulary, whether the post has
        # the term or not.  Many posts need more partitions for that than for their tokens.
        words, weights = feature_model.stages
        wanted = -(-weights.numDocs * len(words.vocabulary) * 4 // BINNED_PARTITION_BYTES)
        if wanted > parts:
            labelled = labelled.repartition(wanted).sortWithinPartitions("filtered", "label")
        features = feature_model.transform(labelled).select("features", "label").persist(
            StorageLevel.MEMORY_AND_DISK
        )
        decoder = IndexToString(inputCol="prediction", outputCol="predicted_tag", labels=indexer.labels)
        return [
            PipelineModel(stages=[*reading.stages, *feature_model.stages, classifier.fit(features), decoder])
            for classifier in classifiers
        ]
    finally:
        if features is not None:
            features.unpersist()
        rows.unpersist()


def predict(model: PipelineModel, posts: DataFrame, keep: list[str]) -> DataFrame:
    """Apply a fitted tagger; returns ``keep`` columns and ``predicted_tag``."""
    return model.transform(posts).select(*keep, "predicted_tag")


def save_model(model: PipelineModel, folder: str) -> str:
    """Save ``model`` as a new version under ``folder``; return its path."""
    path = new_version_folder(folder)
    model.save(path)
    return path


def load_model(folder: str) -> PipelineModel:
    """Load the newest model saved under ``folder``."""
    spark = SparkSession.getActiveSession()
    return PipelineModel.load(_latest_model(spark, folder))


def has_model(spark: SparkSession, folder: str) -> bool:
    """Whether a complete model is saved under ``folder``."""
    if not path_exists(spark, folder):
        return False
    try:
        return bool(_latest_model(spark, folder))
    except FileNotFoundError:
        return False


def _latest_model(spark, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(
        st.getPath().getName()
        for st in fs.listStatus(root)
        if st.getPath().getName().startswith(VERSION_PREFIX)
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "metadata"))
    )
    if not names:
        raise FileNotFoundError(f"no saved model under {folder}")
    return f"{folder.rstrip('/')}/{names[-1]}"


def weighted_f1(pred: DataFrame, label: str = "tags", prediction: str = "predicted_tag") -> DataFrame:
    """F1 per true label, weighted by the label's share of rows: weighted_f1, held_out_rows.

    Precision is 0 for a label never predicted.  The rows are counted once
    into a confusion table of at most (labels x labels) rows; every later
    step, windows included, works on that table.
    """
    confusion = pred.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n")
    )
    counted = confusion.withColumn("t_rows", F.sum("n").over(Window.partitionBy("t"))).withColumn(
        "p_rows", F.sum("n").over(Window.partitionBy("p"))
    )
    hit = F.col("t") == F.col("p")
    per_label = counted.groupBy("t").agg(
        F.max("t_rows").alias("t_rows"),
        F.sum(F.when(hit, F.col("n")).otherwise(F.lit(0))).alias("tp"),
        F.max(F.when(hit, F.col("p_rows"))).alias("p_rows"),
    )
    scored = per_label.select(
        "t_rows",
        F.coalesce(F.col("tp") / F.col("p_rows"), F.lit(0.0)).alias("prec"),
        (F.col("tp") / F.col("t_rows")).alias("rec"),
    ).withColumn(
        "f1",
        F.when(
            (F.col("prec") + F.col("rec")) > 0,
            2 * F.col("prec") * F.col("rec") / (F.col("prec") + F.col("rec")),
        ).otherwise(F.lit(0.0)),
    )
    return scored.agg(
        (F.sum(F.col("t_rows") * F.col("f1")) / F.sum("t_rows")).alias("weighted_f1"),
        F.sum("t_rows").cast("bigint").alias("held_out_rows"),
    )


def select_tagger(split: DataFrame, candidates: dict[str, Estimator], folds: int = FOLDS) -> tuple[DataFrame, PipelineModel]:
    """Choose among ``candidates`` by cross-validation on the training rows of ``split``.

    Returns one row per candidate (model, cv_f1, chosen, held_out_f1) and the chosen
    tagger, fitted on all training rows.  ``cv_f1`` is the mean weighted F1 over the
    folds, each scored by a tagger that learned everything from the others; copies of
    a post share a fold.  The first candidate wins a tie.  A fold without rows counts
    for nothing.
    """
    train = split.where("is_train").withColumn("_fold", keyed_bucket("post_id", FOLD_SEED, folds))
    scores = {name: [] for name in candidates}
    for fold in range(folds):
        models = fit_taggers(train.where(F.col("_fold") != fold), list(candidates.values()))
        for name, model in zip(candidates, models):
            score = weighted_f1(predict(model, train.where(F.col("_fold") == fold), ["tags"])).first()["weighted_f1"]
            scores[name] += [] if score is None else [score]
    means = {name: sum(own) / len(own) if own else 0.0 for name, own in scores.items()}
    best = max(means, key=means.get)
    chosen = fit_taggers(split.where("is_train"), [candidates[best]])[0]
    held_out = weighted_f1(predict(chosen, split.where(~F.col("is_train")), ["tags"])).first()["weighted_f1"]
    rows = [(name, mean, name == best, held_out if name == best else None) for name, mean in means.items()]
    table = split.sparkSession.createDataFrame(rows, "model string, cv_f1 double, chosen boolean, held_out_f1 double")
    return table, chosen


def baseline_f1(split: DataFrame) -> DataFrame:
    """Weighted F1 of always predicting the most frequent training tag.

    Columns: majority_tag, held_out_rows, baseline_f1.
    """
    labels = tag_label_index(split.where("is_train"))
    majority = labels.where(F.col("label_index") == 0).select("tags").scalar()
    held = split.where(~F.col("is_train")).withColumn("predicted_tag", majority)
    score = weighted_f1(held)
    return score.select(
        majority.alias("majority_tag"), "held_out_rows", F.col("weighted_f1").alias("baseline_f1")
    )


def confusion_counts(pred: DataFrame) -> DataFrame:
    """Held-out rows per (true tag, predicted tag) pair."""
    return pred.groupBy("tags", "predicted_tag").agg(F.count(F.lit(1)).alias("rows"))


def model_summary(model: PipelineModel, path: str) -> list[tuple[str, str]]:
    """What the fitted tagger holds, as (part, value) pairs: totals, each term's weight, each tree's rules."""
    stages = model.stages
    vocab = next(s for s in stages if isinstance(s, CountVectorizerModel))
    forest = next(s for s in stages if hasattr(s, "trees"))
    decoder = next(s for s in stages if isinstance(s, IndexToString))
    weights = next(s for s in stages if isinstance(s, IDFModel)).idf.toArray()
    terms = [(f"term {term}", str(float(weight))) for term, weight in zip(vocab.vocabulary, weights)]
    trees = [(f"tree {number}", tree.toDebugString) for number, tree in enumerate(forest.trees)]
    return [
        ("path", path),
        ("labels", "|".join(decoder.getLabels())),
        ("label_count", str(len(decoder.getLabels()))),
        ("vocabulary_size", str(len(vocab.vocabulary))),
        ("trees", str(forest.getNumTrees)),
        ("max_depth", str(forest.getOrDefault("maxDepth"))),
        ("total_nodes", str(forest.totalNumNodes)),
        *terms,
        *trees,
    ]
