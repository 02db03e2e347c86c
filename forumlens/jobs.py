"""Ready-to-run jobs over a folder of site exports.

Each function takes a Spark session and ``base``, the folder holding the
exported tables (``<base>/<table>.parquet``), reads what it needs and
returns its result as a DataFrame.  Jobs that must leave something behind
(tables, text folders, models, stream checkpoints) write it under a fresh
folder in the shared checkpoint folder (``forumlens.workspace``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.html import html_to_text, html_to_text_exact
from forumlens.functions.text import remove_stop_words, tokenize
from forumlens.operators import activity, answers as ans, approx, circles, communities, history, network, periods, related, search
from forumlens.operators import spam, tag_reports, tags, text_features as tf, threads
from forumlens.operators import users as us
from forumlens.operators.votes import author_vote_record as _author_vote_record
from forumlens.operators.votes import vote_type_counts as _vote_type_counts
from forumlens.operators.votes import vote_type_daily_trend as _vote_type_daily_trend
from forumlens.plans import question_risk as risk
from forumlens.plans import reports as rp
from forumlens.plans import tagger as tg
from forumlens.plans.nightly import nightly_site_reports as _nightly
from forumlens.plans.site_reports import publish_site_reports
from forumlens.sources.catalog import save_table
from forumlens.sources.tables import export_state, read_export
from forumlens.schemas import SITE_TABLES
from forumlens.sources.streams import read_table_stream
from forumlens.streaming import jobs as sj
from forumlens.workspace import checkpointed, run_database, run_path, shared_root


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_export(spark, base, name)


# --- users ----------------------------------------------------------------------


def most_viewed_users(spark: SparkSession, base: str) -> DataFrame:
    return rp.most_viewed_users_report(_t(spark, base, "site_users"), run_path(spark, "most_viewed_users"))


def most_valuable_users(spark: SparkSession, base: str) -> DataFrame:
    return rp.most_valuable_users_report(_t(spark, base, "site_users"), run_path(spark, "most_valuable_users"))


def users_by_views(spark: SparkSession, base: str) -> DataFrame:
    return us.users_by_views(_t(spark, base, "site_users"))


def latest_user_profiles(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Merge the user export into the profile store in the folder ``store`` and return current profiles.

    Without ``store`` a new one is made for this run.
    """
    return rp.upsert_profiles(_t(spark, base, "site_users"), store or run_path(spark, "user_profiles"))


def most_viewed_users_distinct(spark: SparkSession, base: str) -> DataFrame:
    return us.most_viewed_users_distinct(us.latest_user_profiles(_t(spark, base, "site_users")))


def most_valuable_users_distinct(spark: SparkSession, base: str) -> DataFrame:
    return us.most_valuable_users_distinct(us.latest_user_profiles(_t(spark, base, "site_users")))


def export_top_users_text(spark: SparkSession, base: str) -> DataFrame:
    return rp.export_top_users_text(_t(spark, base, "site_users"), run_path(spark, "top_users_text"))


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    profiles = us.latest_user_profiles(_t(spark, base, "site_users"))
    return activity.user_activity_summary(
        profiles,
        _t(spark, base, "post_answers"),
        _t(spark, base, "post_questions"),
        _t(spark, base, "post_comments"),
    )


# --- answers --------------------------------------------------------------------


def acceptance_rate(spark: SparkSession, base: str) -> DataFrame:
    db = run_database(spark, "acceptance")
    return rp.acceptance_rate_stored(_t(spark, base, "post_answers"), _t(spark, base, "post_questions"), db)


def acceptance_rate_rows(spark: SparkSession, base: str) -> DataFrame:
    return ans.acceptance_rate_rows(_t(spark, base, "post_answers"), _t(spark, base, "post_questions"))


def acceptance_rate_sample(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the acceptance rate, in no particular order: a quick look at the report."""
    return ans.acceptance_rate(_t(spark, base, "post_answers"), _t(spark, base, "post_questions")).limit(n)


def accepted_answers_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    rates = ans.acceptance_rate(_t(spark, base, "post_answers"), _t(spark, base, "post_questions"))
    return ans.accepted_answers_leaderboard(rates)


def answer_totals_table(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Store distinct answers per owner as ``table``, which later jobs read by that name.

    Without ``table`` the result goes to a new database for this run.
    """
    table = table or f"`{run_database(spark, 'answer_totals')}`.answer_totals"
    return rp.answer_totals_table(_t(spark, base, "post_answers"), table)


def answer_rows_per_owner(spark: SparkSession, base: str) -> DataFrame:
    return ans.answer_rows_per_owner(_t(spark, base, "post_answers"))


def accepted_answer_pairs(spark: SparkSession, base: str) -> DataFrame:
    return ans.accepted_answer_pairs(_t(spark, base, "post_answers"), _t(spark, base, "post_questions"))


def answers_per_question(spark: SparkSession, base: str) -> DataFrame:
    return ans.answers_per_question(_t(spark, base, "post_answers"), _t(spark, base, "post_questions"))


def answer_count_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return ans.answer_count_mismatch(_t(spark, base, "post_answers"), _t(spark, base, "post_questions"))


def orphan_accepted_answers(spark: SparkSession, base: str) -> DataFrame:
    return ans.orphan_accepted_answers(_t(spark, base, "post_answers"), _t(spark, base, "post_questions"))


def validate_answers_export(spark: SparkSession, base: str) -> DataFrame:
    db = run_database(spark, "answers_checked")
    return rp.validate_answers(_t(spark, base, "post_answers"), f"`{db}`.answers", f"`{db}`.answers_quarantine")


def approx_answers_per_owner(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_answers_per_owner(_t(spark, base, "post_answers"))


# --- votes and comments -----------------------------------------------------------


def spam_votes(spark: SparkSession, base: str) -> DataFrame:
    return spam.spam_votes(_t(spark, base, "post_votes"))


def known_user_comments(spark: SparkSession, base: str) -> DataFrame:
    return spam.known_user_comments(_t(spark, base, "post_comments"))


def spam_vote_commenters(spark: SparkSession, base: str) -> DataFrame:
    pairs = spam.spam_vote_commenters(_t(spark, base, "post_votes"), _t(spark, base, "post_comments"))
    return rp.spam_pairs_report(pairs, run_path(spark, "spam_vote_commenters"))


def spam_post_commenters(spark: SparkSession, base: str) -> DataFrame:
    return spam.spam_post_commenters(_t(spark, base, "post_votes"), _t(spark, base, "post_comments"))


def spam_commenters_ranked(spark: SparkSession, base: str) -> DataFrame:
    return spam.spam_commenters_ranked(_t(spark, base, "post_votes"), _t(spark, base, "post_comments"))


def spam_commenter_profiles(spark: SparkSession, base: str) -> DataFrame:
    ranked = spam.spam_commenters_ranked(_t(spark, base, "post_votes"), _t(spark, base, "post_comments"))
    return spam.spam_commenter_profiles(ranked, _t(spark, base, "site_users"))


def spam_posts_ranked(spark: SparkSession, base: str) -> DataFrame:
    return spam.spam_posts_ranked(_t(spark, base, "post_votes"))


def vote_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return _vote_type_counts(_t(spark, base, "post_votes"), _t(spark, base, "vote_types"))


def approx_distinct_commenters_per_post(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_commenters_per_post(_t(spark, base, "post_comments"))


# --- tags -----------------------------------------------------------------------


def tag_counts_distinct_questions(spark: SparkSession, base: str) -> DataFrame:
    return tags.tag_counts_distinct_questions(_t(spark, base, "post_questions"))


def approx_top_tags(spark: SparkSession, base: str) -> DataFrame:
    return tags.approx_top_tags(_t(spark, base, "post_questions"))


def approx_distinct_tag_cells(spark: SparkSession, base: str) -> DataFrame:
    return tags.approx_distinct_tag_cells(_t(spark, base, "post_questions"))


def tag_counts(spark: SparkSession, base: str, output: str | None = None, export: str = "post_questions.csv") -> DataFrame:
    """Count the tag cells of the Latin-1 question export ``<base>/<export>`` and store them as CSV under ``output``.

    ``top_tags`` finds the counts there.  ``output`` is ``tag_counts`` in the
    session's shared folder unless given.
    """
    return rp.tag_counts_report(spark, f"{base.rstrip('/')}/{export}", output or _tag_counts_folder(spark))


def top_tags(spark: SparkSession, base: str, output: str | None = None, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tag cells, from the counts that ``tag_counts`` stored last under ``output``."""
    return rp.top_tags_from_csv(spark, output or _tag_counts_folder(spark), k)


def _tag_counts_folder(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/forumlens/tag_counts"


def load_site_exports(spark: SparkSession, base: str, database: str = "forum_site", location: str | None = None) -> DataFrame:
    """Load the comma-delimited exports ``<base>/<table>.csv`` into the site database.

    The database and its tables are made if they do not exist; each load
    replaces a table's rows.  Later jobs read them as ``<database>.<table>``.
    """
    exports = {table: f"{base.rstrip('/')}/{table}.csv" for table in SITE_TABLES}
    return rp.load_site_exports(spark, database, exports, location)


# --- text -----------------------------------------------------------------------


def post_plain_text(spark: SparkSession, base: str) -> DataFrame:
    return tf.plain_text(_t(spark, base, "tagged_posts"), "post_id", "post")


def post_plain_text_exact(spark: SparkSession, base: str) -> DataFrame:
    posts = _t(spark, base, "tagged_posts")
    return posts.select("post_id", html_to_text_exact("post").alias("plain"))


def post_tokens(spark: SparkSession, base: str) -> DataFrame:
    return tf.post_tokens(_t(spark, base, "tagged_posts"))


def post_filtered_tokens(spark: SparkSession, base: str) -> DataFrame:
    return tf.post_filtered_tokens(_t(spark, base, "tagged_posts"))


def post_term_counts(spark: SparkSession, base: str) -> DataFrame:
    return tf.term_counts(_t(spark, base, "tagged_posts"))


def post_tfidf(spark: SparkSession, base: str) -> DataFrame:
    return tf.tfidf(_t(spark, base, "tagged_posts"))


def question_plain_text(spark: SparkSession, base: str) -> DataFrame:
    db = run_database(spark, "question_text")
    return rp.question_plain_text(_t(spark, base, "post_questions"), f"`{db}`.question_plain_text")


def question_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Every term in at least five questions, with its document and total counts."""
    terms = tf.term_runs(remove_stop_words(tokenize(html_to_text("body")))).alias("terms")
    questions = _t(spark, base, "post_questions").select("id", terms).groupBy("id").agg(F.first("terms").alias("terms"))
    dt = questions.select("id", F.inline("terms"))
    return tf.vocabulary(dt, vocab_size=None).select("term", "doc_freq", "term_count")


# --- tag classifier ---------------------------------------------------------------


def labelled_posts(spark: SparkSession, base: str) -> DataFrame:
    return tg.labelled_posts(_t(spark, base, "tagged_posts"))


def tagged_posts_split(spark: SparkSession, base: str) -> DataFrame:
    return tg.split_posts(_t(spark, base, "tagged_posts")).select("post_id", "tags", "bucket", "is_train")


def tag_label_index(spark: SparkSession, base: str) -> DataFrame:
    return tg.tag_label_index(tg.split_posts(_t(spark, base, "tagged_posts")).where("is_train"))


def tagger_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    train = tg.split_posts(_t(spark, base, "tagged_posts")).where("is_train")
    dt = tf.document_terms(train.select("post_id", "post"), "post_id", "post")
    return tf.vocabulary(dt).select("term", "doc_freq")


def _model_path(spark: SparkSession, base: str) -> str:
    """Where the tagger of this export is kept; a refreshed export gets a new one."""
    export = f"{base.rstrip('/')} {export_state(spark, base, 'tagged_posts')}"
    digest = hashlib.md5(export.encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/forumlens/models/tagger-{digest}"


def _fit_and_save(spark: SparkSession, base: str):
    split = tg.split_posts(_t(spark, base, "tagged_posts"))
    model = tg.fit_tagger(split.where("is_train"))
    tg.save_model(model, _model_path(spark, base))
    return model, split


def _saved_model(spark: SparkSession, base: str):
    """The tagger as stored; it is fitted and stored first when none is."""
    path = _model_path(spark, base)
    if not tg.has_model(spark, path):
        _fit_and_save(spark, base)
    return tg.load_model(path)


def _held_out_predictions(spark: SparkSession, base: str, model=None) -> DataFrame:
    model = model or _saved_model(spark, base)
    held = tg.split_posts(_t(spark, base, "tagged_posts")).where(~F.col("is_train"))
    return tg.predict(model, held, ["post_id", "tags"])


def predict_tags(spark: SparkSession, base: str) -> DataFrame:
    """Fit the tagger on the training rows, save it, and predict the held-out rows."""
    model, _ = _fit_and_save(spark, base)
    return _held_out_predictions(spark, base, model)


def tagger_weighted_f1(spark: SparkSession, base: str) -> DataFrame:
    return tg.weighted_f1(_held_out_predictions(spark, base))


def tagger_baseline_f1(spark: SparkSession, base: str) -> DataFrame:
    return tg.baseline_f1(tg.split_posts(_t(spark, base, "tagged_posts")))


def tagger_confusion_counts(spark: SparkSession, base: str) -> DataFrame:
    return tg.confusion_counts(_held_out_predictions(spark, base))


def score_untagged_posts(spark: SparkSession, base: str) -> DataFrame:
    """Suggest a tag for every post without one, with the saved tagger."""
    model = _saved_model(spark, base)
    untagged = _t(spark, base, "tagged_posts").where(F.col("tags").isNull())
    return tg.predict(model, untagged, ["post_id"])


def tagger_forest_model(spark: SparkSession, base: str) -> DataFrame:
    """What the saved tagger holds: labels, the vocabulary with its weights, and the trees."""
    path = _model_path(spark, base)
    model = _saved_model(spark, base)
    return spark.createDataFrame(tg.model_summary(model, path), "part string, value string")


def tagger_model_selection(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Choose random forest or logistic regression by cross-validation and save the winner in ``folder``."""
    split = tg.split_posts(_t(spark, base, "tagged_posts"))
    scores, chosen = tg.select_tagger(split, {"forest": tg.forest(), "logistic": tg.logistic()})
    tg.save_model(chosen, folder or run_path(spark, "selected_tagger"))
    return scores


# --- nightly ----------------------------------------------------------------------


def nightly_site_reports(spark: SparkSession, base: str) -> DataFrame:
    root = run_path(spark, "nightly")
    return _nightly(
        spark,
        _t(spark, base, "site_users"),
        _t(spark, base, "post_answers"),
        _t(spark, base, "post_questions"),
        _t(spark, base, "post_votes"),
        _t(spark, base, "post_comments"),
        root,
        run_database(spark, "nightly"),
    )


# --- streams ----------------------------------------------------------------------


def _stream(spark: SparkSession, base: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    return read_table_stream(spark, base, table, files_per_batch)


def spam_vote_commenters_stream(spark: SparkSession, base: str) -> DataFrame:
    root = run_path(spark, "spam_stream")
    q = sj.start_spam_vote_commenters(
        _stream(spark, base, "post_votes"),
        _t(spark, base, "post_comments"),
        f"{root}/out",
        f"{root}/checkpoint",
        index_path=f"{root}/comment_index",
    )
    sj.run_available(q)
    return spark.read.parquet(f"{root}/out").select("post_id", "user_id")


def tag_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    root = run_path(spark, "tag_counts_stream")
    sj.run_available(sj.start_tag_counts(_stream(spark, base, "post_questions"), f"{root}/table", f"{root}/cp"))
    return sj.read_tag_counts(spark, f"{root}/table")


def acceptance_rate_stream(spark: SparkSession, base: str) -> DataFrame:
    root = run_path(spark, "acceptance_stream")
    q = sj.start_acceptance_rate(
        _stream(spark, base, "post_answers"), _stream(spark, base, "post_questions"), f"{root}/tables", f"{root}/cp"
    )
    sj.run_available(q)
    return sj.read_acceptance_rate(spark, f"{root}/tables")


def vote_counts_daily_stream(spark: SparkSession, base: str) -> DataFrame:
    root = run_path(spark, "vote_counts_daily")
    sj.run_available(sj.start_vote_counts_daily(_stream(spark, base, "post_votes"), f"{root}/table", f"{root}/cp"))
    return sj.read_vote_counts_daily(spark, f"{root}/table")


def late_votes_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Votes per post and closed day.  Files arrive one by one, so that votes far behind the others are dropped."""
    root = run_path(spark, "late_votes")
    sj.run_available(sj.start_late_votes_watermark(_stream(spark, base, "post_votes", 1), f"{root}/out", f"{root}/cp"))
    return spark.read.schema("post_id bigint, day date, votes bigint, spam_votes bigint").parquet(f"{root}/out")


def comments_incremental_ingest(spark: SparkSession, base: str) -> DataFrame:
    root = run_path(spark, "comments_ingest")
    comments = _stream(spark, base, "post_comments")
    sj.run_available(sj.start_comments_ingest(comments, f"{root}/table", f"{root}/cp"))
    return sj.read_comments_table(spark, f"{root}/table", comments.columns)


def user_profiles_merge_stream(spark: SparkSession, base: str) -> DataFrame:
    root = run_path(spark, "profiles_stream")
    sj.run_available(sj.start_profiles_merge(_stream(spark, base, "site_users"), f"{root}/table", f"{root}/cp"))
    return sj.read_profiles(spark, f"{root}/table")


def votes_ingest_quarantine(spark: SparkSession, base: str) -> DataFrame:
    root = run_path(spark, "votes_ingest")
    q = sj.start_votes_ingest(_stream(spark, base, "post_votes"), _t(spark, base, "vote_types"), f"{root}/tables", f"{root}/cp")
    sj.run_available(q)
    return sj.read_votes_ingest(spark, f"{root}/tables")


def spam_votes_daily_stream(spark: SparkSession, base: str) -> DataFrame:
    root = run_path(spark, "spam_daily")
    sj.run_available(sj.start_spam_votes_daily(_stream(spark, base, "post_votes"), f"{root}/table", f"{root}/cp"))
    return sj.read_spam_votes_daily(spark, f"{root}/table")


def vote_burst_alerts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Posts on which votes pile up: five or more within an hour."""
    root = run_path(spark, "vote_bursts")
    sj.run_available(sj.start_vote_bursts(_stream(spark, base, "post_votes"), f"{root}/table", f"{root}/cp"))
    return sj.read_vote_bursts(spark, f"{root}/table")


def comment_counts_per_post_stream(spark: SparkSession, base: str) -> DataFrame:
    root = run_path(spark, "comment_counts")
    sj.run_available(sj.start_comment_counts(_stream(spark, base, "post_comments"), f"{root}/table", f"{root}/cp"))
    return sj.read_comment_counts(spark, f"{root}/table")


def question_top_terms_by_tag(spark: SparkSession, base: str) -> DataFrame:
    """Per tag cell, the ten terms used by the largest share of its questions."""
    return tf.tag_top_terms(_t(spark, base, "post_questions"))


def answer_latency(spark: SparkSession, base: str) -> DataFrame:
    """Hours from each answered question to its first and to its accepted answer."""
    return ans.answer_latency(_t(spark, base, "post_answers"), _t(spark, base, "post_questions"))


def user_reputation_bands(spark: SparkSession, base: str) -> DataFrame:
    """Users, answers and accepted answers per power-of-ten reputation band."""
    return activity.user_reputation_bands(user_activity_summary(spark, base))


def vote_type_daily_trend(spark: SparkSession, base: str) -> DataFrame:
    """Distinct votes per vote type and UTC day."""
    return _vote_type_daily_trend(_t(spark, base, "post_votes"))


# --- tags, authors and threads ------------------------------------------------------


def related_tags(spark: SparkSession, base: str) -> DataFrame:
    """How strongly each two tags go together on questions."""
    return tag_reports.related_tags(_t(spark, base, "post_questions"))


def tag_monthly_report(spark: SparkSession, base: str) -> DataFrame:
    """Per tag and month: questions, their share of the site's, how many were answered and how soon."""
    return tag_reports.tag_monthly_report(_t(spark, base, "post_questions"), _t(spark, base, "post_answers"))


def route_open_questions(spark: SparkSession, base: str, experts_table: str | None = None) -> DataFrame:
    """Store each tag's leading answerers as ``experts_table`` and suggest five for every open question.

    Without ``experts_table`` they go to a new database for this run.
    """
    questions, answers = _t(spark, base, "post_questions"), _t(spark, base, "post_answers")
    experts = tag_reports.tag_experts(questions, answers, _t(spark, base, "site_users"))
    experts = save_table(experts, experts_table or f"`{run_database(spark, 'tag_experts')}`.tag_experts")
    return tag_reports.route_open_questions(questions, answers, experts)


def author_vote_record(spark: SparkSession, base: str) -> DataFrame:
    """Votes that each user's own questions and answers received."""
    return _author_vote_record(*[_t(spark, base, t) for t in ("post_votes", "post_questions", "post_answers")])


def contributor_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each month's new contributors who contribute in later months."""
    return activity.contributor_retention(*[_t(spark, base, t) for t in ("post_questions", "post_answers", "post_comments")])


def answerer_network_rank(spark: SparkSession, base: str) -> DataFrame:
    """Standing of users in the network of who answers whom."""
    return network.network_rank(network.answer_links(_t(spark, base, "post_answers"), _t(spark, base, "post_questions")))


def answerer_circles(spark: SparkSession, base: str) -> DataFrame:
    """Per user: how many users they exchange answers with, and how closely knit the circle around them is."""
    links = network.answer_links(_t(spark, base, "post_answers"), _t(spark, base, "post_questions"))
    return circles.answerer_circles(links.select("asker", "answerer"))


def tag_communities(spark: SparkSession, base: str) -> DataFrame:
    """Communities of tags that are used together, as a topic map of the site."""
    links = tag_reports.related_tags(_t(spark, base, "post_questions"))
    links = links.select(F.col("tag").alias("member"), F.col("related_tag").alias("other"), F.col("questions").alias("weight"))
    return communities.communities(links).withColumnRenamed("member", "tag")


def question_search(spark: SparkSession, base: str, index: str | None = None) -> DataFrame:
    """Index all questions in the new folder ``index`` and search it for each day's most viewed title."""
    questions = _t(spark, base, "post_questions").where(F.col("id").isNotNull())
    index = index or run_path(spark, "question_index")
    texts = questions.select(F.col("id").alias("question_id"), "title", "body").dropDuplicates(["question_id"])
    tokens = F.concat(tokenize("title"), tokenize(html_to_text("body")))
    search.build_index(texts.select("question_id", tokens.alias("tokens")), index)
    found = search.search(spark, index, search.daily_title_searches(questions))
    return found.withColumnRenamed("key", "day")


def contributor_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's sittings: runs of contributions at most two hours apart."""
    return history.contributor_sessions(*[_t(spark, base, t) for t in ("post_questions", "post_answers", "post_comments")])


def reputation_at_answer(spark: SparkSession, base: str) -> DataFrame:
    """Every answer with the reputation that its author had when writing it."""
    return history.reputation_at_answer(_t(spark, base, "post_answers"), _t(spark, base, "site_users"))


def open_questions_hourly(spark: SparkSession, base: str) -> DataFrame:
    """How many questions were waiting for a first answer in every hour."""
    return periods.open_questions_hourly(_t(spark, base, "post_questions"), _t(spark, base, "post_answers"))


def contributors_any_period(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Store a summary of each day's contributors in ``table`` and read from it how many each day, week, month and year had.

    Without ``table`` the summaries go to a new database for this run.
    """
    daily = periods.daily_contributors(*[_t(spark, base, t) for t in ("post_questions", "post_answers", "post_comments")])
    table = table or f"`{run_database(spark, 'daily_contributors')}`.daily_contributors"
    return periods.contributors_in_periods(save_table(daily, table))


def unanswered_question_risk(
    spark: SparkSession, base: str, held_out_from: str = risk.HELD_OUT_FROM, models: str | None = None
) -> DataFrame:
    """Learn from questions before ``held_out_from`` which later ones are likely to stay without an answer.

    The model is saved under ``models``, by default a new folder.
    """
    described = checkpointed(risk.described_questions(_t(spark, base, "post_questions"), _t(spark, base, "post_answers")))
    later = risk.is_held_out(held_out_from)
    model = risk.fit_risk(described.where(~later))
    tg.save_model(model, models or run_path(spark, "question_risk"))
    return risk.score_risk(model, described.where(later))


def related_questions(spark: SparkSession, base: str) -> DataFrame:
    """For every question, the five others with the most similar titles."""
    return related.related_questions(_t(spark, base, "post_questions"))


def question_threads(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Store each question with its answers and comments as a nested record in ``table``.

    Without ``table`` the records go to a new database for this run.
    """
    records = threads.question_threads(*[_t(spark, base, t) for t in ("post_questions", "post_answers", "post_comments")])
    return save_table(records, table or f"`{run_database(spark, 'question_threads')}`.question_threads")


def site_reports_from_exports(
    spark: SparkSession, base: str, database: str = "forum_site", questions: str = "question_tags.csv"
) -> DataFrame:
    """Load the delimited exports under ``base`` into ``database`` and publish the site's reports there.

    ``questions`` is the Latin-1 question export that the tag counts come from.
    """
    exports = {table: f"{base.rstrip('/')}/{table}.csv" for table in SITE_TABLES}
    return publish_site_reports(spark, database, exports, f"{base.rstrip('/')}/{questions}")
