"""Ready-made jobs over a folder of input tables.

Every function takes a session and ``tables_dir``, a folder holding one Parquet table
per name (post_tokens, spam_tokens, blog_registry, test_results, message_lines,
stopwords, sentences, probe_texts), and returns a DataFrame.  Jobs that write models
or logs do so under a fresh folder of the shared directory named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from blogsift.functions.text import message_field
from blogsift.functions.text import split_words as split_terms
from blogsift.operators import campaigns, compounds, features, messages, predictions, registry, sketches, stopwords, tokens, topics, trends
from blogsift.operators import search as text_search
from blogsift.plans import ingest, labels, posts, scoring, tfidf, thresholds, updates
from blogsift.plans import messages as msg_plans
from blogsift.plans import registration, selection, spam_filter
from blogsift.schemas import PREDICTIONS, REGISTRY
from blogsift.session import fresh_dir
from blogsift.sources.models import load_model, model_exists, save_model
from blogsift.sources.sinks import ParquetTable
from blogsift.sources.tables import TableFolder

NOTICE_URL = "https://blog.example.com/notice/1"
DEFAULT_MODEL_ID = "models/nb/2026-11-20"


def _t(spark: SparkSession, tables_dir: str) -> TableFolder:
    return TableFolder(spark, tables_dir)


# Token tables -------------------------------------------------------------------------

def exclude_tags(spark, tables_dir):
    return tokens.exclude_tags(_t(spark, tables_dir).post_tokens)


def keep_nouns(spark, tables_dir):
    return tokens.keep_nouns(_t(spark, tables_dir).post_tokens)


def tokens_for_url(spark, tables_dir, url: str = NOTICE_URL):
    return tokens.tokens_for_url(_t(spark, tables_dir).post_tokens, url)


def distinct_urls(spark, tables_dir):
    return tokens.distinct_urls(_t(spark, tables_dir).spam_tokens)


def term_counts(spark, tables_dir):
    return tokens.term_counts(_t(spark, tables_dir).spam_tokens)


def top_terms(spark, tables_dir, k: int = 500):
    return tokens.top_terms(_t(spark, tables_dir).spam_tokens, k)


def assemble_documents(spark, tables_dir):
    return tokens.assemble_documents(_t(spark, tables_dir).post_tokens)


def union_tokens(spark, tables_dir):
    t = _t(spark, tables_dir)
    return tokens.union_tokens(t.post_tokens, t.spam_tokens)


def post_lengths(spark, tables_dir):
    return tokens.post_lengths(_t(spark, tables_dir).post_tokens)


def tag_counts(spark, tables_dir):
    return tokens.tag_counts(_t(spark, tables_dir).post_tokens)


def noun_term_counts(spark, tables_dir):
    """Occurrences per (name, type) of the common-noun tokens of the spam table."""
    nouns = tokens.keep_nouns(_t(spark, tables_dir).spam_tokens)
    return nouns.groupBy("name", "type").agg(F.count(F.lit(1)).alias("count"))


# Registry -----------------------------------------------------------------------------

def job_urls(spark, tables_dir, job_ids=(2, 3)):
    return registry.job_urls(_t(spark, tables_dir).blog_registry, job_ids)


def job_tokens(spark, tables_dir, job_id: int = 1):
    t = _t(spark, tables_dir)
    return tokens.job_tokens(t.post_tokens, registry.job_urls(t.blog_registry, job_id))


def job_documents(spark, tables_dir, job_id: int = 1):
    t = _t(spark, tables_dir)
    rows = registry.job_urls(t.blog_registry, job_id)
    docs = tokens.assemble_documents(tokens.job_tokens(t.post_tokens, rows))
    return rows.join(docs, "url").select("job_id", "url", "text")


def duplicate_registrations(spark, tables_dir):
    return registry.duplicate_registrations(_t(spark, tables_dir).blog_registry)


def train_score_overlap(spark, tables_dir):
    return registry.train_score_overlap(_t(spark, tables_dir).blog_registry)


def registry_summary(spark, tables_dir):
    return registry.registry_summary(_t(spark, tables_dir).blog_registry)


def strip_brackets(spark, tables_dir):
    return registry.stripped_urls(_t(spark, tables_dir).blog_registry)


def orphan_registry_urls(spark, tables_dir):
    t = _t(spark, tables_dir)
    return registry.orphan_registry_urls(t.blog_registry, t.post_tokens, t.spam_tokens)


# Message lines ------------------------------------------------------------------------

def lines_containing(spark, tables_dir):
    return messages.lines_containing(_t(spark, tables_dir).message_lines)


def extract_messages(spark, tables_dir):
    return messages.extract_messages(_t(spark, tables_dir).message_lines)


def distinct_lines(spark, tables_dir):
    return messages.distinct_lines(_t(spark, tables_dir).message_lines)


def split_messages(spark, tables_dir):
    return messages.split_messages(_t(spark, tables_dir).message_lines)


def hash_messages(spark, tables_dir):
    lines = _t(spark, tables_dir).message_lines.select("value").distinct()
    carrying = lines.where(F.length(message_field("value")) > 0)
    return features.hashed_counts(carrying, ["value"], split_terms(message_field("value")), features.CLASSIFIER_WIDTH)


def train_messages_nb(spark, tables_dir):
    return msg_plans.train_messages_nb(_t(spark, tables_dir).message_lines).model.to_frame(spark)


def messages_nb_accuracy(spark, tables_dir):
    return msg_plans.train_messages_nb(_t(spark, tables_dir).message_lines).accuracy()


def classify_messages_nb(spark, tables_dir, ratio: float = 0.7, seed: int = 1100):
    """Label the probes; the held-out accuracy of the model is printed."""
    t = _t(spark, tables_dir)
    preds, _ = msg_plans.classify_messages_nb(t.message_lines, t.probe_texts, seed, ratio)
    return preds


def classify_messages_nb_by_field(spark, tables_dir, ratio: float = 0.7, seed: int = 1100):
    t = _t(spark, tables_dir)
    preds, _ = msg_plans.classify_messages_nb(t.message_lines, t.probe_texts, seed, ratio, match="field")
    return preds


def train_messages_lr(spark, tables_dir):
    return msg_plans.train_messages_lr(_t(spark, tables_dir).message_lines).to_frame(spark)


def classify_messages_lr(spark, tables_dir):
    t = _t(spark, tables_dir)
    return msg_plans.classify_messages_lr(t.message_lines, t.probe_texts)


# Probe texts and sentences ------------------------------------------------------------

def split_words(spark, tables_dir):
    return _t(spark, tables_dir).probe_texts.select("probe_id", split_terms("text").alias("words"))


def hash_probe_texts(spark, tables_dir):
    return features.hash_texts(_t(spark, tables_dir).probe_texts, "probe_id", "text")


def tokenize_sentences(spark, tables_dir):
    return tfidf.tokenize_sentences(_t(spark, tables_dir).sentences)


def hash_sentences(spark, tables_dir):
    return tfidf.hash_sentences(_t(spark, tables_dir).sentences)


def fit_idf_sentences(spark, tables_dir):
    return tfidf.fit_idf_sentences(_t(spark, tables_dir).sentences)


def tfidf_sentences(spark, tables_dir):
    return tfidf.tfidf_sentences(_t(spark, tables_dir).sentences)


def preview_features(spark, tables_dir):
    return tfidf.preview_features(_t(spark, tables_dir).sentences)


# Posts --------------------------------------------------------------------------------

def hash_posts(spark, tables_dir):
    return features.hash_posts(_t(spark, tables_dir).post_tokens)


def fit_idf_posts(spark, tables_dir):
    return tfidf.fit_idf_posts(_t(spark, tables_dir).post_tokens)


def tfidf_posts(spark, tables_dir):
    return tfidf.tfidf_posts(_t(spark, tables_dir).post_tokens)


def post_examples(spark, tables_dir):
    t = _t(spark, tables_dir)
    return posts.post_examples(t.blog_registry, t.post_tokens, t.spam_tokens)


def class_bucket_counts(spark, tables_dir):
    t = _t(spark, tables_dir)
    feats = posts.materialised_features(posts.posts_of(t.post_tokens, t.blog_registry, (1,)), posts.posts_of(t.spam_tokens, t.blog_registry, (2,)))
    return posts.class_bucket_counts(posts.examples_from_features(t.blog_registry, feats), feats)


def _trained(spark, tables_dir, model_path=None, every_post=False) -> posts.TrainedPosts:
    t = _t(spark, tables_dir)
    return posts.train_posts_nb(t.blog_registry, t.post_tokens, t.spam_tokens, model_path=model_path, every_post=every_post)


def train_posts_nb(spark, tables_dir, model_path: str | None = None):
    """Fit, save the model and its held-out accuracy under a new path, and return the model table."""
    trained = _trained(spark, tables_dir, model_path or fresh_dir(spark, "model-nb"))
    posts.report_accuracy(trained)
    trained.release()
    return trained.model.to_frame(spark)


def posts_nb_confusion(spark, tables_dir):
    return _trained(spark, tables_dir).confusion()


def score_posts_nb(spark, tables_dir):
    return posts.score_trained_posts(_trained(spark, tables_dir, every_post=True))


def train_posts_lr(spark, tables_dir, model_path: str | None = None):
    t = _t(spark, tables_dir)
    model = posts.train_posts_lr(t.blog_registry, t.post_tokens, t.spam_tokens)
    save_model(spark, model, model_path or fresh_dir(spark, "model-lr"))
    return model.to_frame(spark)


def model_store(spark, tables_dir):
    """Save the post model, load it back, and return the reloaded parameters with its settings."""
    path = fresh_dir(spark, "model-nb")
    trained = _trained(spark, tables_dir, path)
    trained.release()
    loaded = load_model(spark, path, kind="naive_bayes", width=trained.model.width, hash_name="java")
    return loaded.to_frame(spark).select(
        F.lit(loaded.kind).alias("kind"), F.lit(loaded.width).alias("width"), F.lit(loaded.hash).alias("hash"), "*"
    )


def _score(spark, tables_dir, distinct_tokens: bool, model_id: str):
    t = _t(spark, tables_dir)
    path = fresh_dir(spark, "model-nb")
    posts.train_posts_nb(t.blog_registry, t.post_tokens, t.spam_tokens, model_path=path).release()
    log = ParquetTable(fresh_dir(spark, "prediction-log"), PREDICTIONS)
    return scoring.score_job_nb(
        t.blog_registry, t.post_tokens, t.spam_tokens, path, log, model_id=model_id, distinct_tokens=distinct_tokens
    )


def score_job_nb(spark, tables_dir, model_id: str = DEFAULT_MODEL_ID):
    return _score(spark, tables_dir, True, model_id)


def score_job_nb_counted(spark, tables_dir, model_id: str = DEFAULT_MODEL_ID):
    return _score(spark, tables_dir, False, model_id)


def score_job_lr(spark, tables_dir, job_id: int = 3, model_path: str | None = None):
    """Score a job with the logistic regression saved at ``model_path``, or with one trained and saved first."""
    t = _t(spark, tables_dir)
    if not model_path:
        model_path = fresh_dir(spark, "model-lr")
        save_model(spark, posts.train_posts_lr(t.blog_registry, t.post_tokens, t.spam_tokens), model_path)
    log = ParquetTable(fresh_dir(spark, "prediction-log"), PREDICTIONS)
    return scoring.score_job_lr(t.blog_registry, t.post_tokens, t.spam_tokens, model_path, log, job_id=job_id)


def nightly_train_and_score(spark, tables_dir, model_path: str | None = None, prediction_log: str | None = None):
    """Train and save the post model, report accuracy, reload it and log verdicts for job 3.

    A restart with the same model path finds the saved model, skips training, and logs
    only the URLs the first run did not reach.
    """
    t = _t(spark, tables_dir)
    path = model_path or fresh_dir(spark, "model-nb")
    if not model_exists(spark, path):
        trained = posts.train_posts_nb(t.blog_registry, t.post_tokens, t.spam_tokens, model_path=path)
        posts.report_accuracy(trained)
        trained.release()
    log = ParquetTable(prediction_log or fresh_dir(spark, "prediction-log"), PREDICTIONS)
    return scoring.score_job_nb(t.blog_registry, t.post_tokens, t.spam_tokens, path, log, resume=True)


def learn_post_spam_filter(spark, tables_dir):
    t = _t(spark, tables_dir)
    return spam_filter.learn_post_spam_filter(t.blog_registry, t.post_tokens, t.spam_tokens)


def compare_post_models(spark, tables_dir):
    t = _t(spark, tables_dir)
    return selection.compare_post_models(t.blog_registry, t.post_tokens, t.spam_tokens)


def tune_posts_nb(spark, tables_dir, model_path: str | None = None):
    t = _t(spark, tables_dir)
    return selection.tune_posts_nb(t.blog_registry, t.post_tokens, t.spam_tokens, model_path or fresh_dir(spark, "model-nb"))


def explain_job_verdicts(spark, tables_dir, job_id: int = 3, top: int = 10):
    """The terms that speak most for the verdict of every post of a job, by a model trained first."""
    t = _t(spark, tables_dir)
    trained = _trained(spark, tables_dir)
    trained.release()
    return scoring.explain_verdicts(t.blog_registry, t.post_tokens, t.spam_tokens, trained.model, job_id, top)


def spam_term_trends(spark, tables_dir):
    t = _t(spark, tables_dir)
    return trends.term_trends(t.blog_registry, t.spam_tokens)


def choose_spam_threshold(spark, tables_dir, max_percent: float = 1.0):
    t = _t(spark, tables_dir)
    return thresholds.choose_spam_threshold(t.blog_registry, t.post_tokens, t.spam_tokens, max_percent)


def find_mislabelled_posts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return labels.find_mislabelled_posts(t.blog_registry, t.post_tokens, t.spam_tokens)


def update_spam_model(spark, tables_dir, model_folder: str | None = None):
    """Test and update the spam model month by month; every version is saved under ``model_folder``."""
    t = _t(spark, tables_dir)
    return updates.update_spam_model(t.blog_registry, t.post_tokens, t.spam_tokens, model_folder or fresh_dir(spark, "model-versions"))


def find_spam_campaigns(spark, tables_dir, min_digits: int = 8):
    t = _t(spark, tables_dir)
    return campaigns.spam_campaigns(t.spam_tokens, t.blog_registry, min_digits)


def find_compound_nouns(spark, tables_dir):
    t = _t(spark, tables_dir)
    return compounds.compound_nouns(t.post_tokens.unionByName(t.spam_tokens))


def search_posts(spark, tables_dir, top: int = 10):
    """The posts of both token tables that match each probe text best."""
    t = _t(spark, tables_dir)
    index = text_search.build_index(t.post_tokens.unionByName(t.spam_tokens))
    return text_search.search(index, t.probe_texts, "probe_id", "text", top)


def group_posts_by_topic(spark, tables_dir, n_topics: int = 20, terms_path: str | None = None):
    """The topic of every normal post; the ten most typical terms of each topic are written to ``terms_path``."""
    t = _t(spark, tables_dir)
    grouped = topics.group_by_topic(tfidf.tfidf_posts(t.post_tokens), features.CLASSIFIER_WIDTH, n_topics)
    topics.typical_terms(grouped, t.post_tokens).write.parquet(terms_path or fresh_dir(spark, "topic-terms"))
    return grouped


# Registration -------------------------------------------------------------------------

def repair_registry(spark, tables_dir):
    t = _t(spark, tables_dir)
    return registration.repair_registry(t.blog_registry, t.post_tokens, t.spam_tokens, path=fresh_dir(spark, "registry"))


def register_urls(spark, tables_dir, job_id: int = 3):
    target = ParquetTable(fresh_dir(spark, "registry"), REGISTRY)
    return registration.register_urls(_t(spark, tables_dir).spam_tokens, target, job_id)


def register_urls_stripped(spark, tables_dir, job_id: int = 3):
    """Registration with every square bracket removed from the URLs first."""
    target = ParquetTable(fresh_dir(spark, "registry"), REGISTRY)
    return registration.register_urls(_t(spark, tables_dir).spam_tokens, target, job_id, strip=True)


# Prediction log -----------------------------------------------------------------------

def current_verdicts(spark, tables_dir):
    return predictions.current_verdicts(_t(spark, tables_dir).test_results)


def prediction_summary(spark, tables_dir):
    return predictions.prediction_summary(_t(spark, tables_dir).test_results)


def model_disagreements(spark, tables_dir):
    return predictions.model_disagreements(_t(spark, tables_dir).test_results)


def verdicts_before_labels(spark, tables_dir):
    t = _t(spark, tables_dir)
    return predictions.verdicts_before_labels(t.blog_registry, t.test_results)


def scoring_coverage(spark, tables_dir):
    t = _t(spark, tables_dir)
    return predictions.scoring_coverage(t.test_results, t.blog_registry)


# Stopwords ----------------------------------------------------------------------------

def stopword_conflicts(spark, tables_dir):
    return stopwords.stopword_conflicts(_t(spark, tables_dir).stopwords)


def stopword_candidates(spark, tables_dir):
    t = _t(spark, tables_dir)
    return stopwords.stopword_candidates(t.spam_tokens, t.stopwords)


def list_stopwords(spark, tables_dir):
    return stopwords.list_stopwords(_t(spark, tables_dir).stopwords)


def active_stopwords(spark, tables_dir):
    return stopwords.active_stopwords(_t(spark, tables_dir).stopwords)


def stopwords_from_database(spark, settings, table: str = "stopwords", active_only: bool = False):
    """Stopword names read through JDBC with caller-supplied settings.

    With ``active_only`` the flag condition is sent to the database with the query.
    """
    from blogsift.schemas import STOPWORDS
    from blogsift.sources.sinks import JdbcTable

    rows = JdbcTable(settings, table, STOPWORDS).read(spark)
    return stopwords.active_stopwords(rows) if active_only else stopwords.list_stopwords(rows)


# Ingestion ----------------------------------------------------------------------------

def ingest_message_lines(spark, tables_dir):
    t = _t(spark, tables_dir)
    return ingest.ingest_message_lines(spark, t.path("message_lines"), fresh_dir(spark, "lines"), fmt="parquet").clean


def ingest_token_tables(spark, tables_dir):
    t = _t(spark, tables_dir)
    return ingest.ingest_token_tables(spark, t.path("post_tokens"), t.path("spam_tokens"), fresh_dir(spark, "tokens")).clean


# Approximate statistics ---------------------------------------------------------------

def approx_distinct_terms(spark, tables_dir):
    return sketches.approx_distinct_terms(_t(spark, tables_dir).post_tokens)


def approx_distinct_urls_per_job(spark, tables_dir):
    return sketches.approx_distinct_urls_per_job(_t(spark, tables_dir).blog_registry)


def approx_top_terms(spark, tables_dir):
    return sketches.approx_top_terms(_t(spark, tables_dir).post_tokens)


def approx_post_length_quantiles(spark, tables_dir):
    return sketches.approx_post_length_quantiles(_t(spark, tables_dir).post_tokens)
