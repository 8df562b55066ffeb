"""Stage four: a text classifier that predicts the product category from the narrative.

The corpus is the de-duplicated narratives (one row per distinct clean text, weighted by its
copies), so no text can be on both sides of the train/test split. Features are fitted on the
balanced training texts only.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlens.functions import text_key
from complaintlens.operators import duplicates as dup
from complaintlens.operators import features as ft
from complaintlens.operators import metrics as mt
from complaintlens.operators import models as md
from complaintlens.operators import sampling as smp
from complaintlens.plans.common import scoped_of
from complaintlens.plans.common import log_table, output_dir
from complaintlens.sources.code_lists import Rules
from complaintlens.sources.tables import export_csv, materialize, write_table

log = logging.getLogger(__name__)

MAJORITY = "Credit reporting"


@dataclass(frozen=True)
class StudyParams:
    """Split, sampling and feature settings of the classifier study."""

    test_share: float = 0.2
    seed: int = 42
    train_per_class: int = 100_000
    min_df: int = 5
    max_df: float = 0.9
    max_features: int = 50_000
    C: float = 1.0
    logistic_iter: int = 1000
    svm_iter: int = 5000


def corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Rules]:
    """De-duplicated narratives: narrative_clean, complaint_id, category, mult."""
    rows, rules = scoped_of(spark, data_dir)
    return dup.deduplicate(rows.where("has_narrative"), rules.category_labels), rules


def split_corpus(docs: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: exactly round(test_share * c) texts of each category are 'test', drawn at random."""
    keyed = docs.withColumn("_k", text_key("narrative_clean")).withColumn("_u", smp.uniform_key(seed, "split", "_k"))
    # The corpus comes out of a shuffle; materialise it once for the sampler's passes.
    keyed = materialize(keyed, "corpus")
    counts = smp.stratum_counts(keyed, "category")
    quotas = {c: smp.round_half_up(test_share * n) for c, n in counts.items()}
    flagged = smp.quota_flag(keyed, "_u", "_k", quotas, "category", name="_test", totals=counts)
    return flagged.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_k", "_u", "_test")


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """80/20 split of the de-duplicated corpus keeping each category's share."""
    docs, _ = corpus(spark, data_dir)
    return split_corpus(docs, test_share, seed).select("narrative_clean", "category", "mult", "split")


def balance(split: DataFrame, seed: int = 42, train_per_class: int = 100_000) -> DataFrame:
    """Equal-size class samples: ``train_balanced`` from train rows and ``test_balanced`` from test rows.

    Draws use their own salts, so they differ from the split's draw.
    """
    out = None
    for side, sample in (("train", "train_balanced"), ("test", "test_balanced")):
        part = split.where(F.col("split") == side).withColumn("_k", text_key("narrative_clean"))
        part = part.withColumn("_u", smp.uniform_key(seed, sample, "_k"))
        counts = smp.stratum_counts(part, "category")
        m = min(counts.values()) if counts else 0
        k = min(train_per_class, m) if side == "train" else m
        picked = smp.take_quota(part, "_u", ["_k"], {c: k for c in counts}, "category", totals=counts)
        picked = picked.drop("_k", "_u").withColumn("sample", F.lit(sample))
        out = picked if out is None else out.unionByName(picked)
    return out


def balanced_sample(spark: SparkSession, data_dir: str, seed: int = 42, train_per_class: int = 100_000) -> DataFrame:
    """Balanced training and test samples drawn without replacement."""
    docs, _ = corpus(spark, data_dir)
    split = materialize(split_corpus(docs, seed=seed), "split")
    return balance(split, seed, train_per_class).select("narrative_clean", "category", "sample")


def term_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of each de-duplicated clean narrative: words, then adjacent word pairs."""
    docs, rules = corpus(spark, data_dir)
    return ft.with_terms(docs.select("narrative_clean"), rules.stop_words)


@dataclass
class Fitted:
    """Everything the study derives from the training texts."""

    labels: list[str]
    vocabulary: DataFrame
    size: int
    train: DataFrame
    test: DataFrame
    test_balanced: DataFrame
    logistic: LogisticRegressionModel | None
    logistic_coef: DataFrame | None
    svm_coef: DataFrame | None


def termed(docs: DataFrame, rules: Rules) -> DataFrame:
    """Documents with their digest key and ``terms``."""
    return ft.with_terms(ft.with_doc_key(docs), rules.stop_words)


def features_for(docs: DataFrame, vocabulary: DataFrame, size: int, rules: Rules, labels: list[str]) -> DataFrame:
    """TF-IDF vectors (and packed arrays) for documents, with the class index as ``label``."""
    t = termed(docs, rules)
    lab = F.create_map(*[x for i, c in enumerate(labels) for x in (F.lit(c), F.lit(i))])
    weighed = ft.weigh_terms(t.withColumn("label", F.try_element_at(lab, F.col("category"))), vocabulary)
    return ft.to_vectors(weighed.drop("terms"), size)


def fit_study(spark: SparkSession, data_dir: str, p: StudyParams = StudyParams(), with_logistic: bool = True, with_svm: bool = True) -> Fitted:
    """Split, balance, fit the vocabulary on training texts and train the models asked for."""
    docs, rules = corpus(spark, data_dir)
    labels = rules.category_labels
    split = materialize(split_corpus(docs, p.test_share, p.seed), "split")
    sample = balance(split, p.seed, p.train_per_class)
    train = materialize(sample.where(F.col("sample") == "train_balanced"), "train")
    test_bal = sample.where(F.col("sample") == "test_balanced")
    vocab = materialize(ft.fit_vocabulary(termed(train, rules).select("terms"), p.min_df, p.max_df, p.max_features), "vocabulary")
    size = vocab.count()
    feats = materialize(features_for(train, vocab, size, rules, labels), "features")
    logistic = coef = svm_coef = None
    if with_logistic:
        logistic = md.train_logistic(feats.select("label", "features"), p.C, p.logistic_iter)
        coef = md.logistic_coefficients(spark, logistic, labels, vocab)
    if with_svm:
        w, b, iters = md.train_svm(spark, feats.select("label", "idx", "val"), len(labels), size, p.C, p.svm_iter)
        log.info("svm converged after %d iterations", iters)
        svm_coef = md.coefficient_table(spark, w, b, labels, vocab)
    test = split.where(F.col("split") == "test")
    return Fitted(labels, vocab, size, train, test, test_bal, logistic, coef, svm_coef)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression coefficients (and intercepts, term null)."""
    return fit_study(spark, data_dir, with_svm=False).logistic_coef


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest squared-hinge linear SVM coefficients (and intercepts, term null)."""
    return fit_study(spark, data_dir, with_logistic=False).svm_coef


def top_terms(coef: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms with the highest signed coefficient per label (ties by term)."""
    w = Window.partitionBy("label").orderBy(F.desc("coefficient"), F.asc("term"))
    r = coef.where(F.col("term").isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))
    return r.where(F.col("rank") <= k).select("label", "rank", "term", "coefficient")


def top_terms_per_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most positive terms per class of the trained logistic model, also exported as CSV."""
    terms = top_terms(fit_study(spark, data_dir, with_svm=False).logistic_coef, k)
    out = output_dir(spark, "top_terms", data_dir)
    write_table(terms, f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    export_csv(written, f"{out}/csv")
    return written


def _predict_logistic(model: LogisticRegressionModel, feats: DataFrame, labels: list[str]) -> DataFrame:
    name = F.create_map(*[x for i, c in enumerate(labels) for x in (F.lit(float(i)), F.lit(c))])
    return model.transform(feats.select("narrative_clean", "category", "features")).select(
        "narrative_clean", "category", F.try_element_at(name, F.col("prediction")).alias("predicted")
    )


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category of each held-out narrative with the trained logistic model."""
    fit = fit_study(spark, data_dir, with_svm=False)
    _, rules = corpus(spark, data_dir)
    feats = features_for(fit.test, fit.vocabulary, fit.size, rules, fit.labels)
    return _predict_logistic(fit.logistic, feats, fit.labels).select(
        "narrative_clean", F.col("category").alias("actual"), "predicted"
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save vocabulary, class labels and logistic model, load them in a new session, and compare predictions."""
    fit = fit_study(spark, data_dir, with_svm=False)
    _, rules = corpus(spark, data_dir)
    out = output_dir(spark, "model", data_dir)
    write_table(fit.vocabulary, f"{out}/vocabulary")
    fit.logistic.write().overwrite().save(f"{out}/logistic")
    write_table(spark.createDataFrame(list(enumerate(fit.labels)), "index int, label string"), f"{out}/labels")
    before = _predict_logistic(fit.logistic, features_for(fit.test, fit.vocabulary, fit.size, rules, fit.labels), fit.labels)

    fresh = spark.newSession()
    vocab = fresh.read.parquet(f"{out}/vocabulary")
    labels = [r.label for r in fresh.read.parquet(f"{out}/labels").orderBy("index").collect()]
    model = LogisticRegressionModel.read().session(fresh).load(f"{out}/logistic")
    after = _predict_logistic(model, features_for(fit.test, vocab, vocab.count(), rules, labels), labels)
    j = ft.with_doc_key(before).select(ft.DOC, "narrative_clean", F.col("predicted").alias("predicted_before")).join(
        ft.with_doc_key(after).select(ft.DOC, F.col("predicted").alias("predicted_after")), ft.DOC
    )
    return j.drop(ft.DOC).withColumn("same", F.col("predicted_before") == F.col("predicted_after"))


def classifier_study(spark: SparkSession, data_dir: str, p: StudyParams = StudyParams()) -> DataFrame:
    """Train both models and score them on the balanced, unique and copy-weighted test views.

    Also saves the vocabulary and logistic model, exports the top terms per class as CSV, and
    logs the majority baseline, class reports and confusion matrices.
    """
    fit = fit_study(spark, data_dir, p)
    _, rules = corpus(spark, data_dir)
    out = output_dir(spark, "classifier_study", data_dir)
    write_table(fit.vocabulary, f"{out}/vocabulary")
    fit.logistic.write().overwrite().save(f"{out}/logistic")
    export_csv(top_terms(fit.logistic_coef), f"{out}/top_terms")

    # Views and predictions meet by digest; the balanced view holds no text that the test rows don't.
    views = materialize(ft.with_doc_key(mt.test_views(fit.test, fit.test_balanced)).drop("narrative_clean"), "views")
    feats = features_for(fit.test, fit.vocabulary, fit.size, rules, fit.labels)
    t = termed(fit.test, rules)
    weights = ft.tfidf(t.select(ft.DOC, "terms"), fit.vocabulary)
    svm = md.score(weights, t.select(ft.DOC), fit.svm_coef, fit.labels, doc=ft.DOC)
    preds = {
        "logistic": ft.with_doc_key(_predict_logistic(fit.logistic, feats, fit.labels)).select(ft.DOC, "predicted"),
        "svm": svm,
    }
    scored = None
    for name, pr in preds.items():
        s = views.join(pr, ft.DOC).withColumn("model", F.lit(name))
        scored = s if scored is None else scored.unionByName(s)
    scored = materialize(scored, "scored")
    conf = materialize(mt.confusion(scored, fit.labels), "confusion")
    reports = {
        "majority_baseline": mt.majority_baseline(views, MAJORITY),
        "class_report": mt.class_report(conf),
        "confusion": conf,
        "evaluation": mt.evaluate(conf).select("model", "view", "accuracy", "macro_f1", "weighted_f1"),
    }
    for name, df in reports.items():
        write_table(df, f"{out}/{name}")
        log_table(df, name.replace("_", " "))
    return spark.read.parquet(f"{out}/evaluation")
