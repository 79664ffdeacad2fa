"""Review jobs over ``<data_dir>/review_lines.parquet``: parsing with
quarantine, hashed features, the repeatable split, the linear SVM, its
predictions and quality metrics, and token statistics."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions.time import SLIDE_S, bucket_us
from postlens.operators import feed_stats as st
from postlens.operators import classification as svm
from postlens.operators import reviews as rv
from postlens.session import fresh_dir, written
from postlens.sources.tables import read_lines, table_path
from postlens.streaming.partials import stream_partials

SAMPLE_ROWS = 100
# Parts of the reviews that are judged by a model of the others.
FOLDS = 5
SWEEP_REGS = (0.001, 0.01, 0.1, 1.0)
# Least and most tokens of the sentence length bands.
LENGTH_BANDS = ((0, 4), (5, 9), (10, 14), (15, 19), (20, 39), (40, None))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "review_lines"))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reviews with bucket ids, token counts and the split."""
    reviews = rv.with_features(rv.valid_reviews(_lines(spark, data_dir)))
    return reviews.withColumn("split", rv.split_of("line_id"))


class SentimentRun:
    """One run: features, the model and scored evaluated rows.

    ``model_dir`` names a saved model to score with.  Without one a model is trained
    and saved in a new folder, which ``model_dir`` then names and which is printed.  The
    scored rows are written once under the checkpoint root; nothing stays cached."""

    def __init__(self, spark: SparkSession, data_dir: str, reg: float = svm.REG, model_dir: str | None = None):
        self.spark = spark
        self.reg = reg
        self.model_dir = model_dir or fresh_dir(spark, "svm-model")
        reviews = labelled(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not model_dir:
                svm.train(reviews.where(F.col("split") == "train"), reg).save(spark, self.model_dir)
                print(f"sentiment model: {self.model_dir}")
            self.model = svm.load_model(spark, self.model_dir)
            self.evaluated = written(svm.score(self.model, rv.evaluated(reviews)), "evaluated-reviews")
        finally:
            reviews.unpersist()

    def metrics(self) -> DataFrame:
        """Per scope ('evaluated', 'test'): class counts, confusion and AUROC."""
        rows = []
        for scope, rows_df in (("evaluated", self.evaluated),
                               ("test", self.evaluated.where("in_test"))):
            c = svm.confusion(rows_df).first()
            rows.append((scope, c["tp"] + c["fn"], c["tn"] + c["fp"], c["tp"], c["fp"],
                         c["tn"], c["fn"], svm.auroc_hard(c["tp"], c["fp"], c["tn"], c["fn"]),
                         svm.auroc_margin(rows_df)))
        return self.spark.createDataFrame(
            rows, "scope string, positives bigint, negatives bigint, tp bigint, fp bigint, "
                  "tn bigint, fn bigint, auroc double, auroc_margin double")

    def sample(self, n: int = SAMPLE_ROWS) -> DataFrame:
        """The evaluated rows with the smallest line ids (a top-n report)."""
        first = self.evaluated.orderBy("line_id").limit(n)
        return (first.withColumn("rank", F.row_number().over(Window.orderBy("line_id")).cast("int"))
                .select("rank", "line_id", "sentence", "prediction", "label"))


def labeled_text_ingest(spark, data_dir, rejected_dir=None):
    """Valid reviews; invalid lines go to the quarantine table."""
    review_rejects(spark, data_dir, rejected_dir)
    return rv.valid_reviews(_lines(spark, data_dir))


def review_rejects(spark, data_dir, rejected_dir=None):
    """The quarantine table of invalid lines, as written."""
    return written(rv.review_rejects(_lines(spark, data_dir)), "review-rejects", rejected_dir)


def hashing_tf(spark, data_dir):
    return rv.hashing_tf(rv.valid_reviews(_lines(spark, data_dir)))


def labeled_examples(spark, data_dir):
    return (rv.with_features(rv.valid_reviews(_lines(spark, data_dir)))
            .select("line_id", "label", "buckets", "counts"))


def train_test_split(spark, data_dir):
    return rv.valid_reviews(_lines(spark, data_dir)).select(
        "line_id", rv.split_of("line_id").alias("split"))


def test_set_semi_join(spark, data_dir):
    """Reviews equal in label and token counts to a test row.  The hashed reviews are
    written once, since several steps read them."""
    reviews = written(labelled(spark, data_dir).drop("sentence"), "hashed-reviews")
    return rv.evaluated(reviews).select("line_id", "in_test")


def svm_train(spark, data_dir):
    return SentimentRun(spark, data_dir).model.weights_frame(spark)


def svm_predict(spark, data_dir, model_dir=None):
    return SentimentRun(spark, data_dir, model_dir=model_dir).evaluated.select(
        "line_id", "label", "margin", "prediction", "in_test")


def auroc(spark, data_dir, model_dir=None):
    return SentimentRun(spark, data_dir, model_dir=model_dir).metrics().select(
        "scope", "positives", "negatives", "auroc", "auroc_margin")


def svm_confusion(spark, data_dir, model_dir=None):
    return SentimentRun(spark, data_dir, model_dir=model_dir).metrics().select("scope", "tp", "fp", "tn", "fn")


def prediction_sample(spark, data_dir, model_dir=None):
    return SentimentRun(spark, data_dir, model_dir=model_dir).sample()


def review_length_quality(spark, data_dir, model_dir=None):
    """The model's quality on test reviews by sentence length, in tokens."""
    tested = (SentimentRun(spark, data_dir, model_dir=model_dir).evaluated.where("in_test")
              .withColumn("n", F.size(tx.tokens("sentence"))))
    rows = []
    for low, high in LENGTH_BANDS:
        band = tested.where((F.col("n") >= low) & (F.col("n") <= high if high else F.lit(True)))
        c = svm.confusion(band).first()
        rows.append((low, high, c["tp"] + c["fn"], c["tn"] + c["fp"],
                     svm.auroc_hard(c["tp"], c["fp"], c["tn"], c["fn"]), svm.auroc_margin(band)))
    return spark.createDataFrame(rows, "min_tokens int, max_tokens int, positives bigint, negatives bigint, "
                                       "auroc double, auroc_margin double")


def review_label_suspects(spark, data_dir):
    """Reviews whose label is probably wrong: a model that has not seen the text puts it
    clearly on the other side.

    The reviews are dealt into folds by their token counts, so that equal texts share a fold
    whatever their labels.  One model for each fold learns from all the others."""
    reviews = written(rv.with_features(rv.valid_reviews(_lines(spark, data_dir)))
                      .withColumn("fold", rv.fold_of("buckets", "counts", FOLDS)), "review-folds")
    judged = []
    for fold in range(FOLDS):
        others, own = reviews.where(F.col("fold") != fold), reviews.where(F.col("fold") == fold)
        if own.isEmpty():
            continue
        if others.isEmpty():  # nothing to learn from: no opinion
            judged.append(own.withColumn("margin", F.lit(0.0)))
        else:
            judged.append(svm.score(svm.train(others), own).drop("prediction"))
    if not judged:
        judged = [reviews.withColumn("margin", F.lit(0.0))]
    return reduce(DataFrame.unionByName, judged).select(
        "line_id", "sentence", "label", "fold", "margin",
        ((2 * F.col("label") - 1) * F.col("margin") <= -1).alias("suspect"))


def token_label_counts(spark, data_dir):
    """Per distinct token: positive and negative reviews holding it, and
    all occurrences.  Each review contributes one entry per occurrence and
    one per distinct token, so a single aggregation gives all three."""
    reviews = rv.valid_reviews(_lines(spark, data_dir)).withColumn("toks", tx.tokens("sentence"))
    entries = F.concat(
        F.transform("toks", lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"),
                                               F.lit(0).alias("holds"))),
        F.transform(F.array_distinct("toks"), lambda t: F.struct(
            t.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("holds"))))
    exploded = reviews.select("label", F.inline_outer(entries)).where(F.col("token").isNotNull())
    return exploded.groupBy("token").agg(
        F.sum(F.when(F.col("label") == 1.0, F.col("holds")).otherwise(0)).cast("long").alias("pos_reviews"),
        F.sum(F.when(F.col("label") == 0.0, F.col("holds")).otherwise(0)).cast("long").alias("neg_reviews"),
        F.sum("occ").cast("long").alias("occurrences"))


def review_label_conflicts(spark, data_dir):
    reviews = rv.valid_reviews(_lines(spark, data_dir))
    return (reviews.groupBy("sentence").agg(
        F.count(F.when(F.col("label") == 1.0, 1)).alias("pos_lines"),
        F.count(F.when(F.col("label") == 0.0, 1)).alias("neg_lines"),
        F.min("line_id").alias("first_line_id"))
        .where((F.col("pos_lines") > 0) & (F.col("neg_lines") > 0)))


def hash_bucket_collisions(spark, data_dir):
    """Buckets reached by two or more distinct tokens.  Tokens are made
    distinct before grouping by bucket, so a bucket's group holds each of its
    tokens once."""
    reviews = rv.valid_reviews(_lines(spark, data_dir))
    distinct = (reviews.select(F.explode_outer(tx.tokens("sentence")).alias("token"))
                .where(F.col("token").isNotNull()).distinct())
    return (distinct.withColumn("bucket", tx.hash_bucket("token"))
            .groupBy("bucket").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
            .withColumn("n_tokens", F.size("tokens"))
            .where(F.col("n_tokens") >= 2)
            .select("bucket", "n_tokens", "tokens"))


def svm_reg_sweep(spark, data_dir, regs=SWEEP_REGS):
    """Training objective and test AUROC for several regularisation strengths."""
    reviews = labelled(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        train_rows = reviews.where(F.col("split") == "train")
        test_rows = reviews.where(F.col("split") == "test")
        for reg in regs:
            model = svm.train(train_rows, reg)
            obj = svm.objective(svm.score(model, train_rows), model)
            scored_test = svm.score(model, test_rows)
            c = svm.confusion(scored_test).first()
            rows.append((float(reg), obj, svm.auroc_hard(c["tp"], c["fp"], c["tn"], c["fn"]),
                         svm.auroc_margin(scored_test)))
    finally:
        reviews.unpersist()
    return spark.createDataFrame(
        rows, "reg double, objective double, test_auroc double, test_auroc_margin double")


def sentiment_report(spark, data_dir, out_dir=None):
    """Raw sentences to predictions: returns every evaluated review with its
    prediction; prints the first 100 of them, the areas under the ROC curve and the
    number of rejected lines, and writes the rejected lines, the metrics per scope and
    the weights under ``out_dir`` (by default a new folder)."""
    run = SentimentRun(spark, data_dir)
    out = out_dir or fresh_dir(spark, "sentiment-report")
    rv.review_rejects(_lines(spark, data_dir)).write.parquet(f"{out}/rejected")
    metrics = run.metrics()
    metrics.write.parquet(f"{out}/metrics")
    print(f"{spark.read.parquet(f'{out}/rejected').count()} lines rejected; report: {out}")
    for r in metrics.collect():
        print(f"{r['scope']} reviews: AUROC {r['auroc']} by prediction, {r['auroc_margin']} by margin")
    run.sample().show(SAMPLE_ROWS, truncate=False)
    run.model.weights_frame(spark).write.parquet(f"{out}/model")
    return run.evaluated.select("line_id", "sentence", "label", "prediction", "in_test")


def window_sentiment_share(spark, data_dir):
    """Share of feed posts predicted positive per sliding window.

    The model is trained once on the review lines; the feed stream scores
    each micro-batch's posts with it (hashed exactly like sentences) and
    writes per-pane counts, which are rolled up into windows.
    """
    train_rows = labelled(spark, data_dir).where(F.col("split") == "train")
    model = svm.train(train_rows)

    def pane_sentiment(posts: DataFrame) -> DataFrame:
        scored = svm.score(model, rv.with_features(posts.select("arrived_at", "text"), "text"))
        return (scored.withColumn("pane_us", bucket_us("arrived_at", SLIDE_S))
                .groupBy("pane_us")
                .agg(F.count(F.lit(1)).alias("posts"),
                     F.count(F.when(F.col("prediction") == 1.0, 1)).alias("positive")))

    out = fresh_dir(spark, "sentiment-share")
    parts = stream_partials(spark, table_path(data_dir, "feed_posts"), out, ["pane_sentiment"],
                            extra={"pane_sentiment": pane_sentiment})
    return st.window_sentiment_share(parts["pane_sentiment"])
