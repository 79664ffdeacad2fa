"""Geo jobs over ``<data_dir>/geo_lines.parquet``: line parsing with
quarantine, k-means clustering of post coordinates and per-cluster reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions.time import to_ts
from postlens.operators import classification as svm
from postlens.operators import clustering as cl
from postlens.operators import geo
from postlens.operators import reviews as rv
from postlens.operators.feed_stats import top_k
from postlens.operators.ranking import global_rank, rank_by_ranges
from postlens.session import fresh_dir, written
from postlens.sources.tables import read_lines, table_path


SHIFT_MS = 30 * 60 * 1000
# End of the year 9999, the last that timestamps hold.
LAST_MS = 253_402_300_800_000


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "geo_lines"))


def geo_point_ingest(spark, data_dir, rejected_dir=None):
    """Lines that hold a point; the others are written to a table of their own."""
    written(geo.geo_non_points(_lines(spark, data_dir)), "geo-non-points", rejected_dir)
    return geo.geo_points(_lines(spark, data_dir))


def geo_message_ingest(spark, data_dir):
    return geo.geo_message_ingest(_lines(spark, data_dir))


def geo_line_parse(spark, data_dir, rejected_dir=None):
    """Fully parsed lines; invalid ones go to the quarantine table."""
    geo_rejects(spark, data_dir, rejected_dir)
    return geo.geo_line_parse(_lines(spark, data_dir))


def geo_rejects(spark, data_dir, rejected_dir=None):
    """The quarantine table of invalid lines, as written."""
    return written(geo.geo_rejects(_lines(spark, data_dir)), "geo-rejects", rejected_dir)


def geo_out_of_range(spark, data_dir):
    return geo.geo_out_of_range(_lines(spark, data_dir))


def text_line_scan(spark, data_dir):
    """Both raw line tables, one row per line with its position in its source."""
    def scan(name: str, source: str) -> DataFrame:
        return read_lines(spark, table_path(data_dir, name)).select(
            F.lit(source).alias("source"), "line_id", tx.drop_one_cr("line").alias("line"))
    both = scan("geo_lines", "geo").unionByName(scan("review_lines", "review"))
    return (rank_by_ranges(both, "line_id", "line_pos", group=["source"])
            .select("source", "line_id", "line_pos", "line"))


# ----------------------------------------------------------------- clusters

class GeoClustering:
    """Parsed lines, the clustering and the assigned points of one run.

    ``model_dir`` names a saved model to assign points with.  Without one a model is
    fitted and saved in a new folder, which ``model_dir`` then names and which is printed."""

    def __init__(self, spark: SparkSession, data_dir: str, k: int = cl.K, model_dir: str | None = None):
        self.spark = spark
        self.lines = geo.parsed_lines(_lines(spark, data_dir))
        self.points = (self.lines.where("is_point")
                       .withColumn("x", F.col("px")).withColumn("y", F.col("py")))
        self.model_dir = model_dir or fresh_dir(spark, "kmeans-model")
        if not model_dir:
            cl.fit_clusters(self.points, k).save(spark, self.model_dir)
            print(f"k-means model: {self.model_dir}")
        self.clusters = cl.load_clusters(spark, self.model_dir)
        self.assigned = self.clusters.assign(self.points)

    def centres(self) -> DataFrame:
        sizes = cl.cluster_sizes(self.assigned)
        return (self.clusters.centres_frame(self.spark).join(sizes, "cluster", "left")
                .select("cluster", "x", "y", F.coalesce("size", F.lit(0)).alias("size")))


def kmeans_centers(spark, data_dir):
    return GeoClustering(spark, data_dir).centres()


def kmeans_assign(spark, data_dir, model_dir=None):
    return GeoClustering(spark, data_dir, model_dir=model_dir).assigned.select("line_id", "x", "y", "cluster", "dist2")


def kmeans_cost(spark, data_dir, model_dir=None):
    return cl.cost(GeoClustering(spark, data_dir, model_dir=model_dir).assigned)


def message_cluster_pairs(spark, data_dir, model_dir=None):
    return GeoClustering(spark, data_dir, model_dir=model_dir).assigned.select("line_id", "last_field", "cluster")


def posts_by_cluster(spark, data_dir, model_dir=None):
    assigned = GeoClustering(spark, data_dir, model_dir=model_dir).assigned.select("cluster", "line_id", "last_field")
    return (global_rank(assigned, ["cluster", "line_id"])
            .select("rank", "cluster", "line_id", "last_field"))


def cluster_profile(spark, data_dir, model_dir=None):
    """Per cluster: points, fully parsed points and their spam flags,
    distinct users and truncated mean UTF-16 message length."""
    a = GeoClustering(spark, data_dir, model_dir=model_dir).assigned
    parsed = F.col("reason").isNull()
    return (a.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(parsed, 1)).alias("parsed"),
        F.count(F.when(parsed & (F.col("spam") == 1), 1)).alias("spam"),
        F.count(F.when(parsed & (F.col("spam") == 0), 1)).alias("not_spam"),
        F.count(F.when(parsed & F.col("spam").isNull(), 1)).alias("unflagged"),
        F.count_distinct(F.when(parsed, F.col("user_id"))).alias("users"),
        F.floor(F.sum(F.when(parsed, tx.n_chars("message")).cast("long"))
                / F.count(F.when(parsed, 1))).cast("long").alias("avg_chars")))


def cluster_hashtags(spark, data_dir, model_dir=None):
    """The ten most used hashtags in the fully parsed messages of each cluster."""
    a = GeoClustering(spark, data_dir, model_dir=model_dir).assigned.where(F.col("reason").isNull())
    counts = (a.select("cluster", F.explode(tx.tag_keys(tx.tokens("message"))).alias("tag"))
              .groupBy("cluster", "tag").agg(F.count(F.lit(1)).alias("n")))
    return (top_k(counts, ["cluster"], [F.desc("n"), F.asc("tag")])
            .select("cluster", "rank", "tag", "n"))


def cluster_shift_per_window(spark, data_dir, model_dir=None):
    """Share of points per cluster in each half hour of the lines' own timestamps."""
    assigned = GeoClustering(spark, data_dir, model_dir=model_dir).assigned
    timed = assigned.where(F.col("reason").isNull() & (F.col("ts_ms") < LAST_MS))
    per_cluster = F.array(*[F.count_if(F.col("cluster") == i) for i in range(cl.K)])
    windows = timed.groupBy((F.col("ts_ms") - F.col("ts_ms") % SHIFT_MS).alias("ms")).agg(
        F.count(F.lit(1)).alias("window_points"), per_cluster.alias("per"))
    return windows.select("ms", "window_points", F.posexplode("per").alias("cluster", "points")).select(
        to_ts(F.col("ms") * 1000).alias("window_start"), to_ts((F.col("ms") + SHIFT_MS) * 1000).alias("window_end"),
        "cluster", "points", "window_points", (F.col("points") / F.col("window_points")).alias("share"))


def kmeans_k_sweep(spark, data_dir, ks=range(2, 9)):
    """Cost and smallest cluster of a k-means fit for each k."""
    fits = cl.fit_many(geo.geo_points(_lines(spark, data_dir)), list(ks))
    return spark.createDataFrame([(k, fits[k].cost, fits[k].smallest) for k in ks],
                                 "k int, cost double, smallest_size bigint")


def spam_flag_fill(spark, data_dir, model_dir=None):
    """Predicted spam flag of the valid lines that carry none.

    The model learns from the flagged lines' messages once and is saved; ``model_dir``
    names a saved one to use instead.  Its quality on flagged lines that it did not
    learn from is printed."""
    lines = geo.geo_line_parse(_lines(spark, data_dir)).select("line_id", "message", F.col("spam").cast("double").alias("label"))
    posts = rv.with_features(lines, "message").withColumn("split", rv.split_of("line_id"))
    flagged = posts.where(F.col("label").isNotNull())
    if not model_dir:
        model_dir = fresh_dir(spark, "spam-model")
        svm.train(flagged.where("split = 'train'")).save(spark, model_dir)
        print(f"spam model: {model_dir}")
    model = svm.load_model(spark, model_dir)
    tested = svm.score(model, flagged.where("split = 'test'")).select("label", "margin", "prediction").persist()
    c = svm.confusion(tested).first()
    print(f"spam flags, test lines: AUROC {svm.auroc_hard(c['tp'], c['fp'], c['tn'], c['fn'])} by flag, "
          f"{svm.auroc_margin(tested)} by margin")
    tested.unpersist()
    return svm.score(model, posts.where(F.col("label").isNull())).select(
        "line_id", "message", "margin", F.col("prediction").cast("int").alias("predicted_spam"))


def geo_cluster_report(spark, data_dir, out_dir=None):
    """Raw lines to clusters: every point's message with its cluster, sorted
    by cluster then line id.  Also writes the rejected lines, the centres
    with sizes and the total cost under ``out_dir`` (by default a new folder), and
    prints the number of rejected lines, the cost and the folder."""
    run = GeoClustering(spark, data_dir)
    out = out_dir or fresh_dir(spark, "geo-cluster-report")
    geo.geo_non_points(_lines(spark, data_dir)).write.parquet(f"{out}/rejected")
    run.centres().write.parquet(f"{out}/centres")
    cl.cost(run.assigned).write.parquet(f"{out}/cost")
    total = spark.read.parquet(f"{out}/cost").first()
    print(f"{spark.read.parquet(f'{out}/rejected').count()} lines rejected; {total['points']} points in "
          f"{run.clusters.k} clusters, cost {total['cost']}; report: {out}")
    listing = global_rank(run.assigned.select("line_id", "last_field", "cluster"),
                          ["cluster", "line_id"])
    return listing.select("line_id", "last_field", "cluster", "rank")
