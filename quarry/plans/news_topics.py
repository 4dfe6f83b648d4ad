"""News topic clustering: title word vectors, k-means topics and topic names."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import decode_json
from quarry.operators.features import embed_text
from quarry.operators.relational import top_k_per_group
from quarry.session import table

TITLE_SCHEMA = T.StructType([T.StructField("title", T.StringType())])


def news_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(msg_id, title, tokens)`` of every decodable message with a title; tokens are lower-cased words."""
    news = table(spark, data_dir, "newswire").dropDuplicates(["msg_id"])
    titles = news.select("msg_id", decode_json("payload", TITLE_SCHEMA)["title"].alias("title"))
    words = F.filter(F.split(F.lower("title"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    staged = titles.select("msg_id", "title", words.alias("tokens"))
    # Rows are kept by a generator, so the JSON decode is not repeated inside a pushed-down filter.
    keep = F.col("title").isNotNull() & (F.size("tokens") > 0)
    return staged.select(F.inline(F.when(keep, F.array(F.struct("msg_id", "title", "tokens")))))


def nearest_words(word_vectors: DataFrame, centers: list[list[float]], n: int = 5) -> DataFrame:
    """The ``n`` words of highest cosine similarity to each centre (ties by word)."""
    import numpy as np

    unit = np.array(centers, dtype=float)
    norms = np.linalg.norm(unit, axis=1, keepdims=True)
    unit = np.divide(unit, norms, out=np.zeros_like(unit), where=norms > 0)
    center_lit = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in unit])

    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)

    wv = word_vectors.select("word", vector_to_array("vector").alias("wv"))
    sims = F.transform(center_lit, lambda c: F.try_divide(dot(F.col("wv"), c), F.sqrt(dot(F.col("wv"), F.col("wv")))))
    scored = wv.select("word", F.posexplode(sims).alias("topic", "sim")).withColumn("topic", F.col("topic").cast("int"))
    top = top_k_per_group(scored, ["topic"], [F.col("sim").desc(), F.col("word").asc()], n, "_r", spread_on=["word"])
    return top.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("_r", "word"))).alias("_w")).select(
        "topic", F.transform("_w", lambda s: s["word"]).alias("topic_words")
    )


def news_topic_clusters(spark: SparkSession, data_dir: str, k: int = 100, iters: int = 25, words: int = 5, dims: int = 100,
                        seed: int = 42) -> DataFrame:
    """Each titled message with its topic (k-means on mean word vectors) and the topic's five nearest words."""
    titles = news_titles(spark, data_dir).cache()
    w2v, embedded = embed_text(titles, "tokens", dims=dims, seed=seed)
    data = embedded.withColumn("fvec", array_to_vector("vector"))
    n_titles = data.count()
    km = KMeans(featuresCol="fvec", k=max(1, min(k, n_titles)), maxIter=iters, seed=seed, predictionCol="topic").fit(data)
    assigned = km.transform(data).select("msg_id", "title", F.col("topic").cast("int").alias("topic"))
    names = nearest_words(w2v.getVectors(), [list(map(float, c)) for c in km.clusterCenters()], words)
    return assigned.join(F.broadcast(names), "topic", "left").select("msg_id", "title", "topic", "topic_words")
