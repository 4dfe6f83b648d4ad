"""Image features and classifiers: images resized to gray pixel vectors,
then a linear SVM (one-vs-rest) and naive Bayes trained and scored."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models
from quarry.operators.sampling import random_split


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """Images under ``path`` (any depth) with Spark's image source; ``label=<n>`` folders become a label column."""
    imgs = spark.read.format("image").option("recursiveFileLookup", "true").load(path)
    label = F.regexp_extract("image.origin", r"label=(\d+)", 1).cast("double")
    return imgs.select(F.col("image.origin").alias("file"), label.alias("label"), "image.height", "image.width",
                       "image.nChannels", "image.data")


def gray_pixels(data: bytes, height: int, width: int, channels: int, to_width: int, to_height: int) -> np.ndarray:
    """Gray values of a picture scaled to the nearest pixels, column by column.  Colours come as blue, green, red."""
    px = np.frombuffer(data, np.uint8).reshape(height, width, channels)
    small = px[np.arange(to_height) * height // to_height][:, np.arange(to_width) * width // to_width]
    if channels >= 3:
        gray = sum((share * small[..., i]).astype(np.int64) for i, share in enumerate((0.07, 0.72, 0.21)))
    else:
        gray = small[..., 0]
    return gray.T.reshape(-1).astype(float)


def image_features(images: DataFrame, width: int, height: int) -> DataFrame:
    """``(file, label, features)``: each picture's ``width * height`` gray values.

    ``images`` holds ``data``, the pixels as bytes, with ``height``, ``width`` and ``nChannels``.
    """

    @F.pandas_udf("array<double>")
    def features(data: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series([gray_pixels(*picture, width, height) for picture in zip(data, h, w, c)], dtype=object)

    return images.select("file", "label", features("data", "height", "width", "nChannels").alias("features"))


def image_classifiers(features: DataFrame, seed: int = 42) -> DataFrame:
    """Accuracy of a one-vs-rest linear SVM and multinomial naive Bayes
    on a seeded 80/20 split."""
    from pyspark.ml.classification import LinearSVC, OneVsRest

    parts = random_split(features, (0.8, 0.2), seed, key="file").cache()
    train, test = parts.where(F.col("part") == "train"), parts.where(F.col("part") == "test")
    svm = OneVsRest(classifier=LinearSVC(maxIter=100, regParam=0.01), featuresCol="fvec", labelCol="label", parallelism=8)
    svm = svm.fit(models.with_vector(train))
    nb = models.naive_bayes(train)
    rows = []
    for name, model in (("linear_svm", svm), ("naive_bayes", nb)):
        scored = model.transform(models.with_vector(test))
        acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        rows.append((name, float(acc) if acc is not None else None))
    return features.sparkSession.createDataFrame(rows, "model string, accuracy double")
