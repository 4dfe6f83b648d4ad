"""Top recommendations from the factors of a matrix factorisation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: About how many users, and how many items, one task scores against each other.
BLOCK = 2048


def recommend_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """``(user, position, item, score)``: for each user the ``k`` items of highest score among those not seen.

    ``users`` and ``items`` hold ``id`` and ``features``, whose inner product,
    rounded to six decimals, is the score; ties go to the smaller item.
    ``seen`` holds distinct pairs ``(user, item)``.  Each task scores a block of
    users against a block of items and returns the best ``k`` of every user, so
    that neither side has to fit into one task.
    """
    user_blocks, item_blocks = (-(-max(side.count(), 1) // BLOCK) for side in (users, items))

    def block(id_col: str, blocks: int):
        return F.pmod(F.xxhash64(F.col(id_col).cast("bigint")), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    known = seen.groupBy(F.col("user").cast("bigint").alias("id"), block("item", item_blocks).alias("item_block")).agg(
        F.collect_list(F.col("item").cast("bigint")).alias("seen")
    )
    asked = users.select(
        F.col("id").cast("bigint").alias("id"), "features", block("id", user_blocks).alias("user_block"), every(item_blocks).alias("item_block")
    ).join(known, ["id", "item_block"], "left")
    offered = items.select(
        F.col("id").cast("bigint").alias("id"), "features", block("id", item_blocks).alias("item_block"), every(user_blocks).alias("user_block")
    )

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        right = right.sort_values("id")
        ids = right["id"].to_numpy()
        factors = [np.stack(side["features"]).astype(np.float64) for side in (left, right)]
        scores = np.round(factors[0] @ factors[1].T, 6)
        for row, own in enumerate(left["seen"]):
            if own is not None:
                scores[row, np.searchsorted(ids, own)] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, [-k]] if len(ids) > k else np.full((len(left), 1), -np.inf)
        row, col = np.nonzero((scores >= least) & (scores > -np.inf))
        found = pd.DataFrame({"user": left["id"].to_numpy()[row], "item": ids[col], "score": scores[row, col]})
        return found.sort_values(["score", "item"], ascending=[False, True]).groupby("user").head(k)

    place = ["user_block", "item_block"]
    found = asked.groupBy(*place).cogroup(offered.groupBy(*place)).applyInPandas(best, "user bigint, item bigint, score double")
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select("user", "position", "item", "score")
