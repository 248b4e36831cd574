"""Connected components of records linked through shared tokens.

Records (``node``) and the tokens they carry (an e-mail, a user name) form a
bipartite graph.  Each round every token takes the smallest label of its
records, every record takes the smallest label of its tokens, and labels are
then shortcut (a record adopts its label's label), which roughly halves the
remaining distance each round.  All steps are joins and min-aggregates that
aggregate partially before shuffling, so a token shared by a huge number of
records is no hot spot.  Each round's labels are checkpointed to the shared
checkpoint folder, which cuts the lineage and lets a lost executor recover
from the last round instead of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: component is the smallest node id in the component.

    ``nodes`` has a ``node`` column; ``edges`` has ``node`` and ``token``.
    Nodes without edges form components of their own.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    edges = edges.select("node", "token").where(F.col("token").isNotNull()).distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        token_label = (edges.join(labels, "node")
                       .groupBy("token").agg(F.min("label").alias("tl")))
        offered = (edges.join(token_label, "token")
                   .groupBy("node").agg(F.min("tl").alias("offer")))
        stepped = (labels.join(offered, "node", "left")
                   .select("node", F.least("label", F.coalesce("offer", "label")).alias("label")))
        parents = stepped.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        shortcut = (stepped.join(parents, "label", "left")
                    .select("node", F.least("label", F.coalesce("grand", "label")).alias("label"))
                    .checkpoint())
        changed = (shortcut.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = shortcut
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
