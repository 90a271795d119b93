"""Connected components of listings linked by shared reviewers.

Labels propagate listing -> reviewer -> listing: each round a reviewer takes the smallest label
of the listings it reviewed, and each listing the smallest label of its reviewers. Reviewers
act as hubs, so no pairs of listings are ever materialised, and a reviewer with many listings
is reduced by partial aggregation. Each round's labels are checkpointed to the session's
checkpoint folder, which cuts the growing lineage and lets a lost executor be recovered from
the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import store


def connected_listings(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``edges(reviewer_id, listing_id)`` to ``listing_id, component, n_listings``.

    ``component`` is the smallest listing_id of the component in binary string order.
    Stops when a round changes no label; raises if that takes more than ``max_rounds``.
    """
    # The edge list is read every round: store it once so rounds do not recompute its input.
    links = edges.select("reviewer_id", "listing_id").distinct().transform(store)
    labels = links.select("listing_id").distinct().withColumn("label", F.col("listing_id")).transform(store)
    for _ in range(max_rounds):
        hub = links.join(labels, "listing_id").groupBy("reviewer_id").agg(F.min("label").alias("hub"))
        offer = links.join(hub, "reviewer_id").groupBy("listing_id").agg(F.min("hub").alias("offer"))
        nxt = (labels.join(offer, "listing_id", "left")
               .select("listing_id",
                       F.least("label", F.coalesce("offer", "label")).alias("label"),
                       (F.coalesce(F.col("offer"), F.col("label")) < F.col("label")).alias("changed"))
               .transform(store))
        changed = nxt.where("changed").limit(1).count()
        labels = nxt.drop("changed")
        if changed == 0:
            break
    else:
        raise RuntimeError("labels did not converge")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_listings"))
    return labels.join(sizes, "label").select("listing_id", F.col("label").alias("component"), "n_listings")
