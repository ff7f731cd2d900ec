"""Segments of vendors that are alike in sales, profitability and stock turnover.

Vendors are points with three standardized features.  Rounds of assigning
each point to its nearest centre and moving each centre to the mean of its
points go on until the centres rest.  A round is one aggregation over the
vendors; only the centres, one row per segment, reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.ordering import checkpointed

FEATURES = ("f_sales", "f_margin", "f_turnover")
# Centres rest when none moves further.  A vendor can then be nearer to another
# segment's centre than to its own by twice this at most.
AT_REST = 0.0004

Centre = tuple[float, float, float]


def _standardized(vendors: DataFrame) -> DataFrame:
    """The vendors with their features: minus the mean, by the standard deviation; 0 if all are equal."""
    values = dict(zip(FEATURES, (F.log("TotalSalesDollars"), F.col("ProfitMargin"), F.col("StockTurnover"))))
    stats = vendors.agg(*[f(v).alias(f"{name}_{kind}") for name, v in values.items() for kind, f in (
        ("mean", F.avg), ("spread", F.stddev_pop), ("least", F.min), ("most", F.max))]).first()
    return vendors.withColumns({
        name: (v - stats[f"{name}_mean"]) / stats[f"{name}_spread"]
        if stats[f"{name}_spread"] and stats[f"{name}_least"] < stats[f"{name}_most"] else F.lit(0.0)
        for name, v in values.items()})


def _distance(centre: Centre) -> Column:
    return F.sqrt(sum((F.col(f) - F.lit(c)) ** 2 for f, c in zip(FEATURES, centre)))


def _nearest(centres: Sequence[Centre]) -> Column:
    """(distance, number) of the nearest centre, the lower number of equally near ones."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i).alias("number"))
                                 for i, c in enumerate(centres)]))


def _farthest(points: DataFrame, centres: Sequence[Centre]) -> Centre | None:
    """The point farthest from its nearest centre, or None if all lie on centres."""
    far = points.select(F.struct(_nearest(centres)["distance"].alias("distance"), *FEATURES).alias("p")).agg(
        F.max("p").alias("p")).first()["p"]
    return tuple(far[f] for f in FEATURES) if far["distance"] > 0 else None


def _centres(points: DataFrame, k: int) -> list[Centre]:
    """Resting centres of ``k`` segments, or of as many as there are different points."""
    first = points.agg(F.max(F.struct(*FEATURES)).alias("p")).first()["p"]
    if first is None:
        return []
    centres = [tuple(first)]
    while len(centres) < k and (far := _farthest(points, centres)):
        centres.append(far)
    while True:
        rows = (points.groupBy(_nearest(centres)["number"].alias("number"))
                .agg(*[F.avg(f).alias(f) for f in FEATURES]).collect())
        moved = {r["number"]: tuple(r[f] for f in FEATURES) for r in rows}
        if len(moved) < len(centres):
            # A centre lost all its points: it begins anew at the point that fits worst.
            centres = list(moved.values())
            centres.append(_farthest(points, centres))
            continue
        moved = [moved[i] for i in range(len(centres))]
        far = max(sum((a - b) ** 2 for a, b in zip(*pair)) for pair in zip(centres, moved)) ** 0.5
        if far <= AT_REST:
            return centres
        centres = moved


def vendor_segments(vendors: DataFrame, k: int = 4) -> DataFrame:
    """Split the selling vendors of a vendor rollup into ``k`` segments, none of them empty.

    With fewer than ``k`` different vendors, each different one is a segment.
    Segments are numbered by descending mean sales.  ``distance`` is that of
    the vendor's features to the mean of its segment.  No vendor is nearer to
    another segment's mean than to its own, to within 0.001.
    """
    points = checkpointed(_standardized(checkpointed(
        vendors.where(F.col("TotalSalesDollars") > 0)
        .select("VendorNumber", "VendorName", "TotalSalesDollars", "ProfitMargin", "StockTurnover"))))
    centres = _centres(points, k)
    number = _nearest(centres)["number"] if centres else F.lit(0)
    placed = points.withColumn("number", number)
    found = sorted(placed.groupBy("number").agg(F.avg("TotalSalesDollars").alias("sales"), F.count("*").alias("size"),
                                                *[F.avg(f).alias(f) for f in FEATURES]).collect(),
                   key=lambda r: (-r["sales"], r["number"]))
    segments = F.lit(None).cast("struct<segment: int, size: bigint, distance: double>")
    for segment, r in enumerate(found, 1):
        segments = F.when(F.col("number") == r["number"], F.struct(
            F.lit(segment).alias("segment"), F.lit(r["size"]).cast("bigint").alias("size"),
            _distance(tuple(r[f] for f in FEATURES)).alias("distance"))).otherwise(segments)
    return placed.withColumn("s", segments).select(
        "VendorNumber", "VendorName", "TotalSalesDollars", "ProfitMargin", "StockTurnover",
        F.col("s.segment").alias("segment"), F.col("s.size").alias("segment_size"), F.col("s.distance").alias("distance"))
