"""Vendor identities: vendor numbers linked through shared (normalized) names.

Renamed vendors and merged accounts show up as several vendor numbers that
share a name somewhere in the extracts.  The links form a bipartite graph
of numbers and normalized names; its connected components are found by
spreading the smallest label: every name takes the smallest label of its
numbers, every number the smallest label of its names, and so does the
number that was its label before.  Each number also takes its label's
label, so distances halve and long chains of renamed vendors need few
rounds.

Each round's labels are checkpointed, so lineage stays short however many
rounds the graph needs.  Labels only ever decrease, so the loop always ends.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.ordering import checkpointed
from vendorlens.functions.columns import OUTER_WHITESPACE, WHITESPACE_CLASS, normalize_name


def vendor_name_edges(sources: Iterable[tuple[DataFrame, str]]) -> tuple[DataFrame, DataFrame]:
    """(vendor number nodes, distinct number-name edges) from (table, number column) pairs.

    Rows are first reduced to distinct (number, delivered name) pairs, which
    partial aggregation shrinks before any shuffle; names are normalised
    only on those few pairs.
    """
    pairs = None
    for df, number_col in sources:
        p = df.where(F.col(number_col).isNotNull()).select(
            F.col(number_col).cast("bigint").alias("num"), F.col("VendorName").alias("raw"))
        pairs = p if pairs is None else pairs.unionByName(p)
    pairs = checkpointed(pairs.distinct())
    nodes = pairs.select("num").distinct()
    edges = (pairs.select("num", normalize_name("raw").alias("name"))
             .where(F.col("name").isNotNull() & (F.col("name") != "")).distinct())
    return nodes, edges


def connected_vendor_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vendor number: group_id (smallest number in its component), group_size, name_count.

    Each round's labels (one row per vendor number) are kept in the
    checkpoint folder.
    """
    edges = checkpointed(edges)
    labels = checkpointed(nodes.select("num", F.col("num").alias("label")))
    while True:
        by_name = (edges.join(labels, "num").groupBy("name")
                   .agg(F.min("label").alias("label")))
        from_names = (edges.join(by_name, "name").groupBy("num")
                      .agg(F.min("label").alias("via")))
        hooked = (labels.join(from_names, "num").where(F.col("via") < F.col("label"))
                  .select(F.col("label").alias("num"), "via"))
        jumped = labels.select("num", F.col("label").alias("at")).join(
            labels.select(F.col("num").alias("at"), F.col("label").alias("via")), "at").select("num", "via")
        least = (from_names.unionByName(hooked).unionByName(jumped)
                 .groupBy("num").agg(F.min("via").alias("via")))
        step = (labels.join(least, "num")
                .select("num", F.least("label", "via").alias("label"),
                        (F.col("via") < F.col("label")).alias("moved")))
        step = checkpointed(step)
        moved = not step.where("moved").isEmpty()
        labels = step.select("num", "label")
        if not moved:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    names = (edges.join(labels, "num").select("label", "name").distinct()
             .groupBy("label").agg(F.count(F.lit(1)).alias("name_count")))
    return (labels.join(sizes, "label").join(names, "label", "left")
            .select(F.col("num").alias("VendorNumber"), F.col("label").alias("group_id"),
                    F.col("group_size").cast("bigint"),
                    F.coalesce("name_count", F.lit(0)).cast("bigint").alias("name_count")))


def vendor_identity_groups(purchases: DataFrame, purchase_prices: DataFrame, sales: DataFrame,
                           vendor_invoice: DataFrame) -> DataFrame:
    """Vendor numbers grouped through shared names across all four raw tables."""
    nodes, edges = vendor_name_edges([(purchases, "VendorNumber"), (purchase_prices, "VendorNumber"),
                                      (sales, "VendorNo"), (vendor_invoice, "VendorNumber")])
    return connected_vendor_groups(nodes, edges)


# DuckDB statement of the same result, used by the tests: components by
# recursive reachability (fine for test-sized graphs).
VENDOR_IDENTITY_GROUPS_SQL = r"""
WITH RECURSIVE raw AS (
  SELECT VendorNumber AS num, VendorName AS name FROM purchases
  UNION ALL SELECT VendorNumber, VendorName FROM purchase_prices
  UNION ALL SELECT VendorNo, VendorName FROM retail_sales
  UNION ALL SELECT VendorNumber, VendorName FROM vendor_invoice),
norm AS (SELECT num, lower(regexp_replace(regexp_replace(name, '__OUTER__', '', 'g'),
                                           '__CLASS__+', ' ', 'g')) AS name
         FROM raw WHERE num IS NOT NULL),
nodes AS (SELECT DISTINCT num FROM norm),
edges AS (SELECT DISTINCT num, name FROM norm WHERE name IS NOT NULL AND name <> ''),
reach(num, other) AS (
  SELECT num, num FROM nodes
  UNION
  SELECT r.num, e2.num FROM reach r JOIN edges e1 ON e1.num = r.other
  JOIN edges e2 ON e2.name = e1.name),
comp AS (SELECT num, min(other) AS group_id FROM reach GROUP BY num),
sizes AS (SELECT group_id, count(*) AS group_size FROM comp GROUP BY group_id),
names AS (SELECT c.group_id, count(DISTINCT e.name) AS name_count
          FROM comp c JOIN edges e ON e.num = c.num GROUP BY c.group_id)
SELECT c.num AS VendorNumber, c.group_id, CAST(s.group_size AS BIGINT) AS group_size,
       CAST(coalesce(n.name_count, 0) AS BIGINT) AS name_count
FROM comp c JOIN sizes s USING (group_id) LEFT JOIN names n USING (group_id)"""
VENDOR_IDENTITY_GROUPS_SQL = (VENDOR_IDENTITY_GROUPS_SQL.replace("__OUTER__", OUTER_WHITESPACE)
                              .replace("__CLASS__", WHITESPACE_CLASS))
