"""What customers buy together, and what each is likely to buy next.

Customers who bought the same products are counted as one basket first. Pairs are then built
once per different basket, so a common basket costs no more than a rare one, and a basket is
never longer than the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.session import saved


def customer_baskets(clean: DataFrame) -> DataFrame:
    """``customer_full_name`` and ``basket``, the sorted different products the customer bought."""
    bought = clean.filter(F.col("customer_full_name").isNotNull() & F.col("product_name").isNotNull())
    return (bought.select("customer_full_name", "product_name").distinct()
            .groupBy("customer_full_name").agg(F.sort_array(F.collect_list("product_name")).alias("basket")))


def pair_counts(baskets: DataFrame) -> tuple[DataFrame, int]:
    """Common buyers of every two products with any, product pairs in both orders, and all customers.

    ``baskets`` has ``basket`` and ``customers``, how many have it.
    """
    one = baskets.select("basket", "customers", F.explode("basket").alias("product_a"))
    both = (one.select("product_a", F.explode("basket").alias("product_b"), "customers")
            .groupBy("product_a", "product_b").agg(F.sum("customers").alias("buyers_both")))
    both = saved(both, "common-buyers")
    alone = both.filter("product_a = product_b")
    pairs = (both.filter("product_a != product_b")
             .join(alone.select("product_a", F.col("buyers_both").alias("buyers_a")), "product_a")
             .join(alone.select("product_b", F.col("buyers_both").alias("buyers_b")), "product_b"))
    return pairs, baskets.agg(F.sum("customers")).first()[0] or 0


def bought_together_frame(clean: DataFrame) -> DataFrame:
    """Every two products with a common buyer: their buyers, the common ones and the lift.

    The lift is how many times more customers bought both than if the purchases were unrelated.
    """
    baskets = saved(customer_baskets(clean).groupBy("basket").agg(F.count(F.lit(1)).alias("customers")), "baskets")
    pairs, customers = pair_counts(baskets)
    lift = (F.col("buyers_both").cast("double") * customers) / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return (pairs.filter("product_a < product_b")
            .select("product_a", "product_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift"))
            .orderBy("product_a", "product_b"))


def recommendations_frame(clean: DataFrame, n: int = 3, related: int = 20) -> DataFrame:
    """The ``n`` products each customer has not bought but most likely will, best first.

    Each product suggests the ``related`` products that the largest share of its buyers also
    bought. A suggestion's score is the mean of these shares over the products the customer has,
    0 where one does not suggest it. Ties go to the product with more buyers, then to the smaller
    name. Customers whose products suggest nothing new have no row.
    """
    owners = saved(customer_baskets(clean), "customer-baskets")
    baskets = saved(owners.groupBy("basket").agg(F.count(F.lit(1)).alias("customers"))
                    .withColumn("basket_no", F.monotonically_increasing_id()), "baskets")
    pairs, _ = pair_counts(baskets)
    closest = Window.partitionBy("product_a").orderBy(F.desc("share"), F.desc("buyers_b"), "product_b")
    # saved, so that Spark sees that these few rows are the ones to send out, not the baskets
    suggested = saved(pairs.withColumn("share", F.col("buyers_both") / F.col("buyers_a"))
                      .withColumn("place", F.row_number().over(closest)).filter(F.col("place") <= related)
                      .select("product_a", "product_b", "buyers_b", "share"), "suggestions")
    likely = (baskets.select("basket_no", "basket", F.explode("basket").alias("product_a"))
              .join(suggested, "product_a").filter(~F.array_contains("basket", F.col("product_b")))
              .select("basket_no", "product_b", "buyers_b", (F.col("share") / F.size("basket")).alias("share"))
              .groupBy("basket_no", "product_b", "buyers_b").agg(F.round(F.sum("share"), 9).alias("score")))
    best = Window.partitionBy("basket_no").orderBy(F.desc("score"), F.desc("buyers_b"), "product_b")
    ranked = likely.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= n)
    # baskets are few bytes on disk but large in memory: joined by sorting, they need no room on the driver
    of_basket = ranked.join(baskets.hint("merge"), "basket_no").select("basket", "position", "product_b", "score")
    return (owners.join(of_basket.hint("merge"), "basket")
            .select("customer_full_name", "position", F.col("product_b").alias("product_name"), "score"))
