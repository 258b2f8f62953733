"""Product recommendations from association rules.

A product's score for a customer is the highest confidence among rules whose antecedent the customer has purchased,
falling back to the product's support across all baskets when no rule applies. Candidates come only from matching
rules and the top best sellers, which avoids a cross join between customers and the full catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.lines import is_customer_sale
from tillhouse.functions.money import safe_divide
from tillhouse.operators.joins import many_to_many_join
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.operators.running import add_row_numbers
from tillhouse.plans.insights.orders import build_baskets, find_frequent_product_pairs
from tillhouse.session import run_concurrently, scale_shuffle_partitions
from tillhouse.sources.storage import materialize

_PURCHASE_KEY = ["customer_id", "stock_code"]


def recommend_products(
    transactions: DataFrame,
    limit: int = 10,
    min_baskets: int = 5,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Return the ``limit`` highest-scoring unpurchased products for each customer.

    A rule requires ``min_baskets`` shared baskets, ``min_confidence``, and a lift above 1. ``because_of`` holds the
    purchased product that triggered the rule, and is null for a best-seller fallback.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    basket_items = build_baskets(transactions)
    with scale_shuffle_partitions(transactions.sparkSession, basket_items.count()):
        purchases, rules, best_sellers = run_concurrently(
            transactions.sparkSession,
            lambda: materialize(
                transactions.filter(is_customer_sale())
                .select(*_PURCHASE_KEY)
                .distinct()
            ),
            lambda: materialize(
                _build_association_rules(basket_items, min_baskets, min_confidence)
            ),
            lambda: materialize(_rank_best_sellers(basket_items)),
        )
        return materialize(_rank_recommendations(purchases, rules, best_sellers, limit))


def _rank_recommendations(
    purchases: DataFrame, rules: DataFrame, best_sellers: DataFrame, limit: int
) -> DataFrame:
    antecedents = purchases.withColumnRenamed("stock_code", "because_of")
    rule_candidates = many_to_many_join(
        antecedents, rules, ["because_of"], spread_by="customer_id"
    )
    scored = (
        rule_candidates.unionByName(
            _get_unpurchased_best_sellers(purchases, best_sellers, limit),
            allowMissingColumns=True,
        )
        .groupBy(*_PURCHASE_KEY)
        .agg(F.max(F.struct("score", "because_of")).alias("best"))
        .join(purchases, _PURCHASE_KEY, "left_anti")
        .select(*_PURCHASE_KEY, "best.*")
    )
    ranked = top_k_per_group(
        scored, ["customer_id"], [F.desc("score"), "stock_code"], limit
    )
    return ranked.select("customer_id", "position", "stock_code", "score", "because_of")


def _build_association_rules(
    basket_items: DataFrame, min_baskets: int, min_confidence: float
) -> DataFrame:
    """Build rules with antecedent ``because_of``, consequent ``stock_code`` and confidence ``score``."""
    pairs = find_frequent_product_pairs(basket_items, min_baskets).filter("lift > 1")
    return pairs.selectExpr(
        """stack(2, stock_code_a, stock_code_b, confidence_a_to_b,
                    stock_code_b, stock_code_a, confidence_b_to_a) AS (because_of, stock_code, score)"""
    ).filter(F.col("score") >= min_confidence)


def _rank_best_sellers(basket_items: DataFrame) -> DataFrame:
    """Return each product's support (share of baskets) as ``score``, with its 1-based ``rank``."""
    ranked = add_row_numbers(
        basket_items.groupBy("item").count(), [F.desc("count"), "item"], "rank"
    )
    support = safe_divide(
        F.col("count"), basket_items.agg(F.count_distinct("basket")).scalar()
    )
    return ranked.select(
        F.col("item").alias("stock_code"), "rank", support.alias("score")
    )


def _get_unpurchased_best_sellers(
    purchases: DataFrame, best_sellers: DataFrame, limit: int
) -> DataFrame:
    """Return each customer's top ``limit`` unpurchased best sellers, regardless of purchase history size.

    For a customer who has purchased ``n`` products, only the top ``n + limit`` ranks need to be checked.
    """
    ranked_purchases = purchases.join(best_sellers, "stock_code").repartition(
        "customer_id"
    )
    purchased_ranks = ranked_purchases.groupBy("customer_id").agg(
        F.collect_list("rank").alias("bought")
    )
    unpurchased_ranks = F.array_except(
        F.sequence(F.lit(1), F.size("bought") + limit), "bought"
    )
    candidate_ranks = materialize(
        purchased_ranks.select(
            "customer_id", F.explode(F.slice(unpurchased_ranks, 1, limit)).alias("rank")
        )
    )
    return candidate_ranks.join(best_sellers, "rank").drop("rank")
