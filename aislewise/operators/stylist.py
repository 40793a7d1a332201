"""Rerank and explain each customer's recommendations with a language model."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions import strict_json
from aislewise.functions.aggregates import collect_ranked_list
from aislewise.functions.text import empty_to_null
from aislewise.operators.generation import TextGenerator
from aislewise.operators.recommendations import select_struct_fields, fallback_summary
from aislewise.operators.retrieval import MATCH_COLUMNS, TOP_PRODUCTS

INSTRUCTIONS = (
    "Act as the stylist of a clothing shop. From the candidates below choose the {k} that suit this "
    "customer best, best first, and tie each to what the customer browses or has bought. Answer with one "
    'JSON object and nothing else: "recommended_products" lists objects with "product_id" and "reasoning", '
    'and "reasoning" sums up the choice.\n\n'
)

_INTEREST_FIELDS = ("category", "intent_score", "rank")
_PURCHASE_FIELDS = ("product_id", "name", "category", "total_amount", "purchase_date")
_ANSWER_SCHEMA = "recommended_products array<struct<product_id: string, reasoning: string>>, reasoning string"


def with_context(
    recommendations: DataFrame, interests: DataFrame, latest_purchases: DataFrame
) -> DataFrame:
    """Add each customer's ``interests`` and ``purchases`` arrays, and a ``prompt`` listing them with the candidates.

    The prompt identifies the customer by id only. Each array is serialized as one line of JSON under its heading.
    """
    context = recommendations
    for name, df, fields in (
        ("interests", interests, _INTEREST_FIELDS),
        ("purchases", latest_purchases, _PURCHASE_FIELDS),
    ):
        detail_fields = [field for field in fields if field != "rank"]
        ranked_lists = df.groupBy("customer_id").agg(
            collect_ranked_list(*detail_fields).alias(name)
        )
        context = context.join(ranked_lists, "customer_id", "left").withColumn(
            name, F.coalesce(name, F.array())
        )

    prompt = F.format_string(
        "Customer: %s\n\nInterests:\n%s\n\nPurchases:\n%s\n\nCandidates:\n%s",
        "customer_id",
        strict_json.to_json(select_struct_fields("interests", *_INTEREST_FIELDS)),
        strict_json.to_json(select_struct_fields("purchases", *_PURCHASE_FIELDS)),
        strict_json.to_json(select_struct_fields("products", *MATCH_COLUMNS)),
    )
    return context.withColumn("prompt", prompt)


def describe_context(context: DataFrame) -> DataFrame:
    """Return each customer's prompt with its inputs formatted as plain text."""
    return context.select(
        "customer_id",
        F.array_join("interests.category", "|", "null").alias("interest_categories"),
        F.array_join("purchases.product_id", "|").alias("purchase_product_ids"),
        F.array_join("products.product_id", "|").alias("candidate_product_ids"),
        "prompt",
    )


def generate_stylist_answers(
    context: DataFrame, generator: TextGenerator, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each customer's candidates with the model's raw ``answer``."""
    answer = generator.answer(F.concat(F.lit(INSTRUCTIONS.format(k=k)), "prompt"))
    return context.select(
        "customer_id", "query_text", "products", answer.alias("answer")
    )


def parse_stylist_answers(answers: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return one row per customer and selected product, using only the model's ranking and reasoning.

    Products that were not candidates are ignored, and names and prices always come from the catalog. If
    the answer has too few products or is malformed, the list is padded with the top remaining candidates,
    with ``chosen_by`` set to ``search`` rather than ``model``.
    """
    # Models often wrap their JSON in prose or code fences.
    parsed_answer = F.from_json(
        F.regexp_extract("answer", r"(?s)\A[^{]*+(\{.*\})", 1), _ANSWER_SCHEMA
    )
    model_products = F.col("reply.recommended_products")

    def get_model_rank(product: Column) -> Column:
        return F.coalesce(
            F.array_position(model_products["product_id"], product["product_id"]).cast(
                "int"
            ),
            F.lit(0),
        )

    def build_ranked_candidate(product: Column, model_rank: Column) -> Column:
        model_reasoning = empty_to_null(
            F.trim(F.get(model_products, model_rank - 1)["reasoning"])
        )
        return F.struct(
            (model_rank == 0).alias("passed_over"),
            model_rank.alias("place"),
            product.withField(
                "reasoning", F.coalesce(model_reasoning, product["reasoning"])
            ).alias("product"),
        )

    summary = F.coalesce(empty_to_null(F.trim("reply.reasoning")), fallback_summary())
    top_candidates = F.slice(
        F.sort_array(
            F.zip_with(
                "products",
                F.transform("products", get_model_rank),
                build_ranked_candidate,
            )
        ),
        1,
        k,
    )
    return (
        # Parse inside a generator expression so the optimizer does not re-parse the answer for each reference.
        answers.withColumn("reply", F.explode(F.array(parsed_answer)))
        .select(
            "customer_id",
            summary.alias("summary"),
            F.posexplode(top_candidates).alias("position", "choice"),
        )
        .select(
            "customer_id",
            (F.col("position") + 1).alias("rank"),
            *(f"choice.product.{name}" for name in (*MATCH_COLUMNS, "reasoning")),
            "summary",
            F.when(F.col("choice.passed_over"), "search")
            .otherwise("model")
            .alias("chosen_by"),
        )
    )


def _generate_rule_based_answer(prompt: str) -> str:
    interests, purchases, candidates = (
        json.loads(line) for line in prompt.split("\n")[-7::3]
    )
    browsed_categories = [
        interest["category"] for interest in interests if interest["category"]
    ]
    purchased_ids = {purchase["product_id"] for purchase in purchases}
    latest_purchase_name = next(
        (purchase["name"] for purchase in purchases if purchase["name"]), None
    )

    def build_reasoning(product: dict) -> str:
        if product["product_id"] in purchased_ids:
            return "You liked this one enough to buy it before."
        if product["category"] in browsed_categories:
            return f"You have been looking at {product['category']} this week."
        return (
            f"It would go well with your {latest_purchase_name}."
            if latest_purchase_name
            else "A good place to start."
        )

    candidates.sort(
        key=lambda product: (
            product["product_id"] in purchased_ids,
            product["category"] not in browsed_categories,
        )
    )
    recommendations = [
        {"product_id": product["product_id"], "reasoning": build_reasoning(product)}
        for product in candidates
    ]
    summary = (
        f"Chosen for your interest in {' and '.join(browsed_categories)}."
        if browsed_categories
        else "Some of our staples."
    )
    return json.dumps({"recommended_products": recommendations, "reasoning": summary})


# Rule-based generator for dry runs without a model. Ranks unpurchased products first, then prefers browsed categories.
RULE_BASED_STYLIST = TextGenerator(
    lambda: lambda prompts: [_generate_rule_based_answer(prompt) for prompt in prompts]
)
