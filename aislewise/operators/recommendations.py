"""Generate product recommendations and their reasoning from customer interests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions import strict_json
from aislewise.functions.aggregates import collect_ranked_list
from aislewise.functions.text import empty_to_null, strip_space
from aislewise.operators.events import filled
from aislewise.operators.generation import TextGenerator
from aislewise.operators.retrieval import (
    MATCH_COLUMNS,
    SYNCED_COLUMNS,
    TOP_PRODUCTS,
    ProductIndex,
    collect_product_lists,
    with_products,
)
from aislewise.sources.scratch import materialize

# Default categories for customers without interests, and the suffix appended to every search query.
COLD_START_CATEGORIES = ("Denim", "Tops")
QUERY_SUFFIX = " style recommendations"

# The fields of each product in a recommendation document.
DOCUMENT_FIELDS = ("product_id", *SYNCED_COLUMNS, "reasoning")


def build_interest_queries(customers: DataFrame, interests: DataFrame) -> DataFrame:
    """Build the catalog search ``query_text`` for each customer. ``customers`` must already be deduplicated."""
    ranked_categories = (
        filled(interests, "category")
        .groupBy("customer_id")
        .agg(collect_ranked_list("category")["category"].alias("categories"))
    )
    query_terms = F.array_join(
        F.coalesce("categories", F.lit(list(COLD_START_CATEGORIES))), " "
    )
    joined = customers.select("customer_id").join(
        ranked_categories, "customer_id", "left"
    )
    return joined.select(
        "customer_id", F.concat(query_terms, F.lit(QUERY_SUFFIX)).alias("query_text")
    )


def recommend(
    customers: DataFrame,
    interests: DataFrame,
    index: ProductIndex,
    generator: TextGenerator | None = None,
    k: int = TOP_PRODUCTS,
) -> DataFrame:
    """Return one row per customer with ``query_text``, the ``products`` list and the JSON ``document`` for the portal.

    Search and reason generation run once per distinct query, so expensive ``generator`` calls do not scale
    with the number of customers. When a generator is given, each product's ``reasoned_by`` is ``model``, or
    ``stock`` if the model returned nothing and the fallback was used. Previously purchased products remain eligible.
    """
    queries = materialize(build_interest_queries(customers, interests))
    matches = index.search(queries, k, answer_all=True)
    fields = DOCUMENT_FIELDS
    if generator:
        matches = _with_model_reasons(matches, generator)
        fields = (*fields, "reasoned_by")
    else:
        matches = matches.withColumn("reasoning", _fallback_reason())
    product_lists = collect_product_lists(matches).withColumn(
        "document", _render_response_json(fields)
    )
    # An empty catalog produces no product lists, but every customer still gets a document.
    return with_products(queries, product_lists).withColumn(
        "document", F.coalesce("document", _render_response_json(fields))
    )


def compare_recommendations(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Compare two ``recommend`` results, returning each current product with its previous query text and rank."""
    previous_lists = previous.select(
        "customer_id",
        F.col("query_text").alias("previous_query_text"),
        F.col("products.product_id").alias("listed"),
    )
    # Prune the reasoning text before the join: it makes up most of each list's size and Spark would not prune it.
    current_lists = current.select(
        "customer_id",
        "query_text",
        select_struct_fields("products", "rank", *MATCH_COLUMNS).alias("products"),
    )
    previous_rank = F.nullif(
        F.array_position("listed", F.col("product_id")), F.lit(0)
    ).cast("int")
    return (
        current_lists.join(previous_lists, "customer_id", "left")
        .select(
            "customer_id",
            "query_text",
            "previous_query_text",
            "listed",
            F.inline("products"),
        )
        .select(
            "customer_id",
            "rank",
            "query_text",
            *MATCH_COLUMNS,
            "previous_query_text",
            previous_rank.alias("previous_rank")
        )
    )


def _with_model_reasons(matches: DataFrame, generator: TextGenerator) -> DataFrame:
    prompt = F.format_string(
        "In one sentence, tell a shopper who asked for '%s' why this product suits them: %s",
        "query_text",
        strict_json.to_json(F.struct(*SYNCED_COLUMNS)),
    )
    model_reason = empty_to_null(strip_space("reasoning"))
    reason_source = F.when(model_reason.isNull(), "stock").otherwise("model")
    with_responses = matches.withColumn("reasoning", generator.answer(prompt))
    return with_responses.withColumns(
        {
            "reasoning": F.coalesce(model_reason, _fallback_reason()),
            "reasoned_by": reason_source,
        }
    )


def _fallback_reason() -> Column:
    return F.concat(
        F.coalesce("name", F.lit("This piece")),
        F.lit(" is a close match for "),
        _query_topics(),
        F.lit("."),
    )


def fallback_summary() -> Column:
    """Return the default recommendation summary, used when no language model supplies one."""
    return F.concat(
        F.lit("These are the pieces in our catalog that come closest to "),
        _query_topics(),
        F.lit("."),
    )


def _query_topics() -> Column:
    return F.left("query_text", F.length("query_text") - len(QUERY_SUFFIX))


def select_struct_fields(records: Column | str, *fields: str) -> Column:
    """Select ``fields`` from each struct in an array column."""
    return F.transform(
        records, lambda record: F.struct(*(record[name].alias(name) for name in fields))
    )


def _render_response_json(fields: Sequence[str]) -> Column:
    products = select_struct_fields("products", *fields).alias("recommended_products")
    return strict_json.to_json(
        F.struct(products, fallback_summary().alias("reasoning"))
    )
