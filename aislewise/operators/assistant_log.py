"""Parse and audit the shopping assistant's request and response logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.joins import lookup, union_all
from aislewise.functions import strict_json
from aislewise.functions.text import strip_space
from aislewise.operators.retrieval import TOP_PRODUCTS
from aislewise.sources.scratch import materialize

# Role and content are typed as variants so that numbers are not coerced to strings.
REQUEST_SCHEMA = "struct<input: array<struct<role: variant, content: variant>>>"

_HTTP_OK = 200


def parse_requests(calls: DataFrame) -> DataFrame:
    """Extract ``customer_id`` from each distinct call's first user message, stripping surrounding whitespace.

    The id is an empty string if there is no user message, and null if the request is malformed.
    """

    def parse_message(message: Column) -> Column:
        return F.struct(
            *(
                strict_json.get_string(message[field], "$").alias(field)
                for field in ("role", "content")
            )
        )

    messages = F.transform(
        strict_json.parse_json("request_body").try_cast(REQUEST_SCHEMA)["input"],
        parse_message,
    )
    is_valid = F.forall(
        "messages",
        lambda message: message["role"].isNotNull() & message["content"].isNotNull(),
    )
    first_user_message = F.get(
        F.filter("messages", lambda message: message["role"] == "user"), 0
    )["content"]
    customer_id = F.when(
        is_valid, F.coalesce(strip_space(first_user_message), F.lit(""))
    )
    requests = calls.select("call_id", "request_body").distinct()
    return requests.withColumn("messages", messages).select(
        "call_id", customer_id.alias("customer_id")
    )


def build_responses(requests: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Join each parsed request to its customer's products and response document; null for malformed requests."""
    return lookup(requests, recommendations, "customer_id").select(
        "call_id",
        F.col("customer_id").isNotNull().alias("answered"),
        "customer_id",
        "query_text",
        F.array_join("products.product_id", "|").alias("product_ids"),
        F.col("document").alias("response_text"),
    )


def parse_recommendations(calls: DataFrame) -> DataFrame:
    """Return one row per recommended product in each response text of each distinct successful call.

    A text with no products yields one row with ``item_no`` 0. If the text is not a JSON object, that row
    preserves it in ``raw_text``. A field with the wrong JSON type becomes null without affecting other fields.
    """

    def extract_texts(output: Column) -> Column:
        parts = F.coalesce(strict_json.get_array(output, "$.content"), F.array())
        return F.transform(parts, lambda part: strict_json.get_string(part, "$.text"))

    outputs = strict_json.get_array(strict_json.parse_json("response_body"), "$.output")
    texts = F.filter(
        F.flatten(F.transform(outputs, extract_texts)), lambda text: text != ""
    )
    responses = (
        _filter_successful_calls(calls)
        .select("call_id", "response_body")
        .distinct()
        .select("call_id", F.posexplode(texts).alias("position", "text"))
        .withColumn("answer", strict_json.parse_json("text"))
        .select(
            "call_id",
            (F.col("position") + 1).alias("text_no"),
            strict_json.get_array("answer", "$.recommended_products").alias("items"),
            strict_json.get_string("answer", "$.reasoning").alias("summary"),
            F.when(~strict_json.is_object(F.col("answer")), F.col("text")).alias(
                "raw_text"
            ),
        )
    )
    return responses.select(
        "*", F.posexplode_outer("items").alias("position", "item")
    ).select(
        "call_id",
        "text_no",
        F.coalesce(F.col("position") + 1, F.lit(0)).alias("item_no"),
        *(
            strict_json.get_string("item", f"$.{name}").alias(name)
            for name in ("product_id", "name", "category")
        ),
        strict_json.get_number("item", "$.price").alias("price"),
        strict_json.get_string("item", "$.reasoning").alias("reasoning"),
        "summary",
        "raw_text",
    )


def audit_recommendations(
    calls: DataFrame, products: DataFrame, expected_count: int = TOP_PRODUCTS
) -> DataFrame:
    """Check that each successful call lists ``expected_count`` distinct catalog products with correct names and prices."""
    catalog = products.select("product_id", F.struct("name", "price").alias("truth"))
    recommendations = materialize(
        parse_recommendations(calls).select(
            "call_id", "item_no", "product_id", "name", "price"
        )
    )
    items = lookup(recommendations.filter(F.col("item_no") > 0), catalog, "product_id")
    in_catalog = F.col("truth").isNotNull()
    price = F.col("price")
    catalog_price = F.col("truth.price")
    price_differs = F.coalesce(
        F.abs(price - catalog_price) > 0.005, price.isNull() != catalog_price.isNull()
    )
    error_conditions = {
        "unknown_products": F.col("item_no").isNotNull() & ~in_catalog,
        "wrong_names": in_catalog & ~F.col("name").eqNullSafe(F.col("truth.name")),
        "wrong_prices": in_catalog & price_differs,
    }
    has_expected_count = (F.col("listed") == expected_count) & (
        F.col("distinct_products") == expected_count
    )
    return (
        union_all([items, _filter_successful_calls(calls).select("call_id")])
        .groupBy("call_id")
        .agg(
            F.count("item_no").alias("listed"),
            F.count_distinct("product_id").alias("distinct_products"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in error_conditions.items()
            ),
        )
        .withColumn(
            "is_valid",
            has_expected_count & (sum(F.col(name) for name in error_conditions) == 0),
        )
    )


def _filter_successful_calls(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("status_code") == _HTTP_OK)
