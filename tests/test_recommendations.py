"""Tests for recommendation documents, prompts and custom models. All requests and responses are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aislewise.operators.embedding import ModelEmbedder, TokenEmbedder
from aislewise.operators.generation import TextGenerator
from aislewise.plans import recommendations, search
from tests.support import (
    ago,
    write_source_file,
    write_catalog,
    event,
    collect_sorted_rows,
)

SPECIAL_CHARS_NAME = 'The "\\ hat"\n{é}'


@pytest.fixture
def source(tmp_path) -> str:
    write_catalog(tmp_path)
    write_source_file(
        tmp_path, "products", {"product_id": "hat", "name": SPECIAL_CHARS_NAME}
    )
    write_source_file(
        tmp_path,
        "customer_profiles",
        {"customer_id": "c", "first_name": "Secret"},
        {"customer_id": "new"},
    )
    write_source_file(
        tmp_path, "clickstream_events", event(category="Tops"), event(category=None)
    )
    write_source_file(
        tmp_path,
        "purchase_history",
        {"transaction_id": "t", "customer_id": "c", "product_id": "shirt"},
    )
    return str(tmp_path)


def test_every_customer_gets_valid_document_with_custom_generator_reasoning(
    spark, source, warehouse
):
    generator = TextGenerator(
        lambda: lambda prompts: ["For you." if "Jeans" in p else " " for p in prompts]
    )
    recommended = recommendations.recommend_all_customers(
        spark, source, warehouse=warehouse, generator=generator
    )
    assert set(collect_sorted_rows(recommended, "customer_id", "query_text")) == {
        ("c", "Tops style recommendations"),
        ("new", "Denim Tops style recommendations"),
    }
    document = json.loads(
        dict(
            collect_sorted_rows(
                warehouse.read("customer_recommendations"), "customer_id", "document"
            )
        )["c"]
    )
    shirt, hat, jeans = document["recommended_products"]
    assert [product.pop("reasoned_by") for product in (shirt, jeans)] == [
        "stock",
        "model",
    ]
    assert jeans == {
        "product_id": "jeans",
        "name": "Jeans",
        "category": "Denim",
        "price": 50,
        "reasoning": "For you.",
    }
    assert (hat["name"], hat["price"]) == (SPECIAL_CHARS_NAME, None)
    assert "Tops" in shirt["reasoning"] and "Tops" in document["reasoning"]


def test_empty_catalog_produces_empty_recommendation_documents(
    spark, tmp_path, warehouse
):
    for name in ("products", "clickstream_events", "token_vectors"):
        write_source_file(tmp_path, name)
    write_source_file(tmp_path, "customer_profiles", {"customer_id": "c"})
    assert recommendations.recommend_all_customers(
        spark, str(tmp_path), warehouse=warehouse
    ).isEmpty()
    assert (
        json.loads(warehouse.read("customer_recommendations").first().document)[
            "recommended_products"
        ]
        == []
    )


def test_prompt_contains_three_json_arrays_and_no_pii(spark, source):
    prompts = dict(
        collect_sorted_rows(
            recommendations.recommendation_context(spark, source),
            "customer_id",
            "prompt",
        )
    )
    json_arrays = {
        customer_id: [
            json.loads(line) for line in prompt.split("\n") if line[:1] == "["
        ]
        for customer_id, prompt in prompts.items()
    }
    interests, purchases, candidates = json_arrays["c"]
    assert interests == [
        {"category": category, "intent_score": 1, "rank": rank}
        for rank, category in enumerate(["Tops", None], 1)
    ]
    assert list(purchases[0]) == [
        "product_id",
        "name",
        "category",
        "total_amount",
        "purchase_date",
    ]
    assert candidates[1] == {
        "product_id": "hat",
        "name": SPECIAL_CHARS_NAME,
        "category": None,
        "price": None,
        "score": 0,
    }
    assert json_arrays["new"][:2] == [[], []]
    assert "Secret" not in prompts["c"] and prompts["new"].startswith("Customer: new")


def test_model_can_rerank_and_explain_but_hallucinated_products_are_dropped(
    spark, source
):
    model_products = [
        {"product_id": product_id, "name": "Wrong", "reasoning": product_id.upper()}
        for product_id in ("fake", "jeans", "jeans")
    ]
    fenced_response = f"Sure!\n```json\n{json.dumps({'recommended_products': model_products, 'reasoning': 'Enjoy.'})}\n```"
    generator = TextGenerator(
        lambda: lambda prompts: [
            fenced_response if "Customer: c\n" in p else "No idea." for p in prompts
        ]
    )
    recommended = recommendations.generate_recommendation_reasons(
        spark, source, generator=generator
    )
    rows = collect_sorted_rows(
        recommended, "customer_id", "rank", "name", "chosen_by", "reasoning", "summary"
    )
    assert rows[0] == ("c", 1, "Jeans", "model", "JEANS", "Enjoy.")
    assert [row[2] for row in rows[1:]] == [
        "Shirt",
        SPECIAL_CHARS_NAME,
        "Jeans",
        "Shirt",
        SPECIAL_CHARS_NAME,
    ]
    assert all(
        chosen_by == "search" and reasoning and summary
        for *_, chosen_by, reasoning, summary in rows[1:]
    )


def test_rule_based_generator_ranks_purchased_products_last(spark, source):
    recommended = recommendations.generate_recommendation_reasons(spark, source).filter(
        "customer_id = 'c'"
    )
    assert collect_sorted_rows(recommended, "rank", "product_id") == [
        (1, "hat"),
        (2, "jeans"),
        (3, "shirt"),
    ]
    assert set(collect_sorted_rows(recommended, "chosen_by")) == {("model",)}


@pytest.mark.parametrize(
    ("failures", "answers"), [(2, ["0!", "1!", "2!"]), (3, [None, None, "2!"])]
)
def test_generator_retries_and_returns_null_after_max_attempts(
    spark, failures, answers
):
    def load_model():
        calls = []

        def complete(prompts):
            calls.append(prompts)
            if len(calls) <= failures:
                raise TimeoutError
            return [f"{prompt}!" for prompt in prompts]

        return complete

    generator = TextGenerator(
        load_model,
        prompts_per_call=2,
        attempts=3,
        first_pause_seconds=0,
        fall_back=True,
    )
    responses = spark.range(0, 3, numPartitions=1).select(
        "id", generator.answer(F.col("id").cast("string"))
    )
    assert collect_sorted_rows(responses) == list(enumerate(answers))


def test_model_outage_fails_job_unless_fallback_is_enabled(spark, source):
    def complete(prompts):
        raise TimeoutError("the model is down")

    failing_generator = TextGenerator(lambda: complete, attempts=1)
    with pytest.raises(PySparkException, match="the model is down"):
        recommendations.recommend_all_customers(
            spark, source, generator=failing_generator
        )
    recommended = recommendations.recommend_all_customers(
        spark, source, generator=replace(failing_generator, fall_back=True)
    )
    assert set(collect_sorted_rows(recommended, "reasoned_by")) == {("stock",)}


def test_sql_injection_in_request_is_treated_as_literal_text(spark, source, tmp_path):
    injection_payload = "c' OR '1'='1"
    body = json.dumps({"input": [{"role": "user", "content": injection_payload}]})
    write_source_file(
        tmp_path,
        "assistant_calls",
        {"call_id": 1, "called_at": ago(days=1), "request_body": body},
    )
    (response,) = recommendations.answer_assistant_requests(spark, source).collect()
    assert (response.customer_id, response.query_text) == (
        injection_payload,
        "Denim Tops style recommendations",
    )
    products = json.loads(response.response_text)["recommended_products"]
    assert (
        "|".join(product["product_id"] for product in products)
        == response.product_ids
        == "jeans|shirt|hat"
    )


def test_index_can_be_rebuilt_with_custom_embedder(spark, source, warehouse):
    search.build_product_index(spark, source, warehouse=warehouse)
    char_count_embedder = ModelEmbedder(
        lambda: lambda texts: [
            [3 * text.count("d"), 4 * text.count("m")] for text in texts
        ],
        2,
    )
    scored = search.build_product_index(
        spark, source, warehouse=warehouse, embedder=char_count_embedder, text="d"
    )
    assert collect_sorted_rows(scored, "product_id", "test_score") == [
        ("hat", 0),
        ("jeans", 0.6),
        ("shirt", 0),
    ]
    assert dict(
        collect_sorted_rows(warehouse.read("product_index"), "product_id", "vector")
    )["jeans"] == [0.6, 0.8]


def test_index_search_rejects_mismatched_embedder(spark, source, warehouse):
    length_embedder = ModelEmbedder(
        lambda: lambda texts: [[len(text), 1] for text in texts], name="lengths"
    )
    search.build_product_index(
        spark, source, warehouse=warehouse, embedder=length_embedder
    )
    warehouse.compact("product_index")
    for other_embedder in (None, replace(length_embedder, name="retrained")):
        with pytest.raises(ValueError, match="was embedded with lengths"):
            search.similar_products(
                spark, source, warehouse=warehouse, embedder=other_embedder
            )
    assert (
        recommendations.recommendation_context(
            spark, source, warehouse=warehouse, embedder=length_embedder
        ).count()
        == 2
    )


def test_token_embedder_name_depends_on_content_not_row_order(spark):
    def get_embedder_name(*rows: tuple) -> str:
        return TokenEmbedder(
            spark.createDataFrame(list(rows), "token string, embedding array<float>")
        ).name

    assert (
        get_embedder_name(("a", [1.0]), ("b", [2.0]))
        == get_embedder_name(("b", [2.0]), ("a", [1.0]))
        != get_embedder_name(("a", [2.0]), ("b", [1.0]))
    )
