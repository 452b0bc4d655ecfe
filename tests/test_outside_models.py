"""Tests for jobs that call an external model, using stub models and canned responses."""

from __future__ import annotations

import json

import numpy as np
import pytest

from storepulse.learning.sentence_model import load_sentence_encoder
from storepulse.plans import agents as jobs
from tests.support import rows, write_source_tables

TOKEN_VECTORS = {
    "?": (0, 0),
    "sneaker": (1, 0),
    "trainer": (1, 0),
    "boot": (0, 1),
    "wellington": (0, 1),
}


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    def encode_field(tag: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(tag * 8) + encode_varint(value)
        data = value.encode() if isinstance(value, str) else value
        return encode_varint(tag * 8 + 2) + encode_varint(len(data)) + data

    return b"".join(encode_field(*field) for field in fields)


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory) -> str:
    """Build an ONNX model with a single Gather node that looks up each token in ``TOKEN_VECTORS``."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    model_dir = tmp_path_factory.mktemp("sentence_model")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({w: n for n, w in enumerate(TOKEN_VECTORS)}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    def encode_value_info(name: str, element_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    float_type, long_type = 1, 7
    weights = np.array(list(TOKEN_VECTORS.values()), np.float32)
    embedding_table = encode_protobuf(
        (1, len(weights)), (1, 2), (2, float_type), (8, "table"), (9, weights.tobytes())
    )
    gather_node = encode_protobuf(
        (1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather")
    )
    io_fields = (11, encode_value_info("input_ids", long_type)), (
        12,
        encode_value_info("states", float_type),
    )
    graph = encode_protobuf(
        (1, gather_node), (2, "lookup"), (5, embedding_table), *io_fields
    )
    (model_dir / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    return str(model_dir)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    names = {"A": "sneaker", "B": "boot", "C": "sandal", "D": "clog"}
    products = [
        {
            "productid": key,
            "name": name,
            "category": "lifestyle",
            "stock": 9 * (key != "C"),
            "demand_score": -n,
        }
        for n, (key, name) in enumerate(names.items())
    ]
    users = [
        {
            "userid": userid,
            "price_sensitivity": sensitivity,
            "active_interest_category": "lifestyle",
        }
        for userid, sensitivity in enumerate(["high", "high", "low"])
    ]
    calls = [
        {"call_id": n, "tool": "search", "query": query}
        for n, query in enumerate(["trainer", "wellington"])
    ]
    tables = {
        "product_metadata": products,
        "product_profile_log": products,
        "user_profile_log": users,
    }
    return write_source_tables(
        tmp_path_factory.mktemp("shop"), tool_calls=calls, **tables
    )


def test_semantic_search_matches_synonyms(spark, shop, model_folder):
    top_matches = jobs.semantic_product_search(spark, shop, model_folder).where(
        "rank = 1"
    )
    assert rows(top_matches, "call_id", "productid", "similarity_score") == [
        (0, "A", 1.0),
        (1, "B", 1.0),
    ]


def test_long_text_is_embedded_without_truncation(spark, model_folder):
    texts = spark.createDataFrame(
        [("",), ("sneaker " * 300 + "boot " * 400,)], "text string"
    )
    embedded = load_sentence_encoder(spark, model_folder, max_tokens=8)(texts, "text")
    assert np.allclose([vector for _, vector in rows(embedded)], [(0, 0), (0.6, 0.8)])


def test_llm_choice_and_reason_are_used_only_within_guardrails(spark, shop):
    def stub_model(prompts):
        def respond(prompt):
            if "Reply with JSON" not in prompt:
                return "a sturdy winter boot" if "is high" in prompt else None
            pick_out_of_stock = "low price sensitivity" in prompt
            return json.dumps(
                {
                    "productid": "C" if pick_out_of_stock else "B",
                    "reason": "it is **warm**\nand cheap",
                }
            )

        return [respond(prompt) for prompt in prompts]

    published = jobs.agent_written_recommendations(spark, shop, stub_model)
    recommendations = rows(published, "userid", "query", "productid", "recommendation")
    assert [row[:3] for row in recommendations] == [
        (0, "a sturdy winter boot", "B"),
        (1, "a sturdy winter boot", "B"),
        (2, "budget comfortable classic lifestyle shoe", "A"),
    ]
    assert (
        recommendations[0][3].split("\n")[3]
        == "Why this user: high price sensitivity, and it is warm and cheap"
    )
    assert "warm" not in recommendations[2][3]


def test_hallucinated_promotions_fall_back_to_ranked_products(spark, shop):
    response = [
        {"productid": "nowhere"},
        {
            "productid": "D",
            "reason": "nobody has seen it",
            "channel": "billboard",
            "impact": "first sales",
        },
        {"productid": "D", "channel": "email"},
    ]
    report = jobs.agent_promotion_advice(
        spark, shop, lambda prompts: [json.dumps(response)] * len(prompts)
    )
    [(productids, text)] = rows(report, "productids", "recommendation")
    assert productids == ("D", "A", "B")
    assert (
        "(D)\nReason: nobody has seen it\nRecommended channel: homepage_banner\nExpected impact: first sales"
        in text
    )
    assert "(A)\nReason: stock=9" in text
