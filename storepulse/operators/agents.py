"""LLM-generated recommendations, subject to the same guardrails as the rule-based ones.

The model is any function that maps a list of prompts to a list of replies, and is called inside Spark tasks. It
only selects from products that have already passed the guardrails. Missing or invalid replies fall back to the
rule-based result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.nulls import empty_to_null
from storepulse.functions.text import fill, replace_line_breaks
from storepulse.operators import promotions, recommend
from storepulse.operators.documents import Encoder
from storepulse.operators.frames import spread, union_by_name
from storepulse.operators.joins import lookup
from storepulse.operators.ordered import top_k_overall, top_k_per_group
from storepulse.operators.recommend import SEGMENT_QUERY_KEYS
from storepulse.settings import NUM_PROMOTED_PRODUCTS
from storepulse.workspace import materialize

LanguageModel = Callable[[list[str]], Sequence[str | None]]

CHANNELS = ("email", "homepage_banner", "push_notification")

QUERY_PROMPT = (
    "A shopper in a footwear store is browsing the category '{category}'. Their price sensitivity is "
    "{price_sensitivity}. They have just made {recent_searches} searches and {recent_cart_adds} cart adds. "
    "A plain search for them would be '{query}'. Reply with a better one of four to eight words, and nothing else."
)
CHOICE_PROMPT = (
    "A shopper with {price_sensitivity} price sensitivity searched for '{query}'. These products fit: {options}\n"
    "Choose one; prefer the higher similarity_score, and among close scores the higher demand_score. "
    'Reply with JSON only: {{"productid": "...", "reason": "one sentence on why it suits this shopper"}}'
)
PROMOTION_PROMPT = (
    "These products are the most urgent to promote: {options}\n"
    "Choose {count}, most urgent first, weighing scarce stock, sales and demand. The channels are {channels}. "
    'Reply with JSON only: [{{"productid": "...", "reason": "...", "channel": "...", "impact": "..."}}, ...]'
)

# Maximum number of products in a single prompt.
_MAX_PROMPT_OPTIONS = 1000
_PROMPT_BATCH_SIZE = 32


def query_model(df: DataFrame, prompt: Column, model: LanguageModel) -> DataFrame:
    """Add the model's ``reply`` to each row. Deduplicates prompts and materializes replies to avoid repeat calls."""

    def generate_replies(prompts: pa.Array) -> pa.Array:
        texts = prompts.to_pylist()
        batches = (
            texts[start : start + _PROMPT_BATCH_SIZE]
            for start in range(0, len(texts), _PROMPT_BATCH_SIZE)
        )
        return pa.array(
            [reply for batch in batches for reply in model(batch)], pa.string()
        )

    with_prompts = df.withColumn("prompt", prompt)
    reply = F.arrow_udf(generate_replies, "string").asNondeterministic()("prompt")
    replies = materialize(
        spread(with_prompts.select("prompt").distinct(), "prompt").withColumn(
            "reply", reply
        )
    )
    return lookup(with_prompts, replies, ["prompt"]).drop("prompt")


def generate_agent_advice(
    shoppers: DataFrame,
    products: DataFrame,
    index: DataFrame,
    encoder: Encoder,
    model: LanguageModel,
) -> DataFrame:
    """Use the model to write each shopper's search query, select a qualified result, and explain the selection."""
    generated_query = F.trim(replace_line_breaks(F.col("reply")))
    valid_query = F.when(
        F.size(F.split(generated_query, " +")).between(4, 8), generated_query
    )
    shopper_queries = (
        query_model(shoppers, fill(QUERY_PROMPT), model)
        .withColumn("query", F.coalesce(valid_query, "query"))
        .drop("reply")
    )
    shopper_queries = materialize(shopper_queries)
    query_vectors = materialize(
        encoder(shopper_queries.select("query").distinct(), "query")
    )
    recommendations = recommend.recommend(
        shopper_queries,
        products,
        index,
        query_vectors,
        choose=partial(_select_search_result, model=model),
    )
    return recommend.with_recommendation_text(recommendations, reason=F.col("reason"))


def generate_agent_promotions(
    products: DataFrame, model: LanguageModel, shortlist_size: int | None = None
) -> DataFrame:
    """Return the model's promotions with the ``select_promotion_candidates`` schema plus ``reason`` and ``impact``.

    The model selects from the ``shortlist_size`` most urgent products, or from all products by default. Raises
    ``ValueError`` if there are too many for one prompt.
    """
    shortlist = materialize(
        promotions.select_promotion_candidates(
            products, shortlist_size or _MAX_PROMPT_OPTIONS + 1
        )
    )
    if shortlist.count() > _MAX_PROMPT_OPTIONS:
        raise ValueError(
            f"a prompt holds at most {_MAX_PROMPT_OPTIONS} products; choose the length of a shortlist"
        )
    prompt = fill(
        PROMOTION_PROMPT,
        count=F.lit(NUM_PROMOTED_PRODUCTS),
        channels=F.lit(", ".join(CHANNELS)),
    )
    replies = query_model(
        shortlist.agg(_collect_options_json(*shortlist.columns)), prompt, model
    )
    parsed_reply = F.from_json(
        "reply",
        "array<struct<productid: string, reason: string, channel: string, impact: string>>",
    )
    choices = replies.select(
        F.posexplode(parsed_reply).alias("place", "advice")
    ).select("*", "advice.productid")
    unique_choices = top_k_per_group(choices, ["productid"], ["place"], 1).drop("rank")

    channel = F.col("advice.channel")
    merged = (
        shortlist.withColumnRenamed("rank", "urgency")
        .join(unique_choices, "productid", "left")
        .withColumns(
            {
                "channel": F.coalesce(
                    F.when(channel.isin(*CHANNELS), channel), "channel"
                ),
                "reason": _sanitize_text(F.col("advice.reason")),
                "impact": _sanitize_text(F.col("advice.impact")),
            }
        )
    )
    ranked = top_k_overall(
        merged, [F.asc_nulls_last("place"), "urgency"], NUM_PROMOTED_PRODUCTS
    )
    return ranked.select(*shortlist.columns, "reason", "impact")


def _select_search_result(overlap: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the model's chosen result per segment and query, falling back to the rule-based best match.

    Each group has only a few results, so it is safe to collect them into one prompt.
    """
    overlap = materialize(overlap)
    prompt_columns = (
        "productid",
        "name",
        "eff_price",
        "stock",
        "similarity_score",
        "demand_score",
    )
    replies = query_model(
        overlap.groupBy(*SEGMENT_QUERY_KEYS).agg(
            _collect_options_json(*prompt_columns)
        ),
        fill(CHOICE_PROMPT),
        model,
    )
    parsed_reply = F.from_json("reply", "productid string, reason string")
    choices = replies.select(
        *SEGMENT_QUERY_KEYS,
        parsed_reply["productid"].alias("productid"),
        _sanitize_text(parsed_reply["reason"]).alias("reason"),
    )
    valid_choices = overlap.join(choices, [*SEGMENT_QUERY_KEYS, "productid"])
    return union_by_name(
        valid_choices,
        recommend.best_match(overlap).join(
            valid_choices.select(*SEGMENT_QUERY_KEYS), SEGMENT_QUERY_KEYS, "left_anti"
        ),
    )


def _collect_options_json(*columns: str) -> Column:
    return F.to_json(F.sort_array(F.collect_list(F.struct(*columns)))).alias("options")


def _sanitize_text(text: Column) -> Column:
    """Collapse text to one line and strip Markdown markers. Returns null if the result is empty."""
    return empty_to_null(
        F.trim(F.regexp_replace(replace_line_breaks(text), "[*`#]", ""))
    )
