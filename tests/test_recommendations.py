"""Tests for product selection, recommendation text and exactly-once publishing."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from storepulse.operators import audits, recommend
from storepulse.plans import catalog
from storepulse.plans import recommendations as jobs
from storepulse.plans.search import index_search
from storepulse.sources import recommendation_log
from storepulse.sources.recommendation_log import RecommendationLog
from storepulse.sources.sinks import KeyedTable
from storepulse.sql_checks import load_sql
from storepulse.storefront import Storefront
from tests.support import (
    add_file,
    at,
    make_df,
    instant,
    rows,
    run_sql,
    write_source_tables,
)


@pytest.mark.parametrize(
    ("overlap", "expected"),
    [
        ([("A", 0.8, 0.1), ("B", 0.75, 1.5)], "B"),
        ([("A", 0.8, 0.1), ("B", 0.749, 1.5)], "A"),
        ([("A", 0.8, 0.1), ("B", 0.76, 0.2), ("F", 0.72, 9.0)], "B"),
        ([("C", 0.8, 0.1), ("B", 0.8, 0.1), ("A", 0.79, 0.1)], "B"),
    ],
)
def test_demand_breaks_ties_only_within_similarity_tolerance(spark, overlap, expected):
    columns = [
        *recommend.SEGMENT_QUERY_KEYS,
        "productid",
        "similarity_score",
        "demand_score",
    ]
    candidates_df = spark.createDataFrame(
        [("running", "low", "query", *row) for row in overlap], columns
    )
    assert rows(recommend.best_match(candidates_df), "productid") == [(expected,)]


def test_recommendation_text_passes_format_check_and_mentions_user_signals(
    spark, messy_store
):
    recs = rows(
        jobs.recommendation_text(spark, messy_store),
        "userid",
        "productid",
        "recommendation",
    )
    audit_df = audits.check_advice_format(
        make_df(
            spark, "recommendations", [{"recommendation": text} for *_, text in recs]
        )
    )
    expected = [
        (offset, True, productid or None)
        for offset, (_, productid, _) in enumerate(recs)
    ]
    assert rows(audit_df, "log_offset", "well_formed", "productid") == expected
    queries_by_user = {
        row[0]: row for row in rows(jobs.user_search_queries(spark, messy_store))
    }
    for userid, _, text in recs:
        _, category, sensitivity, _ = queries_by_user[userid]
        assert category in text.split("\n")[2] and sensitivity in text.split("\n")[3]


def test_campaign_event_concatenates_recommendation_and_promotion_report(
    spark, messy_store
):
    text_by_user = dict(
        rows(jobs.recommendation_text(spark, messy_store), "userid", "recommendation")
    )
    columns = ("userid", "recommendation", "promotion", "run_id", "published_at")
    for userid, text, promotion, run_id, published_at in rows(
        jobs.full_campaign(spark, messy_store), *columns
    ):
        assert text == f"{text_by_user[userid]}\n\n{promotion}"
        assert re.fullmatch("full-crew-[0-9a-f]{12}", run_id)
        assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", published_at)


def test_retry_after_failure_before_publishing_publishes_exactly_once(
    spark, messy_store, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(recommendation_log, "encode_events", lambda events: 1 / 0)
        jobs.events_to_recommendations(spark, messy_store, output)
    assert RecommendationLog(spark, output).read().isEmpty()

    for _ in range(2):
        user_rows = rows(
            jobs.events_to_recommendations(spark, messy_store, output), "userid"
        )
    expected = [("merchandising", 0, "0")] + [
        ("personalization", userid, str(userid)) for (userid,) in user_rows
    ]
    assert (
        rows(RecommendationLog(spark, output).read(), "agent_type", "userid", "msg_key")
        == expected
    )


def test_changed_inputs_or_new_run_key_start_new_run(spark, tmp_path, output):
    source = write_source_tables(tmp_path, product_profile_log=[{"productid": "A"}])
    first_report = rows(jobs.merchandising_report(spark, source, output))
    assert rows(jobs.merchandising_report(spark, source, output)) == first_report
    add_file(source, "product_profile_log", [{"productid": "B"}])
    jobs.merchandising_report(spark, source, output)
    jobs.merchandising_report(spark, source, output, run_key="evening")
    assert len(set(rows(RecommendationLog(spark, output).read(), "run_id"))) == 3


def test_publish_deduplicates_calls_and_rejects_incomplete_ones(
    spark, tmp_path, output
):
    def make_call(call_id, **fields):
        return {
            "call_id": call_id,
            "called_at": instant(0),
            "tool": "publish",
            **fields,
        }

    source = write_source_tables(
        tmp_path,
        tool_calls=[make_call(1, userid=5, recommendation="a"), make_call(2, userid=5)],
    )
    jobs.publish_recommendations(spark, source, output)
    add_file(
        source,
        "tool_calls",
        [
            make_call(1, userid=5, recommendation="a"),
            make_call(3, userid=5, recommendation="a"),
        ],
    )
    assert rows(jobs.publish_recommendations(spark, source, output), "call_id") == [
        (1,),
        (3,),
    ]
    assert rows(KeyedTable(spark, f"{output}/rejected_calls").read(), "call_id") == [
        (2,)
    ]


@pytest.fixture(params=["sample", "messy", "scarce", "empty"])
def shop(request, sample_data, messy_store, empty_store, tmp_path) -> str:
    if request.param != "scarce":
        return {
            "sample": str(sample_data / "sf0.01"),
            "messy": messy_store,
            "empty": empty_store,
        }[request.param]
    sensitivities = ["high", "medium", "medium", "low", "low", "low"]
    users = [
        {
            "userid": n,
            "active_interest_category": "x",
            "price_sensitivity": sensitivities[n % 6],
        }
        for n in range(90)
    ]
    products = [
        {
            "productid": f"P{n}",
            "category": "x",
            "price": 70.0 + n * 7 % 60,
            "stock": n % 6 - 1,
            "demand_score": n % 3,
        }
        for n in range(40)
    ]
    return write_source_tables(
        tmp_path, user_profile_log=users, product_profile_log=products
    )


def test_allocation_respects_stock_and_exhausts_higher_ranked_products_first(
    spark, shop, many_partitions
):
    allocation = rows(catalog.stock_limited_allocation(spark, shop))
    assert [row[:3] for row in allocation] == [
        row[:3] for row in rows(run_sql(shop, load_sql("user_search_queries")))
    ]
    candidates = run_sql(
        shop, f"FROM ({load_sql('qualified_candidates')}) WHERE stock > 0"
    ).to_pylist()
    allocated_units = Counter(row[3] for row in allocation)
    assert all(
        allocated_units[candidate["productid"]] <= candidate["stock"]
        for candidate in candidates
    )
    for _, category, sensitivity, productid, rank in allocation:
        eligible = [
            c
            for c in candidates
            if (c["category"], c["price_sensitivity"]) == (category, sensitivity)
        ]
        assert (productid, rank) in [
            (None, None),
            *[(c["productid"], c["demand_rank"]) for c in eligible],
        ]
        higher_ranked = [
            candidate
            for candidate in eligible
            if rank is None or candidate["demand_rank"] < rank
        ]
        assert all(
            allocated_units[candidate["productid"]] == candidate["stock"]
            for candidate in higher_ranked
        )


@pytest.fixture
def small_shop(tmp_path) -> str:
    """Write a dataset where user 1 has both events and a stored profile. B has demand, but only A has metadata."""
    products = [
        {"productid": productid, "category": "hiking", "price": 50.0}
        for productid in "AB"
    ]
    users = [(1, "high", "hiking"), (2, "unknown", "hiking"), (3, "low", "dance")]
    return write_source_tables(
        tmp_path,
        clickstream=[
            {"userid": 1, "category": "hiking", "ts": at(0)},
            {"userid": 9, "ts": at(90)},
        ],
        cart_updates=[{"userid": 1, "productid": "B", "price": 50.0}],
        inventory=products,
        product_metadata=products[:1],
        product_profile_log=products,
        user_profile_log=[
            dict(zip(["userid", "price_sensitivity", "active_interest_category"], u))
            for u in users
        ],
    )


def test_self_indexed_recommendations_find_match_from_event_logs_alone(
    spark, small_shop, output
):
    for _ in range(2):
        result_df = jobs.self_indexed_recommendations(spark, small_shop, output)
        assert rows(result_df, "userid", "similar_ids", "productid", "basis") == [
            (1, ("A",), "A", "match")
        ]
    assert rows(RecommendationLog(spark, output).read(), "userid") == [(1,)]


def test_each_request_publishes_one_event_or_reports_skip_reason(
    spark, small_shop, output
):
    for _ in range(2):
        responses_df = jobs.requested_recommendations(
            spark, small_shop, output, userids=[1, 1, 2, 3, 4]
        )
        statuses = [
            "published",
            "published",
            "not_eligible",
            "no_product",
            "no_profile",
        ]
        assert rows(responses_df, "call_id", "status") == list(enumerate(statuses))
    [(text,)] = rows(
        Storefront(spark, small_shop, output).recommend(1, campaign=True),
        "recommendation",
    )
    assert text.startswith("Product: unknown (A)") and "products to promote" in text

    log_df = spark.read.parquet(f"{output}/recommendations.parquet")
    assert list(dict(rows(log_df, "log_offset", "agent_type")).values()) == [
        "personalization"
    ] * 2 + ["full_crew"]
    assert len(set(rows(log_df, "run_id")) & set(rows(responses_df, "run_id"))) == 2


def test_interrupted_run_resumes_even_after_new_input_arrives(
    spark, small_shop, output, monkeypatch
):
    def get_published_userids():
        return rows(RecommendationLog(spark, output).read(), "userid")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(jobs, "promotion_report", lambda candidates: 1 / 0)
        jobs.events_to_recommendations(spark, small_shop, output)
    assert get_published_userids() == [(1,)]
    add_file(small_shop, "clickstream", [{"userid": 9, "ts": at(91)}])
    jobs.events_to_recommendations(spark, small_shop, output)
    assert get_published_userids() == [(0,), (1,)]
