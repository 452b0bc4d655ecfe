"""Check that the ML models beat their baselines on held-out data and handle messy or missing training data."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from storepulse.learning.classify import build_session_examples
from storepulse.plans import learned as jobs
from storepulse.plans.search import product_documents
from storepulse.sql_checks import load_sql
from tests.support import at, make_df, rows, run_sql, write_source_tables


@pytest.fixture(params=["sample", "messy_store", "empty_store"])
def source(request, sample_data) -> str:
    return (
        str(sample_data / "sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


@pytest.fixture
def is_learnable(source, sample_data) -> bool:
    """Only the sample data has a learnable signal; the other datasets are random or empty."""
    return source.startswith(str(sample_data))


def accuracy_gain_over_baseline(predictions: list[tuple]) -> float:
    majority_class = Counter(
        label for _, split, label, _ in predictions if split == "train"
    ).most_common(1)[0][0]
    return np.mean(
        [
            (label == predicted) - (label == majority_class)
            for _, split, label, predicted in predictions
            if split == "test"
        ]
    )


def test_price_sensitivity(spark, source, is_learnable):
    result = rows(jobs.learned_price_sensitivity(spark, source))
    query = f"""
        SELECT DISTINCT userid, CASE WHEN price_sensitivity IS NULL THEN 'unlabelled' WHEN userid % 5 = 0 THEN 'test'
                                     ELSE 'train' END, price_sensitivity
        FROM clickstream LEFT JOIN (FROM ({load_sql("user_orders")}) WHERE avg_order_price IS NOT NULL) USING (userid)
        WHERE userid IS NOT NULL"""
    assert [row[:3] for row in result] == rows(run_sql(source, query))
    assert {row[3] for row in result} <= {"high", "medium", "low"}
    if is_learnable:
        assert accuracy_gain_over_baseline(result) >= 0.1


def test_purchase_propensity(spark, source, is_learnable):
    result = jobs.learned_purchase_propensity(spark, source).toArrow()
    query = """
        SELECT *, if(last_ts > max(last_ts) OVER () - 48 * 3600000, 'test', 'train') AS split,
               EXISTS (FROM cart_updates cart WHERE cart.userid = visit.userid AND action = 'purchase'
                       AND ts - last_ts BETWEEN 1 AND 3600000) AS purchased
        FROM (SELECT userid, session_id, max(ts) AS last_ts FROM clickstream
              WHERE userid IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL) visit"""
    assert rows(result.drop_columns("probability")) == rows(run_sql(source, query))
    sessions = result.to_pandas()
    assert sessions.probability.between(0, 1).all()
    if is_learnable:
        held_out = sessions[sessions.split == "test"]
        positives, negatives = (
            held_out.probability[held_out.purchased == label].to_numpy()
            for label in (True, False)
        )
        assert np.mean(np.sign(positives[:, None] - negatives) / 2 + 0.5) >= 0.72


def test_binary_classifiers_score_in_spark_session_with_observed_metrics(
    spark, tmp_path
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    session_fields = {"session_id": "s", "ts": at(0)}
    events = [
        {"event_type": "search", "productid": "cheap"},
        {"event_type": "add_to_cart", "productid": "dear"},
    ]
    orders = [
        {"action": "return", "price": 10.0},
        {"action": "purchase", "price": 900.0},
    ]
    clicks = [{"userid": n, **session_fields, **events[n % 2]} for n in range(40)]
    source = write_source_tables(
        tmp_path,
        clickstream=[
            *clicks,
            {**clicks[0], "session_id": "later", "ts": at(3 * 86400)},
        ],
        cart_updates=[{"userid": n, "ts": at(60), **orders[n % 2]} for n in range(40)],
        inventory=[
            {"productid": "cheap", "price": 10.0},
            {"productid": "dear", "price": 900.0},
        ],
    )
    sessions = rows(
        jobs.learned_purchase_propensity(spark, source), "purchased", "probability"
    )
    assert len(sessions) == 41 and all(
        abs(purchased - probability) < 0.1 for purchased, probability in sessions
    )
    predictions = rows(
        jobs.learned_price_sensitivity(spark, source), "userid", "predicted_sensitivity"
    )
    assert predictions == [(n, "low" if n % 2 else "high") for n in range(40)]


def test_mllib_models_still_work_in_spark_session_after_purchase_propensity(
    spark, tmp_path
):
    clicks = [
        {
            "userid": n,
            "session_id": "s",
            "ts": at(0),
            "event_type": "add_to_cart" if n % 2 else "search",
        }
        for n in range(40)
    ]
    source = write_source_tables(
        tmp_path,
        clickstream=[
            *clicks,
            {**clicks[0], "session_id": "later", "ts": at(3 * 86400)},
        ],
        cart_updates=[
            {"userid": n, "ts": at(60), "action": "purchase"} for n in range(1, 40, 2)
        ],
    )
    # Use a new SparkSession because other tests observe metrics in the shared one.
    scored = jobs.learned_purchase_propensity(spark.newSession(), source)
    examples = scored.select(
        F.col("purchased").cast("double").alias("label"),
        array_to_vector(F.array("probability")).alias("features"),
    )
    calibrated = LogisticRegression(maxIter=5).fit(examples).transform(examples)
    assert (
        rows(calibrated.select("label", "prediction"))
        == [(0.0, 0.0)] * 21 + [(1.0, 1.0)] * 20
    )


def test_session_features_do_not_leak_events_after_last_click(spark):
    def compute_features(future_clicks, future_carts):
        clicks = [
            {"userid": 1, "session_id": name, "ts": at(seconds)}
            for name, seconds in (("other", 0), ("own", 9))
        ]
        carts = [{"userid": 1, "action": "purchase", "ts": at(9)}]
        inputs = make_df(spark, "clickstream", clicks + future_clicks), make_df(
            spark, "cart_updates", carts + future_carts
        )
        return rows(
            build_session_examples(*inputs).where("session_id = 'own'"), "features"
        )

    future_event = {
        "userid": 1,
        "session_id": "other",
        "event_type": "add_to_cart",
        "action": "purchase",
        "ts": at(9.001),
    }
    assert compute_features([future_event], [future_event]) == compute_features([], [])


def test_user_recommendations(spark, source, is_learnable):
    query = """SELECT DISTINCT userid, productid, ts > max(ts) OVER () - 86400000 AS held_out FROM clickstream
                   WHERE userid IS NOT NULL AND productid IS NOT NULL AND ts IS NOT NULL"""
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommendations = defaultdict(dict)
    for userid, productid, held_out in rows(run_sql(source, query)):
        (test_items if held_out else train_items)[userid].add(productid)
    popularity = Counter(
        productid for products in train_items.values() for productid in products
    )
    for userid, rank, productid, score in rows(
        jobs.learned_user_recommendations(spark, source)
    ):
        assert productid in popularity and productid not in train_items[userid]
        assert score <= min(recommendations[userid].values(), default=score)
        recommendations[userid][productid] = score
        assert rank == len(recommendations[userid])
    assert all(
        len(recommendations[userid]) == min(10, len(popularity) - len(products))
        for userid, products in train_items.items()
    )
    if is_learnable:
        most_popular = sorted(
            popularity, key=lambda productid: (-popularity[productid], productid)
        )
        model_hits = sum(
            not test_items[user].isdisjoint(recommendations[user])
            for user in train_items
        )
        baseline = {
            user: list(
                islice((p for p in most_popular if p not in train_items[user]), 10)
            )
            for user in train_items
        }
        baseline_hits = sum(
            not test_items[user].isdisjoint(baseline[user]) for user in train_items
        )
        assert model_hits > 1.3 * baseline_hits


def test_product_vector_clusters(spark, source, is_learnable):
    embeddings = run_sql(
        source, "FROM product_vectors WHERE list_dot_product(embedding, embedding) > 0"
    ).to_pandas()
    result = jobs.product_vector_clusters(spark, source).toPandas()
    assert sorted(result.productid) == sorted(embeddings.productid)
    if result.empty:
        return
    products = embeddings.merge(result)
    vectors = np.stack(
        [vector / np.linalg.norm(vector) for vector in products.embedding]
    )

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = {
            label: vectors[labels == label].mean(axis=0) for label in set(labels)
        }
        return np.linalg.norm(
            vectors - [centroids[label] for label in labels], axis=1
        ), np.stack(list(centroids.values()))

    distances, centroids = compute_centroid_distances(products.cluster_id.to_numpy())
    assert products.cluster_id.between(0, 19).all()
    assert np.allclose(products.distance, distances, atol=0.0001)
    assert (
        products.cluster_size
        == products.groupby("cluster_id").productid.transform("size")
    ).all()
    assert (
        np.mean(
            distances
            <= np.linalg.norm(vectors[:, None] - centroids, axis=2).min(axis=1) + 1e-6
        )
        >= 0.97
    )
    if is_learnable:
        assert np.sum(distances**2) <= 0.95 * np.sum(
            compute_centroid_distances(products.category.astype(str).to_numpy())[0] ** 2
        )


def test_models_handle_single_training_example(spark, tmp_path):
    source = write_source_tables(
        tmp_path,
        clickstream=[{"userid": 1, "session_id": "s", "productid": "A1", "ts": at(0)}],
        cart_updates=[{"userid": 1, "price": 10.0}],
        product_metadata=[{"productid": "A1"}],
        inventory=[{"productid": "A1", "category": "dance"}],
        product_vectors=[{"productid": "A1", "embedding": [2.0] * 64}],
    )
    assert rows(jobs.learned_product_category(spark, source)) == [
        ("A1", "train", "dance", "dance")
    ]
    assert rows(jobs.learned_price_sensitivity(spark, source)) == [
        (1, "train", "high", "high")
    ]
    assert rows(jobs.learned_purchase_propensity(spark, source), "probability") == [
        (0.5,)
    ]
    assert rows(jobs.product_vector_clusters(spark, source)) == [("A1", 0, 0.0, 1)]
    assert np.isclose(
        np.linalg.norm(rows(jobs.learned_product_embeddings(spark, source))[0][1]), 1
    )


def test_category_classifier_handles_high_cardinality_labels(spark, tmp_path):
    products = [
        {"productid": f"P{n}-{suffix}", "category": f"c{n}", "name": f"shoe a{n} b{n}"}
        for n in range(1200)
        for suffix in "01"
    ]
    result = jobs.learned_product_category(
        spark,
        write_source_tables(tmp_path, product_metadata=products, inventory=products),
    )
    assert accuracy_gain_over_baseline(rows(result)) > 0.99


def test_embeddings_distinguish_products_by_rare_words(spark, tmp_path):
    products = [
        {"productid": f"P{n:04d}{suffix}", "name": f"a{n} b{n} c{n} {suffix}"}
        for n in range(3000)
        for suffix in "xy"
    ]
    result = jobs.learned_product_embeddings(
        spark, write_source_tables(tmp_path, product_metadata=products)
    )
    vectors = np.array([vector for _, vector in rows(result)])
    similarities = vectors[::2] @ vectors[1::2].T
    assert len(np.unique(vectors, axis=0)) == len(products)
    assert np.mean(similarities < similarities.diagonal()[:, None]) > 0.95
