"""Classifiers that fill gaps in the profiles: product category, user price sensitivity and purchase propensity.

Each model holds out some labelled rows, marked 'test' in the ``split`` column, so its accuracy can be monitored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import rules
from storepulse.functions.clock import HOUR_MS
from storepulse.functions.nulls import empty_to_null, filled, null_to_zero
from storepulse.functions.text import words
from storepulse.operators.frames import union_by_name
from storepulse.operators.joins import flag_followed_within, lookup
from storepulse.operators.kernels import mean_word_weights
from storepulse.operators.nearest import top_matches_by_cell
from storepulse.operators.ordered import running_sum, with_running
from storepulse.operators.orders import user_orders
from storepulse.operators.sessions import SESSION_KEYS, session_aggregates
from storepulse.operators.snapshots import get_latest_products
from storepulse.settings import CART_ADD, PURCHASE, SENSITIVITY_THRESHOLDS
from storepulse.workspace import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Feature hashing bounds the model size per category, and each task scores one tile of categories at a time.
_WORD_HASH_BUCKETS = 1 << 17
_CATEGORIES_PER_TILE = 64
_SMOOTHING = 0.1

_HOLDOUT_HOURS = 48


def predict_product_category(metadata: DataFrame, inventory: DataFrame) -> DataFrame:
    """Predict the category of each product in ``metadata`` from its name, description and attributes.

    Uses complement naive Bayes (Rennie et al., 2003), which trains in one pass and, unlike standard naive Bayes, is
    not biased towards large categories. The model is stored as a DataFrame, so it scales to any number of categories.
    """
    latest_metadata = get_latest_products(
        metadata, "name", "description", "attributes", keep_blank_id=False
    )
    known_category = empty_to_null("category")
    # Append an empty token to every product so that a category whose products have no text still gets a model.
    tokens = F.array_append(
        words(F.concat_ws(" ", "name", "description", "attributes")), ""
    )
    products = latest_metadata.join(
        get_latest_products(inventory, "category"), "productid", "left"
    ).select(
        "productid",
        _assign_split(known_category, F.substring("productid", -1, 1).isin("0", "5")),
        known_category.alias("known_category"),
        F.array_distinct(
            F.transform(
                tokens, lambda word: F.pmod(F.hash(word), F.lit(_WORD_HASH_BUCKETS))
            )
        ).alias("features"),
    )
    products = materialize(products)
    match_all_columns = {"cell": F.lit(0), "category": F.lit(None).cast("string")}
    probes = products.withColumnRenamed("productid", "probe").withColumns(
        match_all_columns
    )
    models = _fit_category_weights(products.where(F.col("split") == TRAIN)).withColumns(
        match_all_columns
    )
    best_matches = top_matches_by_cell(
        probes, models, mean_word_weights, 1, tile_items=_CATEGORIES_PER_TILE
    )
    predictions = best_matches.select("probe", "productid").toDF(
        "productid", "predicted_category"
    )
    return products.drop("features").join(predictions, "productid", "left")


def price_sensitivity(
    clicks: DataFrame, carts: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Predict each user's price sensitivity from the prices of the products they browse. Orders supply only labels."""
    click_counts = clicks.where(filled("userid")).groupBy("userid", "productid").count()
    prices = get_latest_products(inventory, "price", "sale_price", "on_sale").select(
        "productid",
        F.nullif(F.greatest(rules.effective_price(), F.lit(0.0)), F.lit(0.0)).alias(
            "price"
        ),
    )
    price = F.col("price")
    # Sublinear weighting: a repeat click adds signal, but less than a click on a different product.
    weight = F.when(price.isNotNull(), F.sqrt("count"))

    def smoothed_mean(value: Column) -> Column:
        """Compute a weighted mean that shrinks towards 0 for users with few clicks."""
        return null_to_zero(F.sum(weight * value) / (F.sum(weight) + 1))

    band_shares = [
        smoothed_mean((rules.price_sensitivity(price) == label).cast("int"))
        for label, _ in SENSITIVITY_THRESHOLDS
    ]
    clicks_by_user = lookup(click_counts, prices, ["productid"]).groupBy("userid")
    features = clicks_by_user.agg(
        F.array(smoothed_mean(F.log(price / 100)), *band_shares).alias("features")
    )

    known_label = F.when(filled("avg_order_price"), F.col("price_sensitivity"))
    examples = features.join(user_orders(carts), "userid", "left").select(
        "userid",
        _assign_split(known_label, F.col("userid") % 5 == 0),
        known_label.alias("known_sensitivity"),
        "features",
    )
    return _fit_predict(
        examples, "known_sensitivity", "predicted_sensitivity", "medium"
    )


def predict_purchase_propensity(clicks: DataFrame, carts: DataFrame) -> DataFrame:
    """Estimate the probability that the user makes a purchase within an hour of each session's last click."""
    examples = materialize(build_session_examples(clicks, carts))
    max_ts = examples.agg(F.max("last_ts")).first()[0] or 0
    is_recent = F.col("last_ts") > max_ts - _HOLDOUT_HOURS * HOUR_MS
    purchased = F.col("purchased")
    examples = examples.select(
        "*",
        _assign_split(purchased, is_recent),
        purchased.cast("double").alias("label"),
    )
    train_df = examples.where(F.col("split") == TRAIN)
    base_rate = train_df.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        scored = examples.withColumn(
            "probability", F.lit(0.5 if base_rate is None else base_rate)
        )
    else:
        _, log_odds = _fit_logistic_margins(train_df)
        scored = examples.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
    return scored.select(*SESSION_KEYS, "last_ts", "split", "purchased", "probability")


def build_session_examples(clicks: DataFrame, carts: DataFrame) -> DataFrame:
    """Build each session's label and ``features`` from its activity and the user's history as of its last click."""
    clicks = clicks.where(filled(*SESSION_KEYS, "ts"))
    purchases = carts.where(
        (F.col("action") == PURCHASE) & filled("userid", "ts")
    ).select("userid", "ts")
    sessions = materialize(clicks.groupBy(*SESSION_KEYS).agg(*session_aggregates()))
    events_by_kind = {
        "visits": sessions.select("userid", F.col("first_ts").alias("ts")),
        "adds": clicks.where(F.col("event_type") == CART_ADD).select("userid", "ts"),
        "purchases": purchases,
    }
    timeline = union_by_name(
        sessions.withColumnRenamed("last_ts", "ts"),
        *[df.withColumn("kind", F.lit(k)) for k, df in events_by_kind.items()],
    )
    is_session = F.col("kind").isNull()
    running_counts = {
        kind: running_sum((F.col("kind") == kind).cast("int"))
        for kind in events_by_kind
    }
    with_history = with_running(
        timeline, ["userid"], ["ts", is_session], inclusive=True, **running_counts
    ).where(is_session)
    window_start = F.try_add("ts", F.lit(1))
    log_counts = [
        F.log1p(name)
        for name in ("searches", "page_views", "cart_adds", *events_by_kind)
    ]
    return flag_followed_within(
        with_history, purchases, ["userid"], window_start, HOUR_MS, "purchased"
    ).select(
        *SESSION_KEYS,
        F.col("ts").alias("last_ts"),
        "purchased",
        F.array((F.col("cart_adds") > 0).cast("double"), *log_counts).alias("features"),
    )


def _assign_split(label: Column, is_holdout: Column) -> Column:
    return (
        F.when(label.isNull(), UNLABELLED)
        .when(is_holdout, TEST)
        .otherwise(TRAIN)
        .alias("split")
    )


def _fit_logistic_margins(train_df: DataFrame) -> list[Column]:
    """Fit a logistic regression of ``label`` on the ``features`` array and return one margin column per class.

    Only the coefficients are sent to executors. A fitted binary model references its SparkSession through its
    training summary, and a session that has observed any metric is not serializable.
    """
    estimator = LogisticRegression(maxIter=25, regParam=1e-4, tol=1e-4)
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.col("features")))
    )
    margins = [
        sum(F.col("features")[i] * weight for i, weight in enumerate(weights))
        + intercept
        for weights, intercept in zip(
            model.coefficientMatrix.toArray().tolist(),
            map(float, model.interceptVector),
        )
    ]
    return margins if len(margins) > 1 else [F.lit(0.0), *margins]


def _fit_category_weights(train_df: DataFrame) -> DataFrame:
    """Fit one row of word weights per category for ``mean_word_weights``.

    A word's weight is the log ratio of its overall count to its count outside the category.
    """
    occurrences = train_df.select("known_category", F.explode("features").alias("word"))
    category_word_counts = materialize(
        occurrences.groupBy("known_category", "word").count()
    )
    word_totals = category_word_counts.groupBy("word").agg(
        (F.sum("count") + _SMOOTHING).alias("total")
    )
    (grand_total,) = word_totals.agg(null_to_zero(F.sum("total"))).first()
    weight = F.log(F.col("total") / (F.col("total") - F.col("count"))).alias("weight")
    word_weights = F.collect_list(F.struct("word", weight))
    log_complement_total = F.log(grand_total - F.sum("count")).alias("base")
    model = F.struct(
        word_weights["word"].alias("words"),
        word_weights["weight"].alias("weights"),
        log_complement_total,
    )
    by_category = lookup(category_word_counts, word_totals, ["word"]).groupBy(
        F.col("known_category").alias("productid")
    )
    return materialize(by_category.agg(model.alias("features")))


def _fit_predict(
    examples: DataFrame, known: str, prediction_col: str, default_label: str
) -> DataFrame:
    """Fit a classifier for the low-cardinality label column ``known`` on the train split and predict for all rows."""
    examples = materialize(examples)
    passthrough_cols = examples.drop("features").columns
    train_df = examples.where(F.col("split") == TRAIN)
    classes = sorted(label for (label,) in train_df.select(known).distinct().collect())
    if len(classes) < 2:
        return examples.select(
            *passthrough_cols,
            F.lit(classes[0] if classes else default_label).alias(prediction_col),
        )
    labelled_df = train_df.withColumn(
        "label", F.array_position(F.lit(classes), F.col(known)) - 1.0
    )
    margins = F.array(*_fit_logistic_margins(labelled_df))
    argmax = F.array_position(margins, F.array_max(margins)).cast("int")
    return examples.select(
        *passthrough_cols, F.element_at(F.lit(classes), argmax).alias(prediction_col)
    )
