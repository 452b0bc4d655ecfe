"""Business gauges over the current profiles, their history, and the dashboard panels."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import rules
from storepulse.functions.clock import tick_to_timestamp
from storepulse.functions.money import Total, two_decimals
from storepulse.functions.nulls import (
    null_to_empty,
    null_to_false,
    null_to_unknown,
    null_to_zero,
)
from storepulse.functions.payloads import to_json_payload
from storepulse.operators.frames import create_literal_df, union_by_name
from storepulse.operators.history import build_validity_intervals
from storepulse.operators.ordered import (
    running_sum,
    top_k_overall,
    top_k_per_group,
    with_rank,
    with_running,
)
from storepulse.operators.snapshots import drop_tombstones
from storepulse.settings import METRIC_INTERVAL_SECONDS


class Kpi(NamedTuple):
    """An overall gauge: the sum of per-profile contributions, or a mean if ``per`` names a denominator column."""

    column: str
    metric: str
    total: str
    per: str | None = None

    def value(self) -> Column:
        amount = Total(F.col(self.total), F.col(f"outsized_{self.total}"))
        return null_to_zero(
            amount.mean(F.col(self.per)) if self.per else self.total
        ).alias(self.column)


# Overall gauges, each with its column name in wide tables and its exported metric name.
USER_KPIS = (
    Kpi("live_users", "live_users_total", "users"),
    Kpi("valid_users", "valid_user_profiles_total", "valid"),
    Kpi("avg_order_price", "avg_order_price_all", "spend", per="spenders"),
)
PRODUCT_KPIS = (
    Kpi("live_products", "live_products_total", "products"),
    Kpi("low_stock_products", "low_stock_products_total", "scarce"),
    Kpi("products_on_sale", "products_on_sale_total", "discounted"),
    Kpi("avg_effective_price", "avg_effective_product_price", "prices", per="products"),
)
# Gauges with one value per label.
BY_SENSITIVITY, BY_CATEGORY, BY_AGENT = BREAKDOWNS = (
    "users_by_price_sensitivity",
    "users_by_active_category",
    "recommendations_total",
)

# Profile fields needed to build a metric sample.
SAMPLED_USER_FIELDS = (
    "userid active_interest_category price_sensitivity recent_searches recent_cart_adds total_orders avg_order_price"
).split()
SAMPLED_PRODUCT_FIELDS = "productid name category price sale_price on_sale stock stock_trend demand_score".split()

# Dashboard panels mapped to their gauges: single values, full breakdowns, and lists with their row limits.
FIGURE_PANELS = {
    "valid_users": "valid_user_profiles_total",
    "products": "live_products_total",
    "low_stock": "low_stock_products_total",
    "recommendations": "recommendations_total",
    "avg_spend": "avg_order_price_all",
    "avg_price": "avg_effective_product_price",
}
BREAKDOWN_PANELS = {
    "sensitivity": "users_by_price_sensitivity",
    "category": "users_by_active_category",
}
LIST_PANELS = {
    "top_prices": "product_effective_price",
    "user_context": "user_profile_info",
    "product_context": "product_profile_info",
}
TOP_PRICES, CONTEXT_ROWS = 10, 12


def compute_user_kpis(users: DataFrame) -> DataFrame:
    """Return one row with the live and valid user counts and the mean spend of valid users with nonzero spend."""
    return _compute_kpis(users, _user_contributions(), USER_KPIS)


def compute_product_kpis(products: DataFrame) -> DataFrame:
    """Return one row with the live, low-stock and on-sale product counts and the mean effective price."""
    return _compute_kpis(products, _product_contributions(), PRODUCT_KPIS)


def count_by(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count the rows for each value of ``column`` as ``count_col``, grouping nulls under 'unknown'."""
    return df.groupBy(null_to_unknown(column).alias(column)).agg(
        F.count("*").alias(count_col)
    )


def sum_event_counts(events_by_agent: DataFrame) -> DataFrame:
    """Return one row with the sum of ``events`` over all agent types."""
    return events_by_agent.agg(null_to_zero(F.sum("events")).alias("events"))


def compute_product_gauges(products: DataFrame) -> DataFrame:
    """Return the stock and unrounded effective price of every product."""
    price = rules.effective_price().alias("effective_price")
    return products.select(
        "productid", "name", "category", null_to_zero("stock").alias("stock"), price
    )


def get_top_priced_products(products: DataFrame, limit: int = TOP_PRICES) -> DataFrame:
    """Return the gauges of the top ``limit`` products, ranked by effective price."""
    return top_k_overall(
        compute_product_gauges(products),
        [F.desc("effective_price"), "productid"],
        limit,
    )


def build_user_context_table(users: DataFrame) -> DataFrame:
    """Format each valid user's context as string labels for the dashboard."""
    return users.where(rules.is_valid_user()).select(*_user_label_columns())


def build_product_context_table(products: DataFrame) -> DataFrame:
    """Format each product's price, stock and demand as string labels for the dashboard."""
    return products.select(*_product_label_columns())


def compute_gauge_totals(
    users: DataFrame,
    products: DataFrame,
    recommendations: DataFrame,
    *previous_totals: DataFrame,
) -> DataFrame:
    """Sum the inputs to the summary gauges for each label combination, including any ``previous_totals``.

    Profiles may have a ``sign`` column; a negative sign retracts the row's contribution.
    """

    def select_signed_contributions(
        profiles: DataFrame, contributions: dict[str, Column], *labels: Column
    ) -> DataFrame:
        is_retraction = (
            F.col("sign") < 0 if "sign" in profiles.columns else F.lit(False)
        )
        amounts = [
            F.when(is_retraction, -value).otherwise(value).alias(name)
            for name, value in contributions.items()
        ]
        return profiles.select(*labels, *amounts)

    sensitivity = null_to_unknown("price_sensitivity")
    category = null_to_unknown("active_interest_category")
    all_contributions = union_by_name(
        select_signed_contributions(
            users,
            _user_contributions(),
            sensitivity.alias(BY_SENSITIVITY),
            category.alias(BY_CATEGORY),
        ),
        select_signed_contributions(products, _product_contributions()),
        recommendations.select(
            null_to_unknown("agent_type").alias(BY_AGENT), F.lit(1).alias("events")
        ),
        *previous_totals,
    )
    return _sum_by_keys(all_contributions, BREAKDOWNS)


def compute_summary_gauges(totals: DataFrame) -> DataFrame:
    """Convert ``compute_gauge_totals`` output to the ten low-cardinality gauges as ``metric``, ``label``, ``value``."""

    def build_gauge(
        metric: Column | str, label: Column | str, *values: Column
    ) -> Column:
        value_cols = [value.cast("double").alias("value") for value in values]
        return F.struct(
            F.lit(metric).alias("metric"), F.lit(label).alias("label"), *value_cols
        )

    # The empty metric name groups the overall gauges, which are emitted even when there are no profiles.
    groups = F.array(
        build_gauge("", ""), *[build_gauge(name, F.col(name)) for name in BREAKDOWNS]
    )
    labelled = (
        totals.select(F.inline(groups), "*")
        .drop(*BREAKDOWNS)
        .where(F.col("label").isNotNull())
    )
    keys = ["metric", "label"]
    sums = _sum_by_keys(
        union_by_name(
            labelled, create_literal_df(totals.sparkSession, keys, [("", "")])
        ),
        keys,
    )

    is_overall = F.col("metric") == ""
    count = F.coalesce("users", "events")
    overall = F.array(
        *[build_gauge(kpi.metric, "", kpi.value()) for kpi in USER_KPIS + PRODUCT_KPIS]
    )
    gauges = F.when(is_overall, overall).when(
        count > 0, F.array(build_gauge(F.col("metric"), F.col("label"), count))
    )
    return sums.select(F.inline(gauges))


def build_metric_sample(
    users: DataFrame, products: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Build one sample of all 14 gauges. Per-user and per-product gauges carry extra labels as JSON in ``details``."""

    def build_gauge(
        metric: str, label_col: str, value: Column, details: Sequence[Column]
    ) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            F.col(label_col).cast("string").alias("label"),
            value.cast("double").alias("value"),
            to_json_payload(*details).alias("details"),
        )

    product_details = [null_to_empty(name).alias(name) for name in ("name", "category")]
    per_product = F.array(
        build_gauge(
            "product_stock", "productid", null_to_zero("stock"), product_details
        ),
        build_gauge(
            "product_effective_price",
            "productid",
            rules.effective_price(),
            product_details,
        ),
        build_gauge(
            "product_profile_info", "productid", F.lit(1), _product_label_columns()
        ),
    )
    per_user = F.array(
        build_gauge("user_profile_info", "userid", F.lit(1), _user_label_columns())
    )
    return union_by_name(
        compute_summary_gauges(compute_gauge_totals(users, products, recommendations)),
        products.select(F.inline(per_product)),
        users.where(rules.is_valid_user()).select(F.inline(per_user)),
    ).withColumn("sampled_at", F.current_timestamp())


def dashboard_panels(sample: DataFrame) -> DataFrame:
    """Build the rows of the 11 dashboard panels from one metric sample."""

    def select_panel_rows(panel_metrics: dict[str, str]) -> DataFrame:
        panel = F.coalesce(
            *[
                F.when(F.col("metric") == metric, name)
                for name, metric in panel_metrics.items()
            ]
        )
        return sample.where(F.col("metric").isin(*panel_metrics.values())).select(
            panel.alias("panel"), "label", "value"
        )

    figures = (
        select_panel_rows(FIGURE_PANELS)
        .agg(
            *[
                null_to_zero(
                    F.sum(F.when(F.col("panel") == name, F.col("value")))
                ).alias(name)
                for name in FIGURE_PANELS
            ]
        )
        .unpivot([], list(FIGURE_PANELS), "panel", "value")
        .select("panel", F.lit(1).alias("position"), F.lit("").alias("label"), "value")
    )
    breakdowns = with_rank(
        select_panel_rows(BREAKDOWN_PANELS), ["panel"], ["label"], "position"
    )
    # Context gauges always have the value 1, so the same sort order works for all three lists.
    userid = F.when(F.col("panel") == "user_context", F.col("label").try_cast("long"))
    lists = top_k_per_group(
        select_panel_rows(LIST_PANELS),
        ["panel"],
        [F.desc("value"), userid, "label"],
        CONTEXT_ROWS,
    )
    lists = lists.where(
        (F.col("panel") != "top_prices") | (F.col("rank") <= TOP_PRICES)
    )
    panels = union_by_name(
        figures, breakdowns, lists.withColumnRenamed("rank", "position")
    )
    return panels.withColumn("position", F.col("position").cast("int"))


def metric_history(
    user_log: DataFrame,
    product_log: DataFrame,
    interval_seconds: int = METRIC_INTERVAL_SECONDS,
) -> DataFrame:
    """Compute the overall gauges at every sampling tick that follows a change in either profile changelog.

    Each version adds its contribution at the tick when it becomes current and retracts it when superseded; the
    gauges are the running totals of those deltas. Amounts are decimals, so retractions leave no rounding error.
    """

    def select_contributions(
        log: DataFrame, key: str, contributions: dict[str, Column]
    ) -> DataFrame:
        contribution_cols = [value.alias(name) for name, value in contributions.items()]
        return drop_tombstones(log).select(
            key, "log_offset", "logged_at", *contribution_cols
        )

    user_measures = _user_contributions()
    product_measures = _product_contributions()
    measures = [*user_measures, *product_measures]
    versions = union_by_name(
        select_contributions(user_log, "userid", user_measures),
        select_contributions(product_log, "productid", product_measures),
    )
    intervals = build_validity_intervals(
        versions, ["userid", "productid"], interval_seconds
    )

    weight = F.coalesce(F.col("until") > F.col("tick"), F.lit(True)).cast("int")
    addition = F.struct("tick", weight.alias("sign"))
    retraction = F.struct(F.col("until").alias("tick"), (-weight).alias("sign"))
    sign = F.col("sign")
    deltas = (
        intervals.select(*measures, F.inline(F.array(addition, retraction)))
        .where(F.col("tick").isNotNull())
        .groupBy("tick")
        .agg(
            *[
                F.sum(F.when(sign > 0, F.col(name)).when(sign < 0, -F.col(name))).alias(
                    f"d_{name}"
                )
                for name in measures
            ]
        )
    )
    totals = {name: running_sum(F.col(f"d_{name}")) for name in measures}
    return with_running(deltas, [], ["tick"], inclusive=True, **totals).select(
        tick_to_timestamp(F.col("tick"), interval_seconds).alias("sampled_at"),
        *[kpi.value() for kpi in USER_KPIS + PRODUCT_KPIS],
    )


def _user_contributions() -> dict[str, Column]:
    is_spender = null_to_false(rules.is_valid_user() & (F.col("avg_order_price") != 0))
    spend = Total.of(F.when(is_spender, F.col("avg_order_price")))
    return {
        "users": F.lit(1),
        "valid": rules.is_valid_user().cast("int"),
        "spenders": is_spender.cast("int"),
        "spend": spend.ordinary,
        "outsized_spend": spend.outsized,
    }


def _product_contributions() -> dict[str, Column]:
    price = Total.of(rules.effective_price())
    return {
        "products": F.lit(1),
        "scarce": F.col("stock_trend").eqNullSafe("low").cast("int"),
        "discounted": null_to_false("on_sale").cast("int"),
        "prices": price.ordinary,
        "outsized_prices": price.outsized,
    }


def _compute_kpis(
    profiles: DataFrame, contributions: dict[str, Column], kpis: Sequence[Kpi]
) -> DataFrame:
    totals = profiles.agg(
        *[F.sum(value).alias(name) for name, value in contributions.items()]
    )
    return totals.select(*[kpi.value() for kpi in kpis])


def _sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )


def _user_label_columns() -> list[Column]:
    return [
        F.col("userid").cast("string").alias("userid"),
        null_to_empty("active_interest_category").alias("category"),
        null_to_empty("price_sensitivity").alias("price_sensitivity"),
        *[
            null_to_zero(name).cast("string").alias(name)
            for name in ("recent_searches", "recent_cart_adds", "total_orders")
        ],
        two_decimals(null_to_zero("avg_order_price")).alias("avg_order_price"),
    ]


def _product_label_columns() -> list[Column]:
    return [
        *[
            null_to_empty(name).alias(name)
            for name in ("productid", "name", "category")
        ],
        two_decimals(null_to_zero("price")).alias("price"),
        null_to_empty(two_decimals(F.col("sale_price"))).alias("sale_price"),
        two_decimals(rules.effective_price()).alias("effective_price"),
        null_to_false("on_sale").cast("string").alias("on_sale"),
        null_to_zero("stock").cast("string").alias("stock"),
        null_to_empty("stock_trend").alias("stock_trend"),
        two_decimals(null_to_zero("demand_score")).alias("demand_score"),
    ]
