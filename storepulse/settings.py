"""Business constants for the store."""

# Intent is aggregated over sliding windows with a one-minute slide, aligned to whole minutes. A window closes once
# the watermark (latest click time minus the allowed lateness) reaches its end.
INTENT_WINDOW_MINUTES = 15
LATENESS_SECONDS = 5

# Clickstream event types and cart update actions.
VIEW = "product_view"
SEARCH = "search"
CART_ADD = "add_to_cart"
PURCHASE, RETURN = "purchase", "return"

# Placeholder for a category or price sensitivity that is not known yet.
UNKNOWN = "unknown"

# Bucket thresholds as (label, exclusive upper bound); the last label is the catch-all, including for nulls.
# A "high" price sensitivity means a low spender.
SENSITIVITY_THRESHOLDS = (("high", 80), ("medium", 120), ("low", None))
STOCK_THRESHOLDS = (("low", 20), ("medium", 50), ("high", None))
PRICE_TIER_THRESHOLDS = (("budget", 80), ("mid-range", 130), ("premium", None))

# Allowed effective price range for each price sensitivity, as inclusive (min, max). The bands overlap.
PRICE_BANDS = {"high": (None, 90), "medium": (80, 120), "low": (None, None)}

ORDERS_PER_DEMAND_POINT = 100
URGENT_STOCK_THRESHOLD = 20
NUM_PROMOTED_PRODUCTS = 3
PROMOTION_INTERVAL_SECONDS = 300
METRIC_INTERVAL_SECONDS = 15

# Number of products returned per search. Results within the tolerance of the top score are ranked by demand.
NUM_SEARCH_RESULTS = 5
SIMILARITY_TOLERANCE = 0.05
DEFAULT_CATEGORY = "lifestyle"

# Number of offsets at the end of each topic partition that count as recent.
TAIL_OFFSETS = 20_000
