"""Explicit schemas for the store's messages and tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
INSTANT = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
VECTOR = ArrayType(FloatType())


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Message payloads. ``ts`` and a numeric ``updated_at`` are epoch milliseconds from the producer's clock.
CLICK = struct(
    event_id=TEXT,
    userid=LONG,
    session_id=TEXT,
    event_type=TEXT,
    productid=TEXT,
    category=TEXT,
    query=TEXT,
    ts=LONG,
)
CART_UPDATE = struct(
    order_id=LONG, userid=LONG, productid=TEXT, price=DOUBLE, action=TEXT, ts=LONG
)
OFFER = struct(
    name=TEXT,
    brand=TEXT,
    category=TEXT,
    price=DOUBLE,
    sale_price=DOUBLE,
    on_sale=FLAG,
    stock=INT,
)
INVENTORY = struct(
    struct(productid=TEXT), OFFER, sizes_available=ArrayType(INT), updated_at=LONG
)
METADATA = struct(
    productid=TEXT,
    name=TEXT,
    description=TEXT,
    attributes=ArrayType(TEXT),
    avg_rating=DOUBLE,
    review_count=INT,
    gender=TEXT,
    weight_grams=INT,
    drop_mm=INT,
    similar_products=ArrayType(TEXT),
    updated_at=LONG,
)
INTENT = struct(
    recent_page_views=LONG,
    recent_searches=LONG,
    recent_cart_adds=LONG,
    active_interest_category=TEXT,
    active_interest_events=LONG,
)
USER_PROFILE = struct(
    struct(userid=LONG),
    INTENT,
    intent_window_minutes=INT,
    total_orders=LONG,
    total_purchases=LONG,
    total_returns=LONG,
    avg_order_price=DOUBLE,
    price_sensitivity=TEXT,
    updated_at=TEXT,
)
PRODUCT_PROFILE = struct(
    struct(productid=TEXT),
    OFFER,
    total_orders=LONG,
    demand_score=DOUBLE,
    stock_trend=TEXT,
    avg_rating=DOUBLE,
    updated_at=TEXT,
)
INDEX_ENTRY = struct(
    productid=TEXT,
    name=TEXT,
    category=TEXT,
    price_tier=TEXT,
    avg_rating=DOUBLE,
    document=TEXT,
    embedding=VECTOR,
)
SEARCH_RESULTS = ArrayType(struct(productid=TEXT, similarity_score=DOUBLE))
RECOMMENDATION_PAYLOAD = struct(
    run_id=TEXT, userid=LONG, agent_type=TEXT, recommendation=TEXT
)
RECOMMENDATION = struct(RECOMMENDATION_PAYLOAD, timestamp=TEXT)

CLICK_TOPIC = "clickstream"
CART_TOPIC = "cart-updates"
INVENTORY_TOPIC = "inventory"
METADATA_TOPIC = "product-metadata"
USER_PROFILE_TOPIC = "live-user-profile"
PRODUCT_PROFILE_TOPIC = "live-product-profile"
RECOMMENDATION_TOPIC = "recommendations"

TOPIC_SCHEMAS = {
    CLICK_TOPIC: CLICK,
    CART_TOPIC: CART_UPDATE,
    INVENTORY_TOPIC: INVENTORY,
    METADATA_TOPIC: METADATA,
    USER_PROFILE_TOPIC: USER_PROFILE,
    PRODUCT_PROFILE_TOPIC: PRODUCT_PROFILE,
    RECOMMENDATION_TOPIC: RECOMMENDATION,
}

# Maps each topic produced by the storefront to the table that stores its decoded messages.
EVENT_TABLES = {
    CLICK_TOPIC: "clickstream",
    CART_TOPIC: "cart_updates",
    INVENTORY_TOPIC: "inventory",
    METADATA_TOPIC: "product_metadata",
}

KEYED_MESSAGE = struct(msg_key=TEXT, msg_value=TEXT)
LOG_POSITION = struct(log_offset=LONG, logged_at=INSTANT)

TABLE_SCHEMAS = {
    "clickstream": struct(LOG_POSITION, CLICK),
    "cart_updates": struct(LOG_POSITION, CART_UPDATE),
    "inventory": struct(LOG_POSITION, INVENTORY),
    "product_metadata": struct(LOG_POSITION, METADATA),
    "user_profile_log": struct(LOG_POSITION, USER_PROFILE, tombstone=FLAG),
    "product_profile_log": struct(LOG_POSITION, PRODUCT_PROFILE, tombstone=FLAG),
    "recommendations": struct(LOG_POSITION, RECOMMENDATION_PAYLOAD, published_at=TEXT),
    "tool_calls": struct(
        call_id=LONG,
        called_at=INSTANT,
        tool=TEXT,
        userid=LONG,
        productid=TEXT,
        price_sensitivity=TEXT,
        avg_order_price=TEXT,
        category=TEXT,
        query=TEXT,
        recommendation=TEXT,
        agent_type=TEXT,
    ),
    "topic_log": struct(
        struct(topic=TEXT, log_partition=INT), LOG_POSITION, KEYED_MESSAGE
    ),
    "product_vectors": struct(productid=TEXT, category=TEXT, embedding=VECTOR),
    "query_vectors": struct(query=TEXT, embedding=VECTOR),
}
