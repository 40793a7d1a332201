"""Schema definitions for the retail tables and allowed values for their enum columns."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Documented values of the enum columns.
CATEGORIES = ("Denim", "Tops", "Footwear", "Accessories", "Outerwear")
EVENT_TYPES = ("page_view", "product_view", "add_to_cart", "search", "purchase")
LOYALTY_TIERS = ("Bronze", "Silver", "Gold", "Platinum")
CHANNELS = ("web", "mobile", "in-store")
DEVICE_TYPES = ("mobile", "desktop", "tablet")
OFFER_TYPES = ("discount", "bundle", "loyalty_bonus")

# Profile columns that contain personally identifiable information (PII).
PERSONAL_COLUMNS = ("first_name", "last_name", "email", "credit_card_last4")

STRING = StringType()
STRING_ARRAY = ArrayType(StringType())
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def _build_struct_fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


_PRODUCT_FIELDS = _build_struct_fields(
    product_id=STRING,
    name=STRING,
    category=STRING,
    subcategory=STRING,
    price=DOUBLE,
    brand=STRING,
    description=STRING,
    tags=STRING_ARRAY,
    created_at=TIMESTAMP,
)
_PROFILE_FIELDS = _build_struct_fields(
    customer_id=STRING,
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    credit_card_last4=STRING,
    age_bucket=STRING,
    gender=STRING,
    loyalty_tier=STRING,
    loyalty_points=INT,
    ltv_score=DOUBLE,
    preferred_categories=STRING_ARRAY,
    last_purchase_date=DATE,
    created_at=TIMESTAMP,
)
_PURCHASE_FIELDS = _build_struct_fields(
    transaction_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    quantity=INT,
    unit_price=DOUBLE,
    total_amount=DOUBLE,
    purchase_date=TIMESTAMP,
    channel=STRING,
)
_EVENT_FIELDS = _build_struct_fields(
    event_id=STRING,
    session_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    event_type=STRING,
    search_term=STRING,
    category=STRING,
    event_time=TIMESTAMP,
    device_type=STRING,
    referrer=STRING,
)
_OFFER_FIELDS = _build_struct_fields(
    offer_id=STRING,
    customer_id=STRING,
    offer_code=STRING,
    product_id=STRING,
    relevance_score=DOUBLE,
    offer_type=STRING,
    discount_pct=INT,
    expires_at=TIMESTAMP,
    created_at=TIMESTAMP,
    session_id=STRING,
)
_SESSION_FIELDS = _build_struct_fields(
    session_id=STRING,
    customer_id=STRING,
    last_seen=TIMESTAMP,
    current_category=STRING,
    cart_items=STRING,
    intent_snapshot=STRING,
)

# Schemas of the four core tables as exported to CSV by storefronts.
LANDING_SCHEMAS = {
    "products": StructType(_PRODUCT_FIELDS),
    "customer_profiles": StructType(_PROFILE_FIELDS),
    "purchase_history": StructType(_PURCHASE_FIELDS),
    "clickstream_events": StructType(_EVENT_FIELDS),
}
CORE_TABLES = tuple(LANDING_SCHEMAS)

# Clustering keys for each core table, chosen to match its most common lookups.
CLUSTER_KEYS = {
    "products": ("category", "brand"),
    "customer_profiles": ("loyalty_tier", "age_bucket"),
    "purchase_history": ("customer_id", "purchase_date"),
    "clickstream_events": ("customer_id", "event_type"),
}

TABLE_SCHEMAS = {
    **LANDING_SCHEMAS,
    "clickstream_events": StructType(
        _EVENT_FIELDS + _build_struct_fields(landed_at=TIMESTAMP)
    ),
    "product_changes": StructType(
        _build_struct_fields(change_id=LONG, change_type=STRING, changed_at=TIMESTAMP)
        + _PRODUCT_FIELDS
    ),
    "token_vectors": StructType(
        _build_struct_fields(token=STRING, embedding=ArrayType(FloatType()))
    ),
    "landing_lines": StructType(
        _build_struct_fields(
            line_id=LONG,
            dataset=STRING,
            file_name=STRING,
            line_no=INT,
            line_text=STRING,
        )
    ),
    "personalized_offers": StructType(_OFFER_FIELDS),
    "offer_inserts": StructType(
        _build_struct_fields(insert_id=LONG, received_at=TIMESTAMP)
        + _OFFER_FIELDS
        + _build_struct_fields(unset_columns=STRING_ARRAY)
    ),
    "session_writes": StructType(
        _build_struct_fields(write_id=LONG, received_at=TIMESTAMP)
        + _SESSION_FIELDS
        + _build_struct_fields(unset_columns=STRING_ARRAY)
    ),
    "assistant_calls": StructType(
        _build_struct_fields(
            call_id=LONG,
            called_at=TIMESTAMP,
            request_body=STRING,
            status_code=INT,
            response_body=STRING,
        )
    ),
    "portal_lookups": StructType(
        _build_struct_fields(
            lookup_id=LONG,
            looked_up_at=TIMESTAMP,
            search_by=STRING,
            search_text=STRING,
            caller_roles=STRING_ARRAY,
        )
    ),
}

OFFER_COLUMNS = tuple(field.name for field in _OFFER_FIELDS)
SESSION_COLUMNS = tuple(field.name for field in _SESSION_FIELDS)
