"""The marketplace's nine source tables: file names, raw column types, cleaning rules and keys."""

from tillhouse.settings import (
    DIMENSION,
    FACT,
    Aggregation,
    Lookup,
    Rule,
    TableSpec,
    index_specs,
)

UNKNOWN = "unknown"

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Order statuses, in lifecycle order.
ORDER_STAGES = ("created", "approved", "shipped", "delivered")

# Orders in these states will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")

REVIEW_COMMENTS = ("review_comment_title", "review_comment_message")

ITEM_KEY = ("order_id", "order_item_id")
PAYMENT_KEY = ("order_id", "payment_sequential")


def _address_table_spec(entity: str) -> TableSpec:
    """Build the spec for sellers or customers, which share a schema: id, zip prefix, city and state."""
    key, zip_prefix, city, state = (
        f"{entity}_{name}" for name in ("id", "zip_code_prefix", "city", "state")
    )
    return TableSpec(
        f"{entity}s",
        DIMENSION,
        f"{entity}s_dataset.csv",
        columns=dict.fromkeys((key, zip_prefix, city, state), "string"),
        rules=(
            Rule(zip_prefix, "cast_string"),
            Rule(city, "initcap_trim"),
            Rule(state, "upper_trim"),
        ),
        dedup_keys=(key,),
        merge_keys=(key,),
    )


TABLES = index_specs(
    TableSpec(
        "category_translation",
        DIMENSION,
        "product_category_name_translation.csv",
        columns={
            "product_category_name": "string",
            "product_category_name_english": "string",
        },
        dedup_keys=("product_category_name",),
        merge_keys=("product_category_name",),
    ),
    TableSpec(
        "geolocation",
        DIMENSION,
        "geolocation_dataset.csv",
        columns={
            "geolocation_zip_code_prefix": "string",
            "geolocation_lat": "double",
            "geolocation_lng": "double",
            "geolocation_city": "string",
            "geolocation_state": "string",
        },
        rules=(Rule("geolocation_zip_code_prefix", "cast_string"),),
        aggregation=Aggregation(
            group_by=("geolocation_zip_code_prefix",),
            measures={
                "geolocation_lat": "avg",
                "geolocation_lng": "avg",
                "geolocation_city": "first",
                "geolocation_state": "first",
            },
        ),
        merge_keys=("geolocation_zip_code_prefix",),
    ),
    _address_table_spec("seller"),
    _address_table_spec("customer"),
    TableSpec(
        "products",
        DIMENSION,
        "products_dataset.csv",
        # The source misspells "length".
        columns={
            "product_id": "string",
            "product_category_name": "string",
            "product_name_lenght": "int",
            "product_description_lenght": "int",
        },
        rules=(
            Rule("product_category_name", "fill_null", default=UNKNOWN),
            Rule("product_name_lenght", "rename", new_name="product_name_length"),
            Rule(
                "product_description_lenght",
                "rename",
                new_name="product_description_length",
            ),
        ),
        lookup=Lookup(
            "category_translation",
            on=("product_category_name",),
            fill={"product_category_name_english": UNKNOWN},
        ),
        dedup_keys=("product_id",),
        merge_keys=("product_id",),
    ),
    TableSpec(
        "orders",
        FACT,
        "orders_dataset.csv",
        columns=dict.fromkeys(
            ("order_id", "customer_id", "order_status", *ORDER_TIMES), "string"
        ),
        rules=tuple(Rule(column, "to_timestamp") for column in ORDER_TIMES),
        dedup_keys=("order_id",),
        merge_keys=("order_id",),
    ),
    TableSpec(
        "order_items",
        FACT,
        "order_items_dataset.csv",
        columns={
            "order_id": "string",
            "order_item_id": "int",
            "product_id": "string",
            "seller_id": "string",
            "price": "string",
            "freight_value": "string",
        },
        rules=(Rule("price", "cast_double"), Rule("freight_value", "cast_double")),
        dedup_keys=ITEM_KEY,
        merge_keys=ITEM_KEY,
    ),
    TableSpec(
        "order_payments",
        FACT,
        "order_payments_dataset.csv",
        columns={
            "order_id": "string",
            "payment_sequential": "int",
            "payment_type": "string",
            "payment_installments": "string",
            "payment_value": "string",
        },
        rules=(
            Rule("payment_type", "replace_value", old="not_defined", new=UNKNOWN),
            Rule("payment_installments", "cast_int"),
            Rule("payment_value", "cast_double"),
        ),
        # No dedup_keys: Silver keeps every payment row, including duplicates.
        merge_keys=PAYMENT_KEY,
    ),
    TableSpec(
        "order_reviews",
        FACT,
        "order_reviews_dataset.csv",
        columns={
            "review_id": "string",
            "order_id": "string",
            "review_score": "string",
            "review_comment_title": "string",
            "review_comment_message": "string",
            "review_creation_date": "string",
            "review_answer_timestamp": "string",
        },
        rules=(
            Rule("review_score", "cast_int"),
            Rule("review_comment_title", "fill_null"),
            Rule("review_comment_message", "fill_null"),
            Rule("review_creation_date", "to_timestamp"),
            Rule("review_answer_timestamp", "to_timestamp"),
        ),
        dedup_keys=("review_id",),
        merge_keys=("review_id",),
        multi_line=True,
    ),
)
