"""A marketplace dataset large enough to measure shuffle and storage sizes. All ids and records are synthetic."""

from hashlib import md5

from pyspark.sql.functions import col

from tests.support import collect_sorted_rows, write_exports
from tillhouse import Exports, rebuild_gold, rebuild_silver
from tillhouse.plans import gold
from tillhouse.plans.silver import SilverView

LINE_COUNT = 20_000

# Total size of one id column across all order lines.
ID_BYTES = 32 * LINE_COUNT


def synthetic_id(entity, index):
    return md5(f"{entity} {index}".encode()).hexdigest()


def generate_bulk_dataset():
    """Generate 20-line orders in batch 1. Only the first order, whose customer has no others, is from 2022."""
    orders = [
        {
            "order_id": synthetic_id("order", i),
            "customer_id": synthetic_id("customer", i),
        }
        | {"order_purchase_timestamp": "2023-03-01" if i else "2022-03-01"}
        for i in range(LINE_COUNT // 20)
    ]
    items = [
        {
            "order_id": synthetic_id("order", i // 20),
            "order_item_id": i % 20,
            "price": "10",
            "freight_value": "1",
        }
        | {
            "product_id": synthetic_id("product", i),
            "seller_id": synthetic_id("seller", i),
        }
        for i in range(LINE_COUNT)
    ]
    first_order_key = {"order_id": orders[0]["order_id"]}
    return {
        "orders": orders,
        "order_items": items,
        "order_payments": [
            first_order_key | {"payment_sequential": 1, "payment_value": "220"}
        ],
        "order_reviews": [first_order_key | {"review_id": "r", "review_score": "4"}],
    }


def populate_bronze(lake, export_dir, dataset):
    exports = Exports(lake.spark, write_exports(export_dir, **dataset))
    for name, rows in dataset.items():
        for batch_id in {row.get("batch_id", "batch_1") for row in rows}:
            lake.bronze.table(name).append(
                exports.read(name).filter(col("batch_id") == batch_id),
                batch_id=batch_id,
            )


def populate_layers(lake, export_dir, dataset):
    populate_bronze(lake, export_dir, dataset)
    (
        rebuild_silver(lake, tables=gold.FACT_SOURCES) + rebuild_gold(lake)
    ).raise_on_failure()


def assert_gold_consistent_with_bronze(lake):
    fact_df = gold.fact_order_items(
        SilverView(lake.bronze, lake.specs)
    ).localCheckpoint()
    assert collect_sorted_rows(lake.gold.read(gold.FACT_TABLE)) == collect_sorted_rows(
        fact_df
    )
    for name, summarise in gold.SUMMARIES.items():
        assert collect_sorted_rows(
            lake.gold.table(name).read(hidden=True)
        ) == collect_sorted_rows(summarise(fact_df))
