from dataclasses import replace

import pytest

from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    run_reference_query,
    write_exports,
)
from tillhouse import Exports, Lake, rebuild_silver
from tillhouse.jobs.silver import read_business_view
from tillhouse.marketplace import TABLES
from tillhouse.operators.joins import apply_lookup
from tillhouse.plans.runs import RunFailedError
from tillhouse.settings import (
    DIMENSION,
    Aggregation,
    Lookup,
    Rule,
    TableSpec,
    index_specs,
)


def test_rebuild_is_idempotent_and_registers_all_tables_with_audit_columns(
    spark, lake, odd_dir
):
    for _ in range(2):
        assert rebuild_silver(lake, Exports(spark, odd_dir)).succeeded
    for name in TABLES:
        catalog_df = spark.table(f"silver.{name}")
        assert_results_equal(catalog_df, lake.silver.table(name).read(1))
        has_audit_columns = {"ingestion_timestamp", "source_file", "batch_id"} <= set(
            catalog_df.columns
        )
        assert has_audit_columns == (name != "geolocation")
    assert_results_equal(
        read_business_view(lake, "products"),
        run_reference_query(odd_dir, "silver_products"),
    )


def test_deduplication_keeps_entire_latest_row_and_treats_null_as_a_key(
    spark, lake, tmp_path
):
    orders = [
        {
            "order_id": "a",
            "order_status": "delivered",
            "customer_id": "c",
            "batch_id": "batch_1",
            "line_no": 9,
        },
        {
            "order_id": "a",
            "order_status": "created",
            "batch_id": "batch_2",
            "line_no": 2**40,
        },
        {
            "order_id": "a",
            "order_status": "shipped",
            "batch_id": "batch_2",
            "line_no": 1,
        },
        {"order_status": "first"},
        {"order_status": "second"},
    ]
    rebuild_silver(
        lake, Exports(spark, write_exports(tmp_path, orders=orders)), ["orders"]
    )
    actual = collect_sorted_rows(
        lake.silver.read("orders"), "order_id", "order_status", "customer_id"
    )
    assert actual == [(None, "second", None), ("a", "created", None)]


def test_lookup_prefers_silver_and_falls_back_to_bronze(spark, lake, tmp_path):
    translations = [
        {"product_category_name": "c", "product_category_name_english": english}
        for english in ("old", "bronze")
    ]
    products = [{"product_id": "p", "product_category_name": "c"}]
    bronze = Exports(
        spark,
        write_exports(tmp_path, category_translation=translations, products=products),
    )

    def rebuild_and_get_english_names():
        rebuild_silver(lake, bronze, ["products"])
        return collect_sorted_rows(
            lake.silver.read("products"), "product_category_name_english", "source_file"
        )

    assert rebuild_and_get_english_names() == [("bronze", "products_dataset.csv")]
    lake.silver.table("category_translation").replace(
        spark.createDataFrame([("c", "silver")], list(translations[0]))
    )
    assert rebuild_and_get_english_names() == [("silver", "products_dataset.csv")]


@pytest.mark.parametrize("key_type", ["int", "bigint"])
@pytest.mark.parametrize(
    "how, expected",
    [
        (
            "left",
            [
                ("mine", None, "x", "none"),
                ("mine", 1, "x", "found"),
                ("mine", 2, "x", "none"),
            ],
        ),
        ("inner", [("mine", 1, "x", "found")]),
    ],
)
def test_composite_key_lookup_keeps_left_values_for_overlapping_columns(
    spark, key_type, how, expected
):
    df = spark.createDataFrame(
        [("mine", key, "x") for key in (1, 2, None)], "note string, a int, b string"
    )
    lookup_df = spark.createDataFrame(
        [(key, "x", "theirs", "found") for key in (1, None)],
        f"a {key_type}, b string, note string, extra string",
    )
    assert (
        collect_sorted_rows(
            apply_lookup(df, lookup_df, Lookup("t", ("a", "b"), how, {"extra": "none"}))
        )
        == expected
    )


def test_deduplicates_after_aggregation(spark, lake, tmp_path):
    payments = [
        {"order_id": "a", "payment_type": payment_type, "payment_value": value}
        for payment_type, value in (("voucher", "1"), ("wallet", "5"), ("voucher", "2"))
    ]
    aggregation = Aggregation(("order_id", "payment_type"), {"payment_value": "sum"})
    spec = replace(
        TABLES["order_payments"], aggregation=aggregation, dedup_keys=("order_id",)
    )
    bronze = Exports(spark, write_exports(tmp_path, order_payments=payments))
    rebuild_silver(Lake(spark, lake.root, {spec.name: spec}), bronze)
    assert collect_sorted_rows(
        lake.silver.read(spec.name), "payment_type", "payment_value"
    ) == [("voucher", 3.0)]


def test_errors_are_reported_per_table_without_blocking_other_tables(
    spark, lake, tmp_path
):
    data_dir = write_exports(
        tmp_path, sellers=[{"seller_id": "s", "seller_city": "as is"}]
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / "raw_orders.parquet").write_text("broken beyond reading")
    specs = TABLES | {
        "sellers": replace(TABLES["sellers"], rules=(Rule("seller_city", "shout"),)),
        "customers": replace(
            TABLES["customers"], rules=(Rule("planet", "upper_trim"),)
        ),
    }
    report = rebuild_silver(Lake(spark, lake.root, specs), Exports(spark, data_dir))

    assert {
        name for name, outcome in report.by_table.items() if outcome.status != "ok"
    } == {"orders", "customers"}
    assert "planet" in report.by_table["customers"].message
    assert "shout" in report.by_table["sellers"].message
    assert collect_sorted_rows(lake.silver.read("sellers"), "seller_city") == [
        ("as is",)
    ]
    assert len(lake.silver.tables()) == 7
    with pytest.raises(RunFailedError, match="planet"):
        report.raise_on_failure()


def test_deduplication_without_line_numbers_uses_order_by_or_falls_back_to_row_contents(
    spark, tmp_path
):
    def deduplicate(folder, rows, **spec_options):
        spark.createDataFrame(rows, "code string, revision int").write.parquet(
            f"{tmp_path}/{folder}/raw_rates.parquet"
        )
        specs = index_specs(
            TableSpec(
                "rates",
                DIMENSION,
                "rates.parquet",
                dedup_keys=("code",),
                **spec_options,
            )
        )
        lake = Lake(spark, specs=specs)
        rebuild_silver(
            lake, Exports(spark, f"{tmp_path}/{folder}", specs)
        ).raise_on_failure()
        return collect_sorted_rows(lake.silver.read("rates"), "code", "revision")

    versions = [("a", revision) for revision in range(20)]
    assert deduplicate("declared", versions, order_by=("revision",)) == [("a", 19)]
    assert deduplicate("forwards", versions) == deduplicate("backwards", versions[::-1])
