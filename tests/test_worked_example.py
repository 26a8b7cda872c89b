"""End-to-end tests on a five-vehicle fleet, small enough to compute every expected result by hand.

All names are fictional.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, write_input_tables
from waybill.operators.constraints import ConstraintViolationError
from waybill.plans.distribution.bookings import booking_linked_insert
from waybill.plans.distribution.fragments import (
    remote_shipments_by_status,
    shipment_fragmentation,
)
from waybill.plans.distribution.placement import two_store_placement
from waybill.plans.graphs.facts import isa_closure, isa_inference
from waybill.plans.graphs.hierarchy import hierarchy_closure
from waybill.plans.lifecycle.loading import fleet_store_load, rejected_table_name
from waybill.plans.register.changes import vehicle_cascade_delete
from waybill.plans.reports.crews import top_driver
from waybill.plans.reports.finance import (
    revenue_by_vehicle_type,
    vehicle_balance,
    vehicle_financial_summary,
)
from waybill.plans.reports.servicing import (
    most_maintained_vehicle,
    top_avg_maintenance_cost,
    vehicle_downtime,
)
from waybill.plans.workshop.changes import (
    QUARANTINE,
    maintenance_cost_rise,
)
from waybill.plans.workshop.guards import (
    budget_cap_guard,
    limit_guard_inserts,
    limit_guard_mixed_transactions,
)
from waybill.plans.workshop.limits import append_limit_rule, spending_alerts
from waybill.plans.workshop.totals import audit_total_rise, listed_vehicle_repricing
from waybill.schema import MAINTENANCE, PAYMENTS, SHIPMENTS, VEHICLE_AUDIT, VEHICLES
from waybill.sources.stores import Stores
from waybill.views import register_views

pytestmark = pytest.mark.concurrent

DAY = "2025-10-20"
# "Chilled van" reaches "Vehicle" via two paths of different lengths; "Strap" has no path to "Vehicle".
TYPE_HIERARCHY = [
    ("Chilled van", "Van"),
    ("Chilled van", "Cold store"),
    ("Van", "Vehicle"),
    ("Cold store", "Special body"),
]
TYPE_HIERARCHY += [
    ("Special body", "Vehicle"),
    ("Tipper", "Special body"),
    ("Strap", "Spare"),
]
EXAMPLE_TABLES = {
    "vehicles": [
        (1, "Rigid", "P-1", "Truck", "Retired", 9000),
        (2, "Artic", "P-2", "Truck", "Under Maintenance", 9000),
        (3, "Van", "P-3", "Van", "Active", 900),
        (4, "Rigid", "P-4", "Truck", "Active", 9000),
        (5, "Rigid", "P-5", "Truck", "Active", 9000),
    ],
    "drivers": [(key, f"Name {key}", f"L-{key}", None, 3) for key in (1, 2, 3, 4)],
    "routes": [(key, "Depot", f"Town {key}", 100, "Rural") for key in (1, 2, 3, 4, 5)],
    "shipments": [
        (1, 1, 1, 1, DAY, DAY, "Delivered"),
        (2, 2, 2, 2, DAY, DAY, "Delivered"),
        (3, 3, 3, 3, DAY, DAY, "In Transit"),
        (4, 4, 1, 4, DAY, DAY, "Delivered"),
        (5, 1, 2, 5, DAY, DAY, "Pending"),
    ],
    "payments": [
        (key, key, amount, "Bank", DAY)
        for key, amount in enumerate((5000, 1200, 3000, 2500, 1800), 1)
    ],
    "maintenance": [
        (1, 1, "2025-10-05", 500, None),
        (2, 2, "2025-10-07", 1320, None),
        (3, 3, "2025-10-08", 2000, None),
        (4, 1, "2025-10-12", 750, None),
        (5, 4, "2025-10-10", 600, None),
    ],
    "business_limits": [("LIMIT_001", 100000, "Y")],
    "hier": [(1, 3), (1, 4), (2, 5), (3, 6), (3, 7), (4, 8)],
    "triple": [(subtype, "isA", supertype) for subtype, supertype in TYPE_HIERARCHY],
}


def make_bill_insert(change_id, vehicle_id, cost):
    return change_id, change_id, "insert", DAY, None, vehicle_id, DAY, cost, None, None


def test_standard_reports(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "fleet", **EXAMPLE_TABLES)
    assert revenue_by_vehicle_type(spark, data_dir).collect() == [
        ("Van", 3000),
        ("Truck", 10500),
    ]
    assert collect_sorted_rows(vehicle_downtime(spark, data_dir)) == [
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert top_driver(spark, data_dir).collect() == [(1, "Name 1", 2)]
    assert most_maintained_vehicle(spark, data_dir).collect() == [("P-1", 2)]
    assert top_avg_maintenance_cost(spark, data_dir).collect() == [
        (3, 2000),
        (2, 1320),
        (1, 625),
        (4, 600),
    ]


def test_financial_summary_double_counts_but_vehicle_balance_does_not(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "fleet", **EXAMPLE_TABLES)
    columns = ("vehicle_id", "total_maintenance_cost", "total_income", "net_balance")
    common_rows = [
        (2, 1320, 1200, -120),
        (3, 2000, 3000, 1000),
        (4, 600, 2500, 1900),
        (5, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        vehicle_financial_summary(spark, data_dir), *columns
    ) == [(1, 2500, 13600, 12350), *common_rows]
    assert collect_sorted_rows(vehicle_balance(spark, data_dir), *columns) == [
        (1, 1250, 6800, 5550),
        *common_rows,
    ]


def test_register_views_exposes_summary_view_and_alert_function(spark, tmp_path):
    register_views(
        spark,
        write_input_tables(
            tmp_path, **EXAMPLE_TABLES | {"business_limits": [("low", 1320, "Y")]}
        ),
    )
    assert spark.sql(
        "SELECT should_alert(3), should_alert(2), should_alert(99)"
    ).first() == (1, 0, 0)
    alert_query = "SELECT net_balance FROM vehicle_financial_summary WHERE should_alert(vehicle_id) = 1"
    assert spark.sql(alert_query).collect() == [(1000,)]


def test_shipment_fragmentation(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "fleet", **EXAMPLE_TABLES)
    stores = Stores.trial(spark, data_dir)
    expected = [("A", 1, 5), ("ALL", 5, 15), ("B", 4, 10), ("unmatched", 0, 0)]
    assert (
        collect_sorted_rows(shipment_fragmentation(spark, data_dir, stores)) == expected
    )
    vehicle_shipments_df = spark.sql(
        "SELECT fragment, shipment_id FROM shipment_all WHERE vehicle_id = 1"
    )
    assert collect_sorted_rows(vehicle_shipments_df) == [("A", 5), ("B", 1)]
    assert collect_sorted_rows(remote_shipments_by_status(spark, data_dir, stores)) == [
        ("Delivered", 3),
        ("In Transit", 1),
    ]


def test_placement_exposes_only_the_operations_tables(spark, tmp_path):
    two_store_placement(spark, write_input_tables(tmp_path, **EXAMPLE_TABLES))
    views = sorted(row.viewName for row in spark.sql("SHOW VIEWS").collect())
    assert views == [
        "operations_drivers",
        "operations_routes",
        "operations_shipments",
        "operations_vehicles",
    ]


def test_booking_insert_is_atomic_across_stores(spark, tmp_path):
    def make_booking(change_id, vehicle_id, payment):
        return (
            change_id,
            "operations",
            "insert",
            DAY,
            None,
            vehicle_id,
            1,
            1,
            "Pending",
            payment,
        )

    change_log = [
        make_booking(1, 9, (10, "Cash")),
        make_booking(2, 3, (-10, "Cash")),
        make_booking(3, 3, (10, "Cash")),
    ]
    data_dir = write_input_tables(
        tmp_path, **EXAMPLE_TABLES | {"shipment_changes": change_log}
    )
    stores = Stores.trial(spark, data_dir)
    booking_linked_insert(spark, data_dir, stores)
    assert collect_sorted_rows(stores.read(SHIPMENTS), "shipment_id", "vehicle_id")[
        5:
    ] == [(6, 3)]
    assert collect_sorted_rows(
        stores.read(PAYMENTS), "payment_id", "shipment_id", "amount"
    )[5:] == [(6, 6, 10)]
    reasons = collect_sorted_rows(
        stores.operations.read("booking_quarantine"), "change_id", "reason"
    )
    assert reasons == [(1, "foreign_key:vehicle_id"), (2, "range:amount")]


def test_transitive_closure_and_type_inference(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "fleet", **EXAMPLE_TABLES)
    paths = collect_sorted_rows(hierarchy_closure(spark, data_dir))
    assert [path for path in paths if path[2] > 1] == [
        (6, 1, 2),
        (7, 1, 2),
        (8, 1, 2),
    ] and len(paths) == 9
    assert collect_sorted_rows(
        isa_closure(spark, data_dir).groupBy("depth").count()
    ) == [(1, 7), (2, 4)]
    assert isa_inference(spark, data_dir).collect()[-1] == ("Tipper", "Special body", 1)


def test_bill_crossing_threshold_passes_limit_guard_but_not_budget_cap(spark, tmp_path):
    bills = [
        make_bill_insert(1, 5, 60),
        make_bill_insert(2, 5, 50),
        make_bill_insert(3, 5, 40),
        make_bill_insert(4, 5, 0),
    ]
    data_dir = write_input_tables(
        tmp_path,
        **EXAMPLE_TABLES
        | {"business_limits": [("cap", 100, "Y")], "maintenance_changes": bills},
    )

    def collect_outcomes(job):
        return collect_sorted_rows(
            job(spark, data_dir), "change_id", "total_before", "accepted"
        )

    assert collect_outcomes(limit_guard_inserts) == [
        (1, 0, True),
        (2, 60, True),
        (3, 110, False),
        (4, 110, False),
    ]
    assert collect_outcomes(budget_cap_guard) == [
        (1, 0, True),
        (2, 60, False),
        (3, 60, True),
        (4, 100, True),
    ]


@pytest.mark.parametrize("limits", [[("off", 0, "N")], [("vast", "1e35", "Y")]])
def test_inactive_or_very_high_limit_rejects_nothing(spark, tmp_path, limits):
    data_dir = write_input_tables(
        tmp_path,
        **EXAMPLE_TABLES
        | {
            "business_limits": limits,
            "maintenance_changes": [make_bill_insert(1, 1, 5)],
        },
    )
    assert spending_alerts(spark, data_dir).filter(F.col("alert_flag") == 1).isEmpty()
    assert collect_sorted_rows(limit_guard_inserts(spark, data_dir), "accepted") == [
        (True,)
    ]
    assert collect_sorted_rows(budget_cap_guard(spark, data_dir), "accepted") == [
        (True,)
    ]


def test_transaction_rolls_back_when_second_bill_exceeds_limit(spark, tmp_path):
    change_log = [
        (key, 1, *make_bill_insert(key, 1, cost)[2:])
        for key, cost in ((1, 5_000_000), (2, 4_000_000))
    ]
    data_dir = write_input_tables(
        tmp_path, **EXAMPLE_TABLES | {"maintenance_changes": change_log}
    )
    stores = Stores.trial(spark, data_dir)
    assert limit_guard_mixed_transactions(spark, data_dir, stores).collect() == [
        (1, False, 2, True)
    ]
    assert stores.read(MAINTENANCE).count() == 5


def test_cost_increase_applies_to_selected_vehicles(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, **EXAMPLE_TABLES | {"business_limits": [("low", 1275, "Y")]}
    )
    repriced_df = maintenance_cost_rise(spark, data_dir, vehicle_ids=[1, 9])
    assert [
        cost for _, cost in collect_sorted_rows(repriced_df, "maintenance_id", "cost")
    ] == [550, 1320, 2000, 825, 600]

    # Vehicle 1 starts under the limit but exceeds it after its first cost increase.
    stores = Stores.trial(spark, data_dir)
    outcomes = [
        (1, "refused", 1250, 1250),
        (4, "repriced", 600, 660),
        (5, "repriced", 0, 0),
    ]
    outcomes.append((9, "not_found", None, None))
    assert (
        collect_sorted_rows(
            listed_vehicle_repricing(spark, data_dir, stores, [1, 4, 4, 5, 9])
        )
        == outcomes
    )
    assert [cost for *_, cost, _ in collect_sorted_rows(stores.read(MAINTENANCE))] == [
        500,
        1320,
        2000,
        750,
        660,
    ]
    assert collect_sorted_rows(
        stores.read(VEHICLE_AUDIT), "key_col", "bef_total", "aft_total"
    ) == [("4", 600, 660), ("5", 0, 0)]
    assert collect_sorted_rows(
        stores.read(VEHICLES), "vehicle_id", "total_maintenance_cost"
    )[3] == (4, 660)


def test_cost_increase_is_noop_on_overflow(spark, tmp_path):
    bills = [(1, 2, DAY, 100, None), (2, 2, DAY, "90909090.91", None)]
    result_df = maintenance_cost_rise(
        spark, write_input_tables(tmp_path, **EXAMPLE_TABLES | {"maintenance": bills})
    )
    assert collect_sorted_rows(result_df, "cost") == [(100,), (Decimal("90909090.91"),)]


def test_vehicle_delete_is_restricted_by_shipments_and_cascades_to_bills(
    spark, tmp_path
):
    requests = [
        {"change_id": key, "op": "delete", "vehicle_id": key} for key in (1, 5, 6)
    ]
    bills = [
        *EXAMPLE_TABLES["maintenance"],
        (6, 5, DAY, 10, None),
        (7, 6, DAY, 10, None),
    ]
    data_dir = write_input_tables(
        tmp_path, **EXAMPLE_TABLES | {"maintenance": bills, "vehicle_changes": requests}
    )
    stores = Stores.trial(spark, data_dir)
    outcomes = collect_sorted_rows(vehicle_cascade_delete(spark, data_dir, stores))
    assert outcomes == [
        (1, "restricted", 2, 0),
        (5, "deleted", 0, 1),
        (6, "not_found", 0, 0),
    ]
    assert collect_sorted_rows(stores.read(VEHICLES), "vehicle_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(stores.read(MAINTENANCE), "maintenance_id") == [
        (key,) for key in (1, 2, 3, 4, 5, 7)
    ]


def test_append_limit_rule_is_idempotent_and_rejects_invalid_rules(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "fleet", **EXAMPLE_TABLES)
    stores = Stores.trial(spark, data_dir)
    for threshold in (7, 8):
        rules_df = append_limit_rule(
            spark, data_dir, stores, "NEW", Decimal(threshold), "N"
        )
        assert collect_sorted_rows(rules_df) == [
            ("LIMIT_001", 100000, "Y"),
            ("NEW", 7, "N"),
        ]
    for invalid_kwargs in ({"active": "y"}, {"threshold": None}, {"rule_key": None}):
        with pytest.raises(ConstraintViolationError):
            append_limit_rule(spark, data_dir, stores, **invalid_kwargs)


def test_incremental_load_is_validated_against_existing_rows(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "fleet", **EXAMPLE_TABLES)

    def open_stores(run_id):
        return Stores.at(spark, tmp_path / "operations", tmp_path / "support", run_id)

    assert (
        fleet_store_load(spark, data_dir, open_stores("first"))
        .filter(F.col("rows_rejected") > 0)
        .isEmpty()
    )
    audit_total_rise(spark, data_dir, open_stores("first"))
    incremental_dir = write_input_tables(
        tmp_path / "more",
        vehicles=[
            (5, "Van", "P-9", "Van", "Active", 1),
            (6, "Van", "P-1", "Van", "Active", 1),
            (7, "Van", "P-7", "Van", "Broken", -500),
            (8, "Van", "P-7", "Van", "Active", 1),
        ],
        payments=[(6, 1, 1, "Cash", DAY), (7, 99, 1, "Cash", DAY)],
    )
    second_run_stores = open_stores("second")
    fleet_store_load(spark, incremental_dir, second_run_stores)
    assert collect_sorted_rows(
        second_run_stores.operations.read(rejected_table_name(VEHICLES)),
        "vehicle_id",
        "reason",
    ) == [
        (5, "primary_key:vehicle_id"),
        (6, "unique:plate_no"),
        (7, "domain:status,range:capacity"),
    ]
    rejected_payments = collect_sorted_rows(
        second_run_stores.support.read(rejected_table_name(PAYMENTS)),
        "payment_id",
        "reason",
    )
    assert rejected_payments == [
        (6, "unique:shipment_id"),
        (7, "foreign_key:shipment_id"),
    ]
    assert collect_sorted_rows(
        second_run_stores.read(VEHICLES), "vehicle_id", "total_maintenance_cost"
    )[-2:] == [(5, 0), (8, 0)]
