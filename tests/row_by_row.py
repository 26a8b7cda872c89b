"""Sequential reference implementations of the order-dependent jobs, used to verify the distributed versions."""

from collections import defaultdict
from decimal import Decimal

from tests.support import read_rows
from waybill.schema import MAINTENANCE, MAX_MONEY, VEHICLE_STATUSES, VEHICLES


def group_by_transaction(
    change_log: list[dict], transactional: bool = True
) -> list[list[dict]]:
    """Deduplicate changes by `change_id` and group them into transactions, in execution order."""
    groups = defaultdict(list)
    for change_id, change in sorted(
        {row["change_id"]: row for row in change_log}.items()
    ):
        groups[change["txn_id"] if transactional else change_id].append(change)
    return list(groups.values())


class MaintenanceSimulator:
    """In-memory model of an input directory's maintenance table that applies changes one row at a time."""

    def __init__(self, data_dir: str, limited: bool = False):
        self.log = read_rows(data_dir, "maintenance_changes")
        self.vehicles = {row["vehicle_id"] for row in read_rows(data_dir, "vehicles")}
        self.bills = {
            row["maintenance_id"]: row for row in read_rows(data_dir, "maintenance")
        }
        self.highest_id = max(self.bills, default=0)
        self.added, self.found_over_limit = [], {}
        rules = read_rows(data_dir, "business_limits")
        active_rules = sorted(
            (rule["rule_key"], rule["threshold"])
            for rule in rules
            if rule["active"] == "Y"
        )
        self.limited = limited
        self.limit = active_rules[0][1] if limited and active_rules else None

    def total(self, vehicle_id: int) -> Decimal:
        vehicle_bills = (
            bill
            for bill in (*self.bills.values(), *self.added)
            if bill["vehicle_id"] == vehicle_id
        )
        return sum((bill["cost"] or 0 for bill in vehicle_bills), Decimal(0))

    def is_valid(self, bill: dict) -> bool:
        return (
            _has_valid_cost(bill)
            and bill["maintenance_date"] is not None
            and bill["vehicle_id"] in self.vehicles
        )

    def apply(self, change: dict) -> str:
        op = change["op"]
        current = self.bills.get(change["maintenance_id"])
        if op == "insert":
            bill = change
        elif current is None or op not in ("update", "delete"):
            return "no_match"
        elif op == "delete":
            del self.bills[change["maintenance_id"]]
            return "applied"
        else:
            cost = (
                None
                if None in (current["cost"], change["cost_delta"])
                else current["cost"] + change["cost_delta"]
            )
            description = (
                current["description"]
                if change["description"] is None
                else change["description"]
            )
            bill = current | {"cost": cost, "description": description}

        has_limit = self.limit is not None and bill["vehicle_id"] in self.vehicles
        is_over_limit = has_limit and self.total(bill["vehicle_id"]) > self.limit
        self.found_over_limit[change["change_id"]] = is_over_limit
        if not (
            self.is_valid(bill)
            if op == "insert" or self.limited
            else _has_valid_cost(bill)
        ):
            return "invalid"
        if is_over_limit:
            return "refused"
        if op == "insert":
            self.added.append(bill)
        else:
            self.bills[change["maintenance_id"]] = bill
        return "applied"

    def run(self, transactions: list[list[dict]]) -> dict[int, str]:
        """Apply each transaction atomically and return the outcome of every change."""
        outcomes = {}
        for changes in transactions:
            snapshot = dict(self.bills), list(self.added)
            for change in changes:
                outcome = outcomes[change["change_id"]] = self.apply(change)
                if outcome in ("invalid", "refused"):
                    self.bills, self.added = snapshot
                    outcomes |= {
                        other["change_id"]: "rolled_back"
                        for other in changes
                        if other is not change
                    }
                    break
        return outcomes

    def table(self) -> list[tuple]:
        """Return the resulting rows. Inserted bills get IDs in `change_id` order, regardless of transaction order."""
        inserts = sorted(self.added, key=lambda bill: bill["change_id"])
        new_bills = [
            bill | {"maintenance_id": key}
            for key, bill in enumerate(inserts, self.highest_id + 1)
        ]
        return [
            tuple(bill[name] for name in MAINTENANCE.columns)
            for bill in (*self.bills.values(), *new_bills)
        ]


def _has_valid_cost(bill: dict) -> bool:
    return bill["cost"] is not None and 0 <= bill["cost"] <= MAX_MONEY


class VehicleBillSimulator:
    """In-memory model of vehicles and their bills that applies changes one row at a time."""

    def __init__(self, vehicles: list[dict], shipments: list[dict], bills: list[dict]):
        self.vehicles = {row["vehicle_id"]: row for row in vehicles}
        self.in_use = {row["vehicle_id"] for row in shipments}
        self.bills, self.outcomes = bills, {}

    def broken_rule(self, change: dict) -> str | None:
        vehicle_id = change["vehicle_id"]
        max_lengths = {"model": 100, "type": 50, "plate_no": 20}
        if change["op"] == "delete":
            return "restricted" if vehicle_id in self.in_use else None
        if (
            None in map(change.get, VEHICLES.columns)
            or change["capacity"] < 1
            or change["status"] not in VEHICLE_STATUSES
            or any(
                len(change[name].rstrip(" ")) > max_length
                for name, max_length in max_lengths.items()
            )
        ):
            return "invalid"
        if change["op"] == "insert" and vehicle_id in self.vehicles:
            return "primary_key"
        ids_with_plate = {
            other_id
            for other_id, row in self.vehicles.items()
            if row["plate_no"] == change["plate_no"]
        }
        return "unique" if ids_with_plate - {vehicle_id} else None

    def run(self, transactions: list[list[dict]]) -> list[tuple]:
        """Apply transactions, returning (txn ID, committed, failed change ID, violation, applied count) for each."""
        results = []
        for changes in transactions:
            snapshot, applied = dict(self.vehicles), []
            for change in changes:
                op = change["op"]
                vehicle_id = change["vehicle_id"]
                if op != "insert" and not (
                    op in ("update", "delete") and vehicle_id in self.vehicles
                ):
                    self.outcomes[change["change_id"]] = "no_match"
                elif violation := self.broken_rule(change):
                    self.vehicles = snapshot
                    self.outcomes |= {
                        row["change_id"]: "rolled_back" for row in changes
                    }
                    self.outcomes[change["change_id"]] = "invalid"
                    results.append(
                        (change["txn_id"], False, change["change_id"], violation, 0)
                    )
                    break
                else:
                    self.outcomes[change["change_id"]], self.vehicles[vehicle_id] = (
                        "applied",
                        change,
                    )
                    applied.append(change)
                    if op == "delete":
                        del self.vehicles[vehicle_id]
            else:
                if deleted_ids := {
                    change["vehicle_id"]
                    for change in applied
                    if change["op"] == "delete"
                }:
                    self.bills = [
                        bill
                        for bill in self.bills
                        if bill["vehicle_id"] not in deleted_ids
                    ]
                results.append((changes[0]["txn_id"], True, None, None, len(applied)))
        return results
