"""Generate small test tables in which nearly every row is an edge case.

All values, including the corrupted text, are synthetic. The tables satisfy only the guarantees of real
input: primary keys are non-null and unique, and change log rows that share a change id are exact duplicates.
"""

import random
from datetime import datetime, timedelta

from waybill.schema import (
    PAYMENT_METHODS,
    ROUTE_TYPES,
    SHIPMENT_STATUSES,
    VEHICLE_STATUSES,
)

# Boundaries: New York's DST gap, the training cutoff, the accounting close and the Unix epoch.
_BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 8, 1),
    datetime(2025, 10, 30),
    datetime(1969, 12, 31, 23),
]
_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=70),
]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "x" * 101,
    "é" * 20 + "   ",
    "\U0001f69a" * 20,
    "￿",
    "tab\t",
]


def generate_edge_case_tables(seed: int, size: int = 1) -> dict[str, list]:
    """Generate rows for every input table, skewed so that one hot key gets about a third of the references."""
    rng, num_changes = random.Random(seed), 120 * size

    def nullable(value, null_rate=0.07):
        return None if rng.random() < null_rate else value

    def sample_ids(count):
        return rng.sample([*range(-5, 2 * count), 2**53 + 1, 2**53 + 3, 2**40], count)

    def skewed_key(keys):
        return (
            keys[0]
            if rng.random() < 0.33
            else 777_777 if rng.random() < 0.07 else rng.choice(keys)
        )

    def random_text(choices):
        value = rng.choice(choices)
        return nullable(
            (
                value
                if rng.random() < 0.88
                else rng.choice([value.lower(), value + " ", *_EDGE_CASE_STRINGS])
            ),
            0.04,
        )

    def random_timestamp():
        return rng.choice(_BASE_TIMESTAMPS) + rng.choice(_OFFSETS) * rng.randint(-2, 2)

    def random_amount(*outliers):
        return nullable(
            rng.choice(outliers)
            if rng.random() < 0.12
            else rng.choice(["0", "0.05", "10", "25.55", "40", "100"])
        )

    def make_vehicle_fields():
        plates = [f"P-{number}" for number in range(60)]
        capacity = nullable(rng.choice([0, -1, *[900, 10_000, 2**31 - 1] * 6]), 0.03)
        return (
            random_text(["m0", "m1", "m2", "t3"]),
            random_text(plates),
            random_text(["Truck", "Van"]),
            random_text(VEHICLE_STATUSES),
            capacity,
        )

    def random_status():
        return random_text(
            [*SHIPMENT_STATUSES, "Delivered", "Delivered", "Delivered", "Canceled"]
        )

    def make_change_log(make_row):
        ops = ["insert", "update"] * 6 + ["delete"] * 2 + ["merge"]
        rows = [
            (change_id, *make_row(rng.choice(ops)))
            for change_id in sample_ids(num_changes)
        ]
        rows += rng.sample(rows, num_changes // 8)
        return rng.sample(rows, len(rows))

    def make_shipment(key):
        start = random_timestamp()
        end = start + rng.choice(_OFFSETS) * rng.choice([-1, 1, 1, 2, 3])
        return (
            key,
            *(
                nullable(skewed_key(keys))
                for keys in (vehicle_ids, driver_ids, route_ids)
            ),
            nullable(start),
            nullable(end),
            random_status(),
        )

    def make_maintenance_change(op):
        cost = random_amount("-1", "99999999.99", "100000000")
        delta = random_amount("-10", "-40", "-25.55", "99999999.99")
        referenced_ids = nullable(skewed_key(maintenance_ids)), nullable(
            skewed_key(vehicle_ids)
        )
        return (
            rng.randrange(num_changes // 2),
            op,
            random_timestamp(),
            *referenced_ids,
            nullable(random_timestamp()),
            cost,
            delta,
            nullable("reworded", 0.5),
        )

    def make_shipment_change(op):
        referenced_ids = [
            nullable(skewed_key(keys)) for keys in (vehicle_ids, driver_ids, route_ids)
        ]
        payment = nullable(
            (
                random_amount("-1", "-100000000", "100000000"),
                random_text(PAYMENT_METHODS),
            )
        )
        node = rng.choice(["operations", "support"] * 8 + ["depot"])
        return (
            node,
            op,
            random_timestamp(),
            nullable(skewed_key(shipment_ids), 0.5 if op == "insert" else 0.07),
            *referenced_ids,
            random_status(),
            payment,
        )

    vehicle_ids = sample_ids(30)
    driver_ids = sample_ids(12)
    route_ids = sample_ids(25)
    shipment_ids = sample_ids(70 * size)
    maintenance_ids = sample_ids(40 * size)
    locations = ["a", "b", "c", "d", "e", "f", "g"]
    terms = ["m0", "m1", *(f"t{number}" for number in range(9))]
    literals = ["3", " 03 ", "+3", "3.0", "3\n", "٣", "2147483648"]
    literals += ["2024-02-29", "2023-02-29", "0000-01-01", "2024-1-5"]
    descriptions = ["Oil", " oIL ", "", "É", "é"]
    literals += [
        " 2024-03-10 02:30:00",
        "2024-03-10 24:00:00",
        "2024-03-10T02:30:00",
        "9999-12-31 23:59:59",
        None,
    ]
    subjects = [
        *map(str, vehicle_ids),
        f" 00{abs(vehicle_ids[1])} ",
        "9" * 25,
        "x1",
        None,
    ]
    return {
        "vehicles": [(key, *make_vehicle_fields()) for key in vehicle_ids],
        "drivers": [
            (
                key,
                random_text(["Åsa", "Bo"]),
                random_text([f"L{n}" for n in range(30)]),
                random_text(["desk"]),
                nullable(rng.randint(-1, 20)),
            )
            for key in driver_ids
        ],
        "routes": [
            (
                key,
                random_text(locations),
                random_text(locations),
                random_amount("-5"),
                random_text(ROUTE_TYPES),
            )
            for key in route_ids
        ],
        "shipments": [make_shipment(key) for key in shipment_ids],
        "payments": [
            (
                key,
                nullable(skewed_key(shipment_ids)),
                random_amount("-3.33", "99999999.99"),
                random_text(PAYMENT_METHODS),
                nullable(random_timestamp()),
            )
            for key in sample_ids(70 * size)
        ],
        "maintenance": [
            (
                key,
                nullable(skewed_key(vehicle_ids)),
                nullable(random_timestamp()),
                random_amount("-0.05"),
                nullable(rng.choice(descriptions)),
            )
            for key in maintenance_ids
        ],
        "business_limits": [
            ("b", "150", "Y"),
            ("a", "0", "N"),
            ("c", "10", "Y"),
            ("d", "10", "N"),
            ("e", "1e30", "N"),
        ],
        "hier": [
            (
                nullable(rng.choice(vehicle_ids[:16] + [900, 901])),
                nullable(rng.choice(vehicle_ids[:20])),
            )
            for _ in range(30)
        ],
        "triple": [
            (random_text(terms), random_text(["isA"]), random_text(terms))
            for _ in range(20)
        ]
        * 2
        + [
            (rng.choice(subjects), p, o)
            for p in ("axleCount", "registeredOn")
            for o in literals
        ],
        "vehicle_changes": make_change_log(
            lambda op: (
                rng.randrange(num_changes),
                op,
                random_timestamp(),
                skewed_key(vehicle_ids + [*range(500, 540)]),
                *make_vehicle_fields(),
            )
        ),
        "maintenance_changes": make_change_log(make_maintenance_change),
        "shipment_changes": make_change_log(make_shipment_change),
    }
