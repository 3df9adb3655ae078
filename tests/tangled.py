"""Generate small raw tables with a high rate of every data quality issue.

All names, addresses, phone numbers and emails are synthetic. Values are drawn from short lists so that duplicates,
ties, hot keys, nulls and boundary cases occur together far more often than in real data.
"""

import random
from datetime import date, datetime, time, timedelta

NAMES = ["Ana", "Anna", "Bo", "Émile", "Zed", ""]
PHONES = [
    "(212) 555-0142",
    "+1 212.555.0142",
    "2125550199",
    "000-000-0000",
    "555-01",
    "n/a",
    "",
    "22125550142",
]
EMAILS = [
    "a@mail.example",
    " A@mail.example",
    "b@@mail.example",
    "c@mail",
    "",
    " ",
    "d@mail.example\n",
]
STATES = ["CA", "california ", "\u00a0Texas", "Ohio", "\tny", ""]
BIRTH_DATES = [
    "03/04/1990",
    "1990-3-4",
    " 12/31/2010 ",
    "2011-01-01",
    "02/30/1990",
    "1/2/26",
    "2026-01-02",
    "soon",
    "",
]
MAKES = (
    ["Toyota"] * 6 + ["Émberon"] * 6 + ["land ROVER"] * 4 + ["TOYATA", " toyata", ""]
)
TEXTS = ["Oil", 'Hose, 18" \\ clamp', "two\nlines", " padded ", ""]
PRICES = [0.0, -5.0, 0.01, 0.1, 19.99, 49.99, 50.0, 50.01, 100.0, 100.01]
DATES = [
    date(2022, 12, 30),
    date(2023, 12, 11),
    date(2024, 3, 10),
    date(2024, 3, 11),
    date(2024, 4, 9),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(2025, 11, 2),
    date(2025, 12, 1),
    date(2025, 12, 2),
    date(2026, 1, 1),
    date(2026, 1, 2),
]


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def pick_or_null(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def random_fk(count):
        """Return a foreign key into a table of `count` rows. A third are the same hot key; some are null or orphaned."""
        return 1 if rng.random() < 1 / 3 else pick_or_null(range(count + 3))

    def random_string_fk(count):
        key = random_fk(count)
        return rng.choice(["", None]) if key is None else str(key)

    def random_timestamp():
        day = pick_or_null(DATES)
        return day and datetime.combine(
            day, rng.choice([time(0), time(1, 30), time(2, 30), time(2, 45), time(9)])
        )

    def random_completion_time(start):
        end = (start or datetime(2025, 1, 1)) + timedelta(
            seconds=rng.choice([-60, 0, 900.25, 7200, 90000])
        )
        return pick_or_null(
            [str(end)] * 6
            + [end.isoformat(), f" {end.date()}\t", f"{end}Z", "2024", "2024-02-30", ""]
        )

    def generate_rows(count, make_row, varying_columns):
        """Generate rows with shuffled IDs. About a fifth duplicate an earlier row with one column regenerated."""
        records = []
        for _ in range(count):
            row = make_row()
            if records and rng.random() < 0.2:
                new_row, row, column = (
                    row,
                    list(rng.choice(records)),
                    rng.choice(varying_columns),
                )
                row[column] = new_row[column]
            records.append(row)
        return [
            (row_id, *row)
            for row_id, row in zip(
                rng.sample(range(1, count + 1), count), records, strict=True
            )
        ]

    def make_dealership():
        return (
            pick_or_null(NAMES),
            "1 Main St",
            "Town",
            pick_or_null(STATES),
            "00123",
            pick_or_null(PHONES),
            "West",
        )

    def make_salesperson():
        return (
            random_fk(4),
            pick_or_null(NAMES),
            pick_or_null(NAMES),
            pick_or_null(EMAILS),
            pick_or_null(PHONES),
            pick_or_null(DATES),
        )

    def make_technician():
        return (
            random_fk(4),
            pick_or_null(NAMES),
            pick_or_null(NAMES),
            "master",
            pick_or_null(DATES),
        )

    def make_customer():
        if rng.random() < 0.25:
            phone = "000-000-0000"
            address = "NOT GIVEN"
            city = "Town"
        else:
            phone = pick_or_null(PHONES + [f"303555{n:04d}" for n in range(90)])
            address = pick_or_null([f"{n} Elm Road" for n in range(90)])
            city = pick_or_null(["Town"])
        email = pick_or_null(EMAILS * 9 + [f"p{n}@mail.example" for n in range(90)])
        return (
            pick_or_null(NAMES),
            pick_or_null(NAMES),
            email,
            phone,
            address,
            city,
            pick_or_null(STATES),
            "00123",
            pick_or_null(BIRTH_DATES),
            random_timestamp(),
        )

    def make_vehicle():
        vin = pick_or_null(
            [
                "TO FOLLOW",
                "0" * 17,
                *("".join(rng.choices("Aé7", k=4)).center(17, "K") for _ in range(8)),
            ]
        )
        make = (
            pick_or_null(MAKES)
            if rng.random() < 0.95
            else rng.choice(["Tayota", "Emberon", "Embiron", "Unheard"])
        )
        return (
            *(
                vin,
                make,
                pick_or_null(["Alto", "Brio"]),
                pick_or_null([2019, 2024]),
                pick_or_null(["Base"]),
                "Red",
            ),
            *(
                pick_or_null(["12,345 mi", "-12.5", "0", ""]),
                pick_or_null(["certified", "Certified", "used"]),
                pick_or_null(DATES),
            ),
            *(
                pick_or_null(PRICES),
                pick_or_null(PRICES),
                pick_or_null(["sold", "in_stock", "pending", "Sold"]),
            ),
            *(
                pick_or_null(["clean", "SALVAGE ", "salvage", " ", "flood"]),
                random_fk(4),
            ),
        )

    def make_sale():
        return (
            *(
                pick_or_null(range(60)),
                random_fk(140),
                random_fk(6),
                random_fk(4),
                pick_or_null(DATES),
                pick_or_null(PRICES),
                random_string_fk(60),
            ),
            *(
                pick_or_null(["cash", "Leasee ", "financing", " "]),
                pick_or_null(["completed"] * 6 + ["cancelled", "Completed"]),
            ),
        )

    def make_part():
        part_number = pick_or_null(["xy0042", "XY 0042", "42-xy", "x1-y2", ""])
        return (
            part_number,
            pick_or_null(TEXTS),
            pick_or_null(["brakes"]),
            pick_or_null(PRICES),
            pick_or_null(PRICES),
            pick_or_null([-1, 0, 7]),
            random_fk(4),
        )

    def make_service_order():
        start = random_timestamp()
        return (
            *(
                random_string_fk(110),
                random_fk(140),
                random_fk(5),
                random_fk(4),
                start,
                random_completion_time(start),
                pick_or_null([0, 100, 5000, 5001]),
            ),
            *(
                pick_or_null(["completed"] * 6 + ["open", "COMPLETED"]),
                pick_or_null(PRICES),
            ),
        )

    def make_line_item():
        return (
            *(
                random_fk(160),
                random_string_fk(20),
                pick_or_null(["part", " LABOR", "\tpart", " "]),
                pick_or_null(TEXTS),
            ),
            *(
                pick_or_null([-2, 0, 1, 1, 1, 3]),
                pick_or_null(PRICES),
                pick_or_null(PRICES),
            ),
        )

    def make_lead():
        return (
            random_string_fk(140),
            pick_or_null(["web", "Referal ", "fax", " "]),
            pick_or_null(["spring", ""]),
            random_timestamp(),
            pick_or_null([True, False]),
        )

    def make_payment():
        return (
            pick_or_null(["sale", "service", "service", "Sale"]),
            random_fk(160),
            pick_or_null(DATES),
            pick_or_null(PRICES),
            pick_or_null(["card"]),
        )

    def make_match_review():
        return (
            random_fk(140),
            random_fk(140),
            random_timestamp(),
            pick_or_null([True, False]),
        )

    leads = generate_rows(200, make_lead, [3])
    payments = generate_rows(400, make_payment, [3])
    return {
        "raw_dealerships": generate_rows(4, make_dealership, [0]),
        "raw_salespeople": generate_rows(6, make_salesperson, [0]),
        "raw_technicians": generate_rows(5, make_technician, [0]),
        "raw_customers": generate_rows(140, make_customer, [0, 2, 9, 9]),
        "raw_leads": leads + rng.choices(leads, k=30) + leads[:1] * 60,
        "raw_vehicles": generate_rows(110, make_vehicle, [0, 6, 11]),
        "raw_sales_transactions": generate_rows(260, make_sale, [2, 5, 8]),
        "raw_parts": generate_rows(20, make_part, [5]),
        "raw_service_orders": generate_rows(160, make_service_order, [6]),
        "raw_service_line_items": generate_rows(400, make_line_item, [3]),
        "raw_payments": payments + rng.choices(payments, k=40),
        "match_reviews": generate_rows(60, make_match_review, [3]),
    }
