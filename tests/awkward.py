"""Small random input tables that cover edge cases and data quality problems.

All names and numbers are synthetic. Keys are skewed (a third of the rows share one), a tenth of
the values are null, and values cluster around ties, thresholds and period boundaries.
"""

import random
from datetime import datetime, timedelta

from tallyhall.consulting.payroll import TRANSPORT_BONUS

NAMES = [
    "ana-maría",
    "O'NEIL",
    "ñandú",
    "Nube",
    "nube",
    "Óscar",
    " de  la ",
    "",
    "岚溪",
    "x9y",
]
ADDRESSES = [
    "av. 7b; lote 2\\b",
    'pasaje "el sol"\n\tfondo',
    "",
    " ",
    "null",
    "s/i",
    "CALLE Ñ 12",
]
AMOUNTS = [
    "0",
    "0.49",
    "0.50",
    "-0.50",
    "1.50",
    "999999.50",
    "500000",
    "1000000",
    "9999999999",
]
SALARIES = [
    "0",
    "350000",
    "499999",
    "499999.50",
    "500000",
    "850000",
    "1005.55",
    "2000000.01",
]
INCOMES = [
    "-5",
    "0",
    "100000",
    "199999.99",
    "399999",
    "399999.50",
    "400000",
    "500000.01",
    "600000",
]

# Year and month boundaries, and a daylight saving gap in the session time zone.
TIMESTAMPS = [
    datetime(2023, 3, 1),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 9, 8, 0, 30),
    datetime(2025, 1, 1),
    datetime(2025, 4, 1),
    datetime(2026, 1, 1),
    datetime(2026, 6, 15),
]
OFFSETS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
    timedelta(hours=8),
    timedelta(days=1),
    timedelta(days=-3),
]


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    ids = [-7, 0, *range(1, 20), 2**40, 2**62]

    def pick_or_null(values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def skewed_key():
        return 3 if rng.random() < 1 / 3 else pick_or_null([*ids, 999])

    def random_timestamp():
        return rng.choice(TIMESTAMPS) + rng.choice(OFFSETS)

    def with_duplicates(rows):
        all_rows = (
            rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 10)
        )
        return rng.sample(all_rows, len(all_rows))

    def make_loan():
        start = random_timestamp()
        times = [
            pick_or_null([start + rng.choice(OFFSETS) * factor]) for factor in (0, 1, 2)
        ]
        employee_id = pick_or_null([100, 150, 180, 190])
        return (
            rng.randrange(600) * 2**24,
            skewed_key(),
            skewed_key(),
            employee_id,
            *times,
            random_timestamp(),
        )

    def make_client():
        tax_id = rng.choice(
            [0, 11111111, 99999999, 100000000, *range(5000000, 5000150)]
        )
        check_digit = pick_or_null(["1", "k", "K ", "0", " ", ""])
        mobile = pick_or_null(
            [111111111, 87654321, 56912345678, *range(900000000, 900000150)]
        )
        names = [pick_or_null(NAMES) for _ in range(3)]
        return (
            tax_id,
            check_digit,
            *names,
            pick_or_null(ADDRESSES),
            pick_or_null(INCOMES),
            mobile,
        )

    def make_property(property_id):
        area = pick_or_null(["0", "0.50", "3", "20", "20", "75.25", "-4"])
        rent = (
            None
            if area == "0"
            else pick_or_null(["0", "100000", "199999.75", "200000", "250000.01"])
        )
        return (
            property_id,
            pick_or_null(["A", "A", "B", "b", "A ", "E", "F"]),
            rent,
            area,
        )

    def make_professional(professional_id):
        codes = [pick_or_null([1, 1, 2, 2, 3, 4, 5, 99]) for _ in range(4)]
        names = [pick_or_null(NAMES) for _ in range(3)]
        tax_id = pick_or_null([1, 2, 3])
        salary = pick_or_null(SALARIES)
        commission = pick_or_null(["0", "0.1", "0.3025"])
        return (professional_id, tax_id, *names, *codes, salary, commission)

    def make_company(company_id):
        details = (
            pick_or_null(NAMES[:2]),
            pick_or_null(["-50", "150"]),
            pick_or_null(TIMESTAMPS[:1]),
        )
        return (
            company_id,
            pick_or_null([3, 3, 4, 4, 5, 2**33]),
            pick_or_null([1, 2, 3, 76543210]),
            *details,
        )

    def make_pay_terms(terms_id):
        month = rng.choice(
            [datetime(2025, 11, 1), datetime(2025, 12, 1), datetime(2026, 1, 1)]
        )
        codes = [pick_or_null([1, 1, 2, 2, 3, 4, 5, 99]) for _ in range(3)]
        recorded_at = (
            month + timedelta(days=rng.choice([0, 30, 31])) + rng.choice(OFFSETS)
        )
        pay = pick_or_null(SALARIES), pick_or_null(["0", "0.1", "0.3025"])
        return (terms_id, skewed_key() or 0, month, *codes, *pay, recorded_at)

    labels = {
        "profession": ["b", "B", "b", None, "á"],
        "district": ["one", None, "three"],
        "insurer": ["one", "two", None, "four", "five"],
        "contract_type": [*TRANSPORT_BONUS, "Plazo Fijo"],
        "program": ["one", None, "three", "four"],
    }
    bands = [
        (0, 499999, "42.75"),
        (500000, 900000, "0.01"),
        (950000, 2000000, None),
        (None, 5, 1),
    ]
    discounts = [(1, "0.5"), (1, "12.5"), (2, None), (3, 100), (99, 10), (None, 50)]
    rules = [("salary_band", None, *band) for band in bands]
    rules += [("fine_discount", program, None, None, pct) for program, pct in discounts]
    history = [
        (*rule[:-1], "7.25", TIMESTAMPS[0], TIMESTAMPS[-2]) for rule in rules[1:]
    ]
    history += [(*rule, TIMESTAMPS[-2], datetime(2100, 1, 1)) for rule in rules]
    return {
        "rental_clients": with_duplicates([make_client() for _ in range(200)]),
        "employees": [
            (
                n,
                pick_or_null([1, 1, 4, 5]),
                pick_or_null([10, 50, 60]),
                pick_or_null(SALARIES),
            )
            for n in range(99)
        ],
        "rental_properties": [make_property(n) for n in range(-5, 150)],
        "professionals": [
            make_professional(professional_id) for professional_id in ids
        ],
        "companies": [make_company(company_id) for company_id in ids],
        "engagements": with_duplicates(
            [
                (
                    n % 900,
                    skewed_key(),
                    skewed_key(),
                    pick_or_null(AMOUNTS),
                    pick_or_null([random_timestamp()]),
                    random_timestamp(),
                )
                for n in range(999)
            ]
        ),
        "books": [
            (book_id, pick_or_null(NAMES), pick_or_null([*AMOUNTS, 50, 1050]))
            for book_id in ids
        ],
        "book_copies": [(n, skewed_key()) for n in range(40)],
        "students": [
            (
                n,
                pick_or_null(NAMES),
                pick_or_null(NAMES),
                pick_or_null([1, 1, 2, 3, 4, 99]),
            )
            for n in ids
        ],
        "loans": with_duplicates([make_loan() for _ in range(900)]),
        "code_labels": [
            (name, code, label)
            for name, values in labels.items()
            for code, label in enumerate(values, start=1)
        ],
        "rate_rules": [(n, *rule) for n, rule in enumerate(rules)],
        "pay_terms": [make_pay_terms(n) for n in range(400)],
        "rate_history": [(n, *version) for n, version in enumerate(history)],
    }
