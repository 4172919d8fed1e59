"""Generate a small synthetic dataset consisting mostly of edge cases.

Values are drawn from short lists so that ties, duplicates and nulls occur in every combination.
One check and one basket each contain a third of the rows, which exercises the skew handling for
hot keys.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

from tests.support.tables import write_table
from tests.support.workbooks import HEADERS, build_workbook

NAMES = [
    *(
        "Coffee",
        "coffee",
        "Coffee ",
        "Cofee",
        "Café",
        "Cafe",
        "Soda",
        "Fried Rice",
        "Fruit Cup",
    ),
    *(
        "Wrap - Veg",
        'Pizza 7"',
        "Soup, Hot",
        "Back\\slash",
        "Two\nLines",
        "Return\r\nKey",
        "",
    ),
    *(
        "抹茶",
        "\N{HOT PEPPER} Taco",
        "\N{FULLWIDTH LATIN CAPITAL LETTER Z}iti",
        "Brand™",
        "BrandTM",
    ),
    *("#1 Plate", "100% {juice} %s", "null", "Water " * 40, "Water " * 40 + "x"),
]
SITES = ["North", "north", "South, East", "Café"]
LEVELS = [
    *(
        ("Beverage", "Soda"),
        ("Beverage", "Café"),
        ("Food", "Entrée"),
        ("Food", "Entree"),
    ),
    *(("Food", "Deli > Cold"), ("Snacks", "Snacks"), ("Retail", "Gift")),
]
CATEGORIES = [
    *("Food > Entrée", "Food > Entree", "Food > Entre\N{COMBINING ACUTE ACCENT}e"),
    *("Food\xa0> Entrée", "Food>Entrée\t", "Food > Deli > Cold", "Beverage > Soda"),
    *("Beverage > Cafe", "Snacks", "> Side", "", "nan", None),
]
TIMES = [
    *(
        "02:30:00",
        "12:00:00",
        "12:30:00",
        "13:00:01",
        "12:00",
        "12:45:00.5",
        "23:50:00",
    ),
    *("00:10:00", "24:00:00", "25:61:00", "9:00:00", "12:00:00\n", "n/a", "", None),
]
DATES = [date(2024, 1, 31), date(2024, 3, 9), date(2024, 3, 10), date(2024, 6, 1), None]
FLAGS = ["Yes", " YES\xa0", "no", "Y", "", None]
DAY_PARTS = ["Lunch", "lunch", "Dinner", None]
AMOUNTS = [
    Decimal(text) for text in "2.00 2.00 3.00 5.00 1.00 2.50 0.00 -2.00 -5.00".split()
]
REPLIES = ["A", " b ", "\xa0C\t", "d", "E\n", "A.", "F", "", "Ａ", "B because", None]


def write_edge_case_tables(data_dir, seed=7):
    rng = random.Random(seed)
    lines = _pos_lines(rng)
    write_table(data_dir, "pos_lines", lines)
    write_table(data_dir, "pos_workbooks", _pos_workbooks(lines))
    write_table(data_dir, "menu_categories", _menu_categories(rng))
    write_table(data_dir, "grade_replies", _grade_replies(rng))
    items = _booked_items(rng)
    write_table(data_dir, "booked_items", items)
    write_table(data_dir, "booked_checks", _booked_checks(rng))
    write_table(data_dir, "booked_lines", _booked_lines(rng, items))


def _pos_lines(rng):
    choice = rng.choice
    sales = []
    while len(sales) < 6600:
        check_id = (
            77 if rng.random() < 1 / 3 else choice([*range(-2, 400), 2**40, None])
        )
        name = choice(
            [
                *(choice(["", "Deli - ", "Grill - ", " - "]) + name for name in NAMES),
                None,
            ]
        )
        key = (
            check_id,
            name,
            choice(DATES),
            choice(TIMES),
            choice(FLAGS),
            choice([*SITES, None]),
        )
        for _ in range(choice([1, 1, 1, 2, 5])):
            category = choice(choice([CATEGORIES, CATEGORIES[:4]]))
            sales.append((*key, category, choice(DAY_PARTS), choice([*AMOUNTS, None])))
    rng.shuffle(sales)
    first_export_time = datetime(2024, 3, 8, 2, 30)
    return [
        (2**33 + 3 * i, *sale, first_export_time + timedelta(days=rng.randrange(7)))
        for i, sale in enumerate(sales)
    ]


def _pos_workbooks(lines):
    batches = (
        [line[1:-1] for line in lines[start : start + 200]]
        for start in range(0, 800, 200)
    )
    files = [build_workbook({"POS": [HEADERS, *rows]}) for rows in batches]
    files += [files[0], files[1][:300], b"", build_workbook({"Notes": [["none"]]})]
    return [(f"export {i}.xlsx", content) for i, content in enumerate(files, start=8)]


def _menu_categories(rng):
    keys = [
        (*levels, site)
        for levels, site in product([*LEVELS, ("Food", None)], [*SITES, None])
    ]
    groups = ["Beverage", "Food", "Food", "Snacks", "Other", "food", "Food ", None]
    return [(100 - i, *rng.choice(keys), rng.choice(groups)) for i in range(45)]


def _grade_replies(rng):
    choice = rng.choice
    replies = [
        (
            i,
            datetime(2024, 5, choice([1, 2, 3])),
            choice(NAMES),
            *choice(LEVELS),
            choice(REPLIES),
            None,
        )
        for i in range(700)
    ]
    return replies + rng.sample(replies, 60)


def _booked_items(rng):
    keys = rng.sample(list(product(NAMES, ["Deli", "Grill"], LEVELS, SITES)), 300)
    prices = [amount for amount in AMOUNTS if amount >= 0]
    margins = [Decimal(text) for text in ("0", "0.3", "0.4", "0.6")]
    return [
        (2 * i + 1, name, group, *levels, rng.choice(prices), site, rng.choice(margins))
        for i, (name, group, levels, site) in enumerate(keys)
    ]


def _booked_checks(rng):
    choice = rng.choice
    start_dates = [datetime(2022, 3, 13), datetime(2022, 4, 30), datetime(2023, 3, 12)]
    start_dates += [datetime(2023, 7, 1), datetime(2023, 7, 29)]

    def generate_timestamp():
        offset = timedelta(
            days=rng.randrange(4), hours=choice([2, 8, 12, 23]), minutes=30
        )
        return None if rng.random() < 0.1 else choice(start_dates) + offset

    return [
        (
            i,
            5 * i,
            generate_timestamp(),
            choice(SITES),
            rng.random() < 0.5,
            choice(DAY_PARTS),
        )
        for i in range(1, 560)
    ]


def _booked_lines(rng, items):
    item_ids = [0, 0, 0, 2, *(item[0] for item in items[:280])]
    return [
        (
            10 * (2000 - i),
            9 if i % 3 == 0 else rng.randrange(3, 600),
            rng.choice(rng.choice([item_ids, item_ids[:12]])),
            rng.choice(AMOUNTS),
        )
        for i in range(2000)
    ]
