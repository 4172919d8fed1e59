"""Fifteen synthetic POS rows and a category sheet, small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

from tests.support.tables import write_table

_ROWS = """
101|Grill - Burger|03-04|12:00:09|Yes|Site A|Food > Entrée|Lunch|6.00
101|Combo - Burger|03-04|12:00:09|Yes|Site A|Food > Entree|Breakfast|5.00
101|Drinks - Cola|03-04|12:00:00|Yes|Site A|Beverage > Soda|Lunch|2.00
101|Chips|03-04|12:00:00|Yes|Site A|Snacks|Lunch|1.50
102|Grill - Burger|03-04|12:30:00| YES |Site A|Food > Entree|Lunch|12.00
102|Drinks - Cola|03-04|12:30:00| YES |Site A|Beverage > Soda|Lunch|5.00
103|Grill - Burger|03-05|18:00:00|No|Site A|Food > Entree|Dinner|6.00
104|Drinks - Cola|03-05|09:00:00|Yes|Site A|Beverage > Soda|Breakfast|2.00
105|Drinks - Cola|04-01|09:00:00|Yes|Site B|Beverage > Soda|Breakfast|3.00
105|Drinks - Cola|04-01|09:00:05|Yes|Site B|Beverage > Soda|Breakfast|2.50
106|Deli - Wrap - Veg|04-02|13:00:00|No|Site B|Food > Deli > Cold|Lunch|4.00
106|Promo - Sample|04-02|n/a|No|Site B|Snacks|Lunch|0.00
107|Grill - Burger|04-03|12:00:00|No|Site A|Food > Entree|Lunch|-6.00
108|Chips|04-03|15:00:00||Site A|Snacks|Lunch|1.50
109|Mystery|04-03|16:00:00|No|Site A||Lunch|1.00
"""

CATEGORY_SHEET = [
    (1, "Beverage", "Soda", "Site A", "Beverage"),
    (2, "Beverage", "Soda", "Site B", "Beverage"),
    (5, "Food", "Entree", "Site A", "Food"),
    (7, "Food", "Deli > Cold", "Site A", "Food"),
    (8, "Snacks", "Snacks", "Site A", "Snacks"),
    (9, "Snacks", "Snacks", "Site A", "Food"),
    (10, "Retail", "Gift", "Site A", "Other"),
]


def _parse_sale(row_num, line):
    check_id, item_name, month_day, *other_fields, amount = (
        value or None for value in line.split("|")
    )
    sale_date = date.fromisoformat(f"2024-{month_day}")
    exported_at = datetime(2024, 5, row_num)
    return (
        row_num,
        int(check_id),
        item_name,
        sale_date,
        *other_fields,
        Decimal(amount),
        exported_at,
    )


SALES = [
    _parse_sale(row_num, line)
    for row_num, line in enumerate(_ROWS.strip().splitlines(), start=1)
]


def write_worked_example(data_dir, sales=SALES):
    write_table(data_dir, "pos_lines", sales)
    write_table(data_dir, "menu_categories", CATEGORY_SHEET)
    reply = (1, datetime(2024, 1, 1), "Cola", "Beverage", "Soda", " e ", None)
    write_table(data_dir, "grade_replies", [reply])
    return str(data_dir)
