"""Small seed tables (four workers, three shifts, three budgets) as DataFrames."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from crewbook.sources.schemas import schema_of

STAFF = [(1, "Alex", "Lead Designer", D("300"), D("40"), 1),
         (2, "Jordan", "Painter", D("180"), D("35"), 2),
         (3, "Sam", "Carpenter", D("220"), D("40"), 3),
         (4, "Peter", "Labourer", D("150"), D("40"), 4)]
RATES = [("Labourer", D("150"), 1), ("Painter", D("180"), 2), ("Carpenter", D("220"), 3),
         ("Lead Designer", D("300"), 4)]
SHIFTS = [(1, 1, "Mayfair Penthouse", D("8"), dt.date(2026, 4, 25), None, None),
          (2, 1, "Mayfair Penthouse", D("8"), dt.date(2026, 4, 26), None, None),
          (3, 2, "Chelsea Studio", D("10"), dt.date(2026, 4, 26), None, None)]
BLUEPRINTS = [("Chelsea Studio", [("Painter", 4, D("4")), ("Labourer", 1, D("2"))])]
FIRST_BUDGETS = [("Mayfair Penthouse", D("5000"), 1), ("Chelsea Studio", D("3030"), 2),
               ("Modern Apartment Refurb", D("5820"), 3)]
REVISED_BUDGETS = [("Mayfair Penthouse", D("5000"), 1), ("Chelsea Studio", D("2500"), 2),
                    ("Modern Apartment Refurb", D("5820"), 3)]
# Labourer 5 x 4, Painter 2 x 2 and Carpenter 1 x 0.5 for one project.
REQUIREMENTS = [(1, 1, "Modern Apartment Refurb", "Labourer", "5", "4"),
                (1, 2, "Modern Apartment Refurb", "Painter", "2", "2"),
                (1, 3, "Modern Apartment Refurb", "Carpenter", "1", "0.5")]


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schema_of(name))
