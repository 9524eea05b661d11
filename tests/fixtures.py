"""Small hand-made tables with the awkward cases the reports must handle.

Customers 2 and 3 share a name; customer 4 buys 12 items in one purchase and
is 70; customer 5 has no purchases; customer 6 is older and customer 10
younger than every band, and customer 10 only has refunds; buyer 99 has no
customer row. All values are made up for the tests.
"""

import datetime as dt

from tallyframe import schemas

CUSTOMER_ROWS = [
    (1, "Ann", 10, "female", 1, 1000.5),
    (2, "Bob", 19, "male", 1, 2000.25),
    (3, "Bob", 20, "male", 2, 3000.0),
    (4, "Dee", 70, "female", 2, 4000.0),
    (5, "Eve", 60, "female", 2, 5000.0),
    (6, "Fay", 71, "female", 3, 6000.0),
    (10, "Gus", 9, "male", 10, 7000.0),
]

PURCHASE_ROWS = [
    (1, 1, 900.0, 3, "a"),
    (2, 1, 10.5, 7, "b"),
    (3, 1, 100.0, 5, "c"),
    (4, 2, 200.25, 1, "d"),
    (5, 3, 300.0, 10, "e"),
    (6, 4, 400.5, 12, "f"),
    (7, 6, 50.0, 2, "g"),
    (8, 10, -5.0, 4, "h"),
    (9, 10, -7.5, 6, "i"),
    (10, 99, 77.0, 9, "j"),
]

START = dt.datetime(2025, 3, 1, 8, 0, 0)


def timed_purchase_rows():
    """The purchases with made-up purchase and arrival times, an hour apart."""
    out = []
    for i, row in enumerate(PURCHASE_ROWS):
        t = START + dt.timedelta(hours=i)
        out.append(row + (t, t + dt.timedelta(seconds=30)))
    return out


def customers(spark):
    return spark.createDataFrame(CUSTOMER_ROWS, schemas.CUSTOMERS)


def purchases(spark):
    return spark.createDataFrame(PURCHASE_ROWS, schemas.PURCHASES)


def timed_purchases(spark):
    return spark.createDataFrame(timed_purchase_rows(), schemas.PURCHASES_TIMED)
