"""Small made-up exports whose query results can be worked out by hand."""

from __future__ import annotations

from starling import schemas

REVIEWS = [
    ("7", "good", "1"), ("7", "good", "1"),  # exported twice
    ("7", "meh", "2"),
    ("8", "good", "3"), ("8", "changed", "3"),  # edited
    (None, "good", "4"),
    ("9", "x", "5"),
]

# id, date, device, os, location
LOGS = [
    ("1", "2021-03-04", "Mobile", "Linux", "Texas"),
    ("2", "2021-03-05", "Computer", "Microsoft Windows", "Texas"),
    ("2", "2021-04-01", "Mobile", "Linux", "Ohio"),  # a second log of the review
    ("3", "2022-01-01", "Tablet", "Apple iOS", "Ohio"),
    ("4", "03-04-2021", "Mobile", "Linux", "Texas"),  # no readable date
    ("5", "2021-05-05", "", "Linux", "Texas"),  # no device, so not in the fact
    ("6", "2021-05-06", "Mobile", "Linux", "Utah"), ("6", "2021-05-06", "Mobile", "Linux", "Utah"),  # no review, exported twice
    ("1", "2021-03-04", "Mobile", "BeOS", "Texas"),  # refused
]

# invoice, stock code, quantity, date, price, customer, country
PURCHASES = [
    ("1", "A1", "2", "2021-01-05 10:00:00", "2.5", "7", "France"),
    ("1", "A1", "2", "2021-01-05 10:00:00", "2.5", "7", "France"),
    ("1", "B2", "1", "2021-01-05 10:00:00", "1", "7", "France"),
    ("C2", "A1", "-1", "2021-02-01 11:00:00", "2.5", "7", "France"),
    ("3", "A1", "4", "2021-02-02 10:30:00", "0.5", None, None),
    ("4", "C3", "1", "2021-06-10 10:00:00", "9", "8", "Spain"),
    ("5", "C3", "", "", "3", "8", "Spain"),
    ("6", "C3", "many", "2021-06-10 10:00:00", "3", "8", "Spain"),  # refused
]


def log_document(day: str, device: str, os: str, location: str) -> str:
    return (f"<reviewlog><log><logDate>{day}</logDate><device>{device}</device><os>{os}</os><location>{location}</location>"
            "<ipAddress>192.0.2.1</ipAddress><phoneNumber>555</phoneNumber></log></reviewlog>")


def write_small_exports(spark, root: str) -> None:
    logs = [(i, log_document(*rest)) for i, *rest in LOGS]
    purchases = [(inv, code, "cup", n, day, price, who, where) for inv, code, n, day, price, who, where in PURCHASES]
    for name, rows in (("movie_review", REVIEWS), ("log_reviews", logs), ("user_purchase", purchases)):
        spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
