"""Four synthetic export files, small enough to compute every expected result by hand."""

import json
import shutil

from raincheck.sources.inputs import ExportFiles
from raincheck.warehouse.load import WarehouseLoader
from raincheck.warehouse.store import Warehouse

TEMPERATURE_CSV = """\
date, min , max,note
20200227,30,40,below 5 C
20200228,32,41,exactly 5 C
20200229,45,59,exactly 15 C
20200301,60,77,exactly 25 C
20200302,70,95,exactly 35 C and no precipitation row
20200303,M,NaN,not numbers
20200230,1,2,impossible date
20200306,33,40.95,4.97 C rounds up into the next band
"""

PRECIPITATION_CSV = """\
date, precipitation
20200227,0.00
20200228,Trace
20200229,2.75
20200301,0.001
20200303,4.25
20200305,0.01
20200306,
bad,1.0
"""


def make_business_line(
    business_id, categories="Restaurants", city="Reno", state="NV", **extra_fields
):
    return json.dumps(
        {
            "business_id": business_id,
            "categories": categories,
            "city": city,
            "state": state,
            **extra_fields,
        }
    )


def make_review_line(review_id, user_id, business_id, stars, date):
    fields = {
        "review_id": review_id,
        "user_id": user_id,
        "business_id": business_id,
        "stars": stars,
        "date": date,
    }
    return json.dumps(fields)


BUSINESSES = [
    make_business_line(
        "b1",
        "Restaurants, Pizza",
        name="One",
        postal_code="89501",
        stars=4.5,
        review_count=10,
    ),
    make_business_line(
        "b2", "Seafood Markets", city="\t rENO ", name="Two", postal_code="08950"
    ),
    make_business_line("b3", ["Food", "Coffee & Tea"], name="Three", postal_code=""),
    make_business_line("b4", state="nv"),
    make_business_line("b5", city="Sparks"),
    make_business_line("b6", None),
    make_business_line("b7", "Auto Repair"),
    make_business_line("b8", "Food", city=None),
]

REVIEWS = [
    make_review_line("r01", "u2", "b1", 5, "2020-02-27 08:00:00"),
    make_review_line("r02", "u1", "b1", 4.0, "2020-02-28 12:00:00"),
    make_review_line("r03", "u1", "b2", 3, "2020-02-29 23:59:59"),
    make_review_line("r04", "u3", "b2", 2, "2020-03-01 00:00:00"),
    make_review_line("r05", "u2", "b1", 1, "2020-03-02 09:00:00"),
    make_review_line("r06", "u3", "b1", 5, "2020-03-03 09:00:00"),
    make_review_line("r07", "u1", "b2", 4, "2020-03-04 09:00:00"),
    make_review_line("r08", "u2", "b2", 2, "2020-03-05 09:00:00"),
    make_review_line("r09", "u3", "b1", 3, "2020-03-06 23:00:00"),
    make_review_line("r10", "u4", "b1", 5, "2020-03-07 09:00:00"),
    make_review_line("r11", "u5", "b5", 1, "2020-02-28 09:00:00"),
    make_review_line("r12", "u6", "b1", 1, "not-a-date"),
]


def write_export_files(output_dir):
    output_dir.mkdir(exist_ok=True)
    contents = {
        "temperature.csv": TEMPERATURE_CSV,
        "precipitation.csv": PRECIPITATION_CSV,
        "businesses.jsonl": "\n".join(BUSINESSES) + "\n",
        "reviews.jsonl": "\n".join(REVIEWS) + "\n",
    }
    for file_name, text in contents.items():
        (output_dir / file_name).write_text(text)
    return ExportFiles(*(str(output_dir / file_name) for file_name in contents))


def load_warehouse(spark, inputs, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    WarehouseLoader(warehouse, inputs).run()
    return warehouse


def copy(warehouse, target_dir):
    shutil.copytree(warehouse.location, target_dir)
    return Warehouse(warehouse.spark, target_dir)
