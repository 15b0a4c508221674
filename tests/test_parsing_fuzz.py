"""Number and date parsing agree with plain-Python readings of the same rules on random text."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tillscope.functions.parsing import parse_number, parse_sale_date

NUMBER_ALPHABET = "0123456789+-.eE,d _"


def python_number(text: str):
    """A number only when the whole text is digits with optional sign, point and exponent."""
    if any(ch in text for ch in " _,d") or text.lower() in {"inf", "nan"}:
        return None
    if not re.fullmatch(r"[0-9+\-.eE]+", text):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def python_date(text: str):
    shapes = [
        (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
        (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
        (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
    ]
    for shape, fmt in shapes:
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def random_numbers(rnd: random.Random, n: int) -> list[str]:
    out = ["12", "12.00", "1.2e+06", "-3", "+.5", "5.", "1e", "e5", ".", "-", "1,200", "12d"]
    for _ in range(n):
        length = rnd.randint(1, 8)
        out.append("".join(rnd.choice(NUMBER_ALPHABET) for _ in range(length)))
    return out


def random_dates(rnd: random.Random, n: int) -> list[str]:
    out = ["2024-02-29", "2023-02-29", "2024-13-01", "2024-04-31", "12/31/2024", "00/00/0000"]
    for _ in range(n):
        y, m, d = rnd.randint(1999, 2030), rnd.randint(0, 13), rnd.randint(0, 32)
        hh, mm, ss = rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)
        out.append(
            rnd.choice(
                [
                    f"{y:04d}-{m:02d}-{d:02d}",
                    f"{y:04d}-{m:02d}-{d:02d} {hh:02d}:{mm:02d}:{ss:02d}",
                    f"{m}/{d}/{y}",
                    f"{m:02d}/{d:02d}/{y}",
                    f"{y}/{m}/{d}",
                ]
            )
        )
    return out


def test_number_parsing_matches_python(spark):
    texts = random_numbers(random.Random(3), 400)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_number(F.col("t")).alias("v")).collect()}
    for text in texts:
        assert got[text] == python_number(text), text


def test_date_parsing_matches_python(spark):
    texts = random_dates(random.Random(5), 400)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", parse_sale_date(F.col("t")).alias("d")).collect()}
    for text in texts:
        assert got[text] == python_date(text), text
