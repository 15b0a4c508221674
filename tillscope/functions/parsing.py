"""Expressions that turn raw export text into typed values.

Store exports arrive as text: numbers with stray formatting, dates in two
layouts, and a handful of spellings for "no value". Parsing is done with
native expressions (regular expressions and strict format parsers), so a
malformed value becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value", matched exactly (case-sensitive).
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "<NA>", "#N/A"]

# A whole field that is a signed decimal number, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MONTH_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def null_if_token(column: Column) -> Column:
    """The text itself, or null when it is one of the "no value" spellings."""
    return F.when(~column.isin(NULL_TOKENS), column)


def parse_number(text: Column) -> Column:
    """A double when the whole field is a number ('12', '1.2e+06'), else null.

    Thousands separators, units and spreadsheet errors ('1,200', '12d',
    '#VALUE!') are rejected rather than partially read.
    """
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_sale_date(text: Column) -> Column:
    """A date from 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' or month-first 'M/d/yyyy'.

    Impossible dates such as 2024-02-30 or 13/45/2024 give null.
    """
    return (
        F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
        .when(
            text.rlike(ISO_DATETIME_PATTERN),
            F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))),
        )
        .when(text.rlike(MONTH_FIRST_PATTERN), F.try_to_date(text, "M/d/yyyy"))
    )


def clean_header(header: Column) -> Column:
    """Strip outer white space, then turn every space and hyphen into '_'.

    Case is kept: header matching is case-sensitive.
    """
    stripped = F.regexp_replace(header, r"(?U)^\s+|\s+$", "")
    return F.translate(stripped, " -", "__")


def file_extension(file_name: Column) -> Column:
    """Lower-cased extension of a file name, without the dot; '' when none.

    Leading dots of the base name (hidden files) do not start an extension.
    """
    base = F.regexp_extract(file_name, r"([^/\\]*)$", 1)
    base = F.regexp_replace(base, r"^\.+", "")
    return F.lower(F.regexp_extract(base, r"\.([^.]*)$", 1))
