"""Parse raw lines of CSV export files into typed report rows.

Lines are held as a table (file name, line number, text), so the parsing runs
as ordinary Spark expressions on every line in parallel: a regular expression
splits a line into RFC 4180 fields (commas inside double quotes do not split,
doubled quotes are one quote), and each file's header line, joined by file
name, maps field positions to columns. Files may use either export layout; the
header decides.

Lines are classified as

* ``blank``: empty or whitespace only (skipped);
* ``header``: equal to the file's first line (skipped);
* ``malformed``: not valid RFC 4180, or a field count unlike the header's;
* ``unreadable``: a numeric field or the location does not parse;
* ``data``: parsed into one row.

Malformed and unreadable lines go to the quarantine with their file and line
number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.text import UNICODE_SPACE_CLASS, strip_unicode
from roadlens.operators.projection import evaluate_once

# One field: quoted (doubled quotes inside, text may trail the closing quote,
# as a stray tab does) or unquoted without quotes.
# Possessive repeats never backtrack, so long fields need no stack.
FIELD = r'"(?:[^"]++|"")*+"[^,"]*|[^,"]*'
WELL_FORMED = f"^(?:{FIELD})(?:,(?:{FIELD}))*+$"
_FIELD_AFTER_COMMA = f",({FIELD})"
_QUOTED = r'^"((?:[^"]++|"")*+)"(.*)$'

# Field values that mean "missing", compared exactly.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null")

# Header names of the export files and the report columns they fill.
HEADER_COLUMNS = {
    "DR Number": "dr_number",
    "Date Reported": "date_reported",
    "Date Occurred": "date_occurred",
    "Time Occurred": "time_occurred",
    "Area ID": "area_id",
    "Area Name": "area_name",
    "Reporting District": "reporting_district",
    "Crime Code": "crime_code",
    "Crime Code Description": "crime_desc",
    "MO Codes": "mo_codes",
    "Victim Age": "victim_age",
    "Victim Sex": "victim_sex",
    "Victim Descent": "victim_descent",
    "Premise Code": "premise_code",
    "Premise Description": "premise_desc",
    "Address": "address",
    "Cross Street": "cross_street",
    "Location": None,
}

# Field counts of the two export layouts.
LAYOUTS = {18: "new", 16: "old"}

INTEGER_COLUMNS = {
    "dr_number": "bigint",
    "time_occurred": "int",
    "area_id": "int",
    "reporting_district": "int",
    "crime_code": "int",
    "victim_age": "int",
    "premise_code": "int",
}

OUTPUT_COLUMNS = [
    "dr_number", "date_reported", "date_occurred", "time_occurred", "area_id", "area_name",
    "reporting_district", "crime_code", "crime_desc", "mo_codes", "victim_age", "victim_sex",
    "victim_descent", "premise_code", "premise_desc", "address", "cross_street", "latitude",
    "longitude", "file_name", "line_no",
]

_LOCATION = (
    f"^{UNICODE_SPACE_CLASS}*\\(\\s*([-+]?[0-9]*\\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\\s*,"
    f"\\s*([-+]?[0-9]*\\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\\s*\\){UNICODE_SPACE_CLASS}*$"
)


def split_fields(line: Column) -> Column:
    """RFC 4180 fields of a line as an array of strings (quotes removed)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.replace(F.regexp_replace(f, _QUOTED, "$1$2"), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def _is_blank(line: Column) -> Column:
    return strip_unicode(line) == ""


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's header, its fields and a ``kind``.

    ``kind`` is one of ``first`` (line 1), ``blank``, ``header``, ``malformed``
    or ``candidate`` (well formed, with the header's field count).
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.col("line").alias("header_line"),
        split_fields(F.col("line")).alias("header_fields"),
    )
    joined = lines.join(headers, "file_name", "left")
    line = F.col("line")
    with_fields = evaluate_once(joined, fields=split_fields(line))
    kind = (
        F.when(F.col("line_no") == 1, "first")
        .when(_is_blank(line), "blank")
        .when(line == F.col("header_line"), "header")
        .when(~line.rlike(WELL_FORMED), "malformed")
        .when(F.size("fields") != F.size(F.col("header_fields")), "malformed")
        .otherwise("candidate")
    )
    return evaluate_once(with_fields, kind=kind)


def _null_token(v: Column) -> Column:
    return F.when(~(v.isin(*NULL_TOKENS) | (strip_unicode(v) == "")), v)


def _coordinate(loc: Column, group: int) -> Column:
    return F.when(loc.rlike(_LOCATION), F.regexp_extract(loc, _LOCATION, group).try_cast("double"))


def header_values() -> Column:
    """The fields of a line in the order of :data:`HEADER_COLUMNS`, with NULL for missing values.

    One short expression for all fields: written out for each, they become a method too long
    for the JVM to compile, and parsing slows down many times.
    """
    names = F.array(*[F.lit(header) for header in HEADER_COLUMNS])
    places = F.transform(names, lambda name: F.array_position("header_fields", name).cast("int"))
    return F.transform(F.transform(places, lambda place: F.get("fields", place - 1)), _null_token)


def typed_columns(value_of) -> dict[str, Column]:
    """Report columns from a function mapping a header name to its value."""
    out: dict[str, Column] = {}
    for header, column in HEADER_COLUMNS.items():
        if column is None:
            continue
        v = value_of(header)
        if column in INTEGER_COLUMNS:
            out[column] = strip_unicode(v).try_cast(INTEGER_COLUMNS[column])
            out[f"_raw_{column}"] = v
        else:
            out[column] = v
    loc = value_of("Location")
    out["latitude"] = _coordinate(loc, 1)
    out["longitude"] = _coordinate(loc, 2)
    out["_raw_location"] = loc
    return out


def parse_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Every data line, parsed once: the report columns, or ``line`` and the ``reason`` why not.

    Has ``file_name``, ``line_no`` and the columns ``keep`` of ``lines`` too. Of header names that repeat in a file, the first counts.
    """
    kind = F.col("kind")
    classified = classify_lines(lines).where(kind.isin("candidate", "malformed"))

    valued = evaluate_once(classified, values=F.when(kind == "candidate", header_values()))
    place_of = {header: i for i, header in enumerate(HEADER_COLUMNS)}
    typed = evaluate_once(valued, **typed_columns(lambda header: F.get("values", F.lit(place_of[header]))))
    unreadable = F.lit(False)
    for column in INTEGER_COLUMNS:
        unreadable = unreadable | (F.col(f"_raw_{column}").isNotNull() & F.col(column).isNull())
    unreadable = unreadable | (
        F.col("_raw_location").isNotNull()
        & (F.col("latitude").isNull() | F.col("longitude").isNull())
    )
    reason = F.when(kind == "malformed", "malformed").when(unreadable, "unreadable")
    bad_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    return evaluate_once(typed, reason=reason).select(*OUTPUT_COLUMNS, *keep, bad_line.alias("line"), "reason")


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed rows of :func:`parse_lines` and the quarantine of bad lines.

    The rows have :data:`OUTPUT_COLUMNS`; the quarantine has ``file_name, line_no, line, reason``.
    """
    rows = parsed.where(F.col("reason").isNull()).select(*OUTPUT_COLUMNS)
    return rows, parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed report rows and the quarantine of malformed or unreadable lines.

    Each of the two parses the lines when it is read. To use both, store :func:`parse_lines`
    and split that.
    """
    return split_parsed(parse_lines(lines))


def file_summary(lines: DataFrame) -> DataFrame:
    """One row per export file: layout and counts of data, blank, repeated-header and malformed lines."""
    classified = classify_lines(lines)
    layout = F.coalesce(
        F.element_at(
            F.create_map(*[x for n, name in LAYOUTS.items() for x in (F.lit(n), F.lit(name))]),
            F.size(F.first(F.col("header_fields"), ignorenulls=True)),
        ),
        F.lit("other"),
    )
    return (
        classified.groupBy("file_name")
        .agg(
            layout.alias("layout"),
            F.count_if(F.col("kind") == "candidate").alias("data_lines"),
            F.count_if(F.col("kind") == "blank").alias("blank_lines"),
            F.count_if(F.col("kind") == "header").alias("repeated_headers"),
            F.count_if(F.col("kind") == "malformed").alias("malformed_lines"),
        )
        .orderBy("file_name")
    )
