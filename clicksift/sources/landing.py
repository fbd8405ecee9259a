"""Uploads dropped into a folder, given as one row per line of text.

The input has one row per line: ``file_name``, ``line_no`` (1-based; line 1
is the header), ``line`` (the text as sent) and ``arrived_at``. A file is
taken as CSV when the text after the last dot of its name is ``csv`` in any
case. Its header names the columns (any order, case or surrounding spaces);
fields are bound to columns by those names, never by position.

Each data line ends up in exactly one of three places: parsed clicks, the
quarantine (with a reason), or ignored (an empty line). Lines are classified
one by one with column expressions; the only per-file state is the header,
a table with one row per file that is joined back. Adaptive execution splits
the lines of a bulk upload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.config import CODE_COLUMNS, DEFAULT_MODEL, FEATURES, LABEL, REQUIRED_CLICK_COLUMNS
from clicksift.functions.csvtext import csv_fields, raw_csv_fields, strip_carriage_return, unquote_field
from clicksift.functions.naming import is_csv_name, prediction_output_name
from clicksift.functions.parsing import parse_click_time, parse_int32, parse_int64
from clicksift.functions.time import hour_of, weekday_of

LINE_SCHEMA = "file_name string, line_no int, line string, arrived_at timestamp_ntz"

# Columns whose position in each file's header is looked up.
LOOKUP_COLUMNS = REQUIRED_CLICK_COLUMNS + ("click_id", LABEL)

PARSED_COLUMNS = ["file_name", "line_no", "click_id", *CODE_COLUMNS, "click_time"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _pos_col(name: str) -> str:
    return f"_pos_{name}"


def landed_files(lines: DataFrame, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """One row per file: line count, arrival, whether taken as CSV, its output name."""
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("arrived_at").alias("arrived_at"))
    accepted = is_csv_name("file_name")
    return files.select(
        "file_name", "n_lines", "arrived_at", accepted.alias("accepted"),
        F.when(accepted, prediction_output_name("file_name", model_name)).alias("output_name"))


def _header_names(line: Column) -> Column:
    fields = raw_csv_fields(strip_carriage_return(line))
    return F.transform(fields, lambda f: F.lower(F.trim(unquote_field(F.trim(f)))))


def landed_headers(lines: DataFrame) -> DataFrame:
    """``file_headers`` of the accepted files."""
    return file_headers(lines.filter(is_csv_name("file_name")))


def file_headers(lines: DataFrame, keys: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """One row per file (identified by ``keys``): header names, missing required names, validity, kind.

    A file with no line 1 has no columns and misses every required one.
    """
    # One header per file, also if line 1 was stored twice.
    heads = lines.groupBy(*keys).agg(
        F.min(F.when(F.col("line_no") == 1, F.col("line"))).alias("_line"))
    heads = heads.withColumn("columns", F.coalesce(_header_names(F.col("_line")), F.array().cast("array<string>")))
    required = F.array(*[F.lit(c) for c in sorted(REQUIRED_CLICK_COLUMNS)])
    missing = F.array_sort(F.array_except(required, F.col("columns")))
    out = heads.select(
        *keys, "columns", missing.alias("missing"),
        (F.size(missing) == 0).alias("valid"),
        F.array_contains("columns", "click_id").alias("has_click_id"),
        F.array_contains("columns", LABEL).alias("is_training"),
    )
    positions = {_pos_col(c): F.array_position("columns", c).cast("int") for c in LOOKUP_COLUMNS}
    return out.withColumns(positions).withColumn("n_fields", F.size("columns"))


def header_report(lines: DataFrame) -> DataFrame:
    """The public view of ``landed_headers``."""
    return landed_headers(lines).select("file_name", "columns", "missing", "valid",
                                        "has_click_id", "is_training")


def _field(fields: Column, name: str) -> Column:
    pos = F.col(_pos_col(name))
    return F.when(pos > 0, F.try_element_at(fields, pos))


def classified_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """``classified_file_lines`` of the accepted files."""
    if headers is None:
        headers = landed_headers(lines)
    return classified_file_lines(lines.filter(is_csv_name("file_name")), headers)


def classified_file_lines(lines: DataFrame, headers: DataFrame, keys: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Every data line (line_no > 1), typed and classified by its file's header (see ``file_headers``).

    Adds ``status`` (``valid``, ``quarantined`` or ``blank``), ``reason`` for
    quarantined lines, the typed click columns, the raw click_time text,
    ``count_ok`` (field count equals the header's) and ``label_ok`` for
    labelled files.
    """
    data = lines.filter(F.col("line_no") > 1)
    # Split before the header join: the split depends on the line alone, and a
    # filter on the result pushed into the join then reads it as a column
    # instead of repeating the split for every value it checks.
    text = strip_carriage_return(F.col("line"))
    data = data.withColumns({"_fields": csv_fields(text), "_blank": text == F.lit("")})
    # Hashed by the headers: left to itself, Spark may send all lines of a small file through the driver.
    staged = data.join(headers.hint("shuffle_hash"), list(keys))
    staged = staged.withColumns({f"_raw_{c}": _field(F.col("_fields"), c) for c in LOOKUP_COLUMNS}) \
        .withColumn("count_ok", F.size("_fields") == F.col("n_fields"))
    label_text = F.trim(F.col(f"_raw_{LABEL}"))
    staged = staged.withColumns({
        "raw_time": F.col("_raw_click_time"),
        "click_time": parse_click_time(F.col("_raw_click_time")),
        "ip": parse_int64(F.col("_raw_ip")),
        **{c: parse_int32(F.col(f"_raw_{c}")) for c in ("app", "device", "os", "channel")},
        "click_id": parse_int64(F.col("_raw_click_id")),
        LABEL: F.when(label_text.isin("0", "1"), label_text.cast("int")),
    })
    checks = [
        (~F.col("valid"), "header lacks a required column"),
        (~F.col("count_ok"), "wrong number of fields"),
        *[(F.col(c).isNull(), f"invalid {c}") for c in CODE_COLUMNS],
        (F.col("click_time").isNull(), "invalid click_time"),
    ]
    reason = F.lit(None).cast("string")
    for failed, text_reason in reversed(checks):
        reason = F.when(failed, F.lit(text_reason)).otherwise(reason)
    status = (F.when(F.col("_blank"), F.lit("blank"))
              .when(reason.isNull(), F.lit("valid")).otherwise(F.lit("quarantined")))
    out = staged.withColumns({"status": status,
                              "reason": F.when(~F.col("_blank"), reason),
                              "label_ok": F.col(LABEL).isNotNull()})
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def parsed_clicks(classified: DataFrame) -> DataFrame:
    """Valid lines as typed scoring clicks; repeated lines stay separate rows."""
    return classified.filter(F.col("status") == "valid").select(*PARSED_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Non-empty data lines that cannot be scored, with the stored text and a reason."""
    return classified.filter(F.col("status") == "quarantined").select(*QUARANTINE_COLUMNS)


def click_time_texts(classified: DataFrame) -> DataFrame:
    """Raw and parsed click_time of every data line of a valid file with the right field count."""
    return classified.filter(F.col("valid") & F.col("count_ok")).select("file_name", "line_no", "raw_time", "click_time")


def labelled_clicks(classified: DataFrame, headers: DataFrame, strict: bool = True) -> DataFrame:
    """Valid lines of labelled files whose label is exactly 0 or 1, repeats kept.

    With ``strict`` a labelled file whose header lacks a required column is an
    error: combined training files must agree on the required columns.
    """
    if strict:
        bad = headers.filter(F.col("is_training") & ~F.col("valid")).select("file_name").limit(20).collect()
        if bad:
            names = ", ".join(r["file_name"] for r in bad)
            raise ValueError(f"labelled files lack required columns: {names}")
    good = classified.filter((F.col("status") == "valid") & F.col("is_training") & F.col("label_ok"))
    return good.select("file_name", "line_no", *CODE_COLUMNS, "click_time", LABEL)


def file_report(lines: DataFrame, classified: DataFrame | None = None,
                headers: DataFrame | None = None) -> DataFrame:
    """Per file: accepted, header_ok and counts of valid, quarantined, blank lines and
    distinct feature rows among the valid lines (null counts for files not taken)."""
    if headers is None:
        headers = landed_headers(lines)
    if classified is None:
        classified = classified_lines(lines, headers)
    files = lines.groupBy("file_name").agg(F.lit(1).alias("_one")).select(
        "file_name", is_csv_name("file_name").alias("accepted"))
    # One pass over the parsed lines: first per file, status and feature row, then rolled up to files.
    is_valid = F.col("status") == "valid"
    timed = classified.withColumns({"weekday": weekday_of("click_time"), "hour": hour_of("click_time")})
    groups = timed.groupBy("file_name", "status", *[F.when(is_valid, F.col(c)).alias(c) for c in FEATURES]) \
        .agg(F.count(F.lit(1)).alias("_n"))
    counts = groups.groupBy("file_name").agg(
        *[F.sum(F.when(F.col("status") == status, F.col("_n")).otherwise(0)).alias(f"n_{status}")
          for status in ("valid", "quarantined", "blank")],
        F.count(F.when(is_valid, 1)).alias("n_distinct"))
    out = (files.join(headers.select("file_name", F.col("valid").alias("header_ok")), "file_name", "left")
           .join(counts, "file_name", "left"))
    header_ok = F.coalesce(F.col("header_ok"), F.lit(False))
    zero = F.lit(0).cast("bigint")

    def count(name: str) -> Column:
        value = F.coalesce(F.col(name), zero)
        return F.when(~F.col("accepted"), F.lit(None).cast("bigint")).when(
            header_ok, value).otherwise(value if name == "n_quarantined" else zero).cast("bigint")

    return out.select("file_name", "accepted", (F.col("accepted") & header_ok).alias("header_ok"),
                      *[count(c).alias(c) for c in ("n_valid", "n_quarantined", "n_blank", "n_distinct")])


def clicks_by_hour(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Valid lines per file, weekday and hour, with the span of their click times and the
    time the file landed. Repeated lines count each time."""
    cells = parsed.groupBy("file_name", weekday_of("click_time").alias("weekday"), hour_of("click_time").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n_clicks"), F.min("click_time").alias("first_click_time"),
             F.max("click_time").alias("last_click_time"))
    return cells.join(lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at")), "file_name")


def scoring_rows_per_file(parsed: DataFrame) -> DataFrame:
    """Distinct seven-feature rows within each file (a combination in two files appears twice)."""
    timed = parsed.withColumns({"weekday": weekday_of("click_time"), "hour": hour_of("click_time")})
    return timed.select("file_name", *FEATURES).distinct()


SET_KEYS = ("set_id", "file_name")


def refused_set_files(headers: DataFrame) -> DataFrame:
    """Files of chunk sets (``file_headers`` by ``SET_KEYS``) that lack a column training needs, and which."""
    label = F.when(F.col("is_training"), F.array().cast("array<string>")).otherwise(F.array(F.lit(LABEL)))
    lacking = headers.select(*SET_KEYS, F.array_sort(F.concat("missing", label)).alias("missing"))
    return lacking.filter(F.size("missing") > 0)


def accepted_set_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Classified data lines of the chunk sets in which no file lacks a needed column."""
    refused = refused_set_files(headers).select("set_id").distinct()
    classified = classified_file_lines(lines, headers, SET_KEYS).join(refused, "set_id", "left_anti")
    bad_label = (F.col("status") == "valid") & ~F.col("label_ok")
    return classified.withColumns({
        "status": F.when(bad_label, F.lit("quarantined")).otherwise(F.col("status")),
        "reason": F.when(bad_label, F.lit(f"invalid {LABEL}")).otherwise(F.col("reason"))})
