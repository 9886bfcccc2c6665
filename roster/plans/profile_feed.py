"""Staging of the raw worker profile feed, whose files come in two layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.session import run_dir
from roster.sources.delimited import bind_lines, parse_flexible_date
from roster.sources.sinks import overwrite_table, read_table
from roster.sources.tables import Tables

# Declared profile staging schema, with the older spellings of a column's name.
PROFILE_FIELDS = {
    "worker_id": [],
    "worker_workday_id": [],
    "date_of_birth": [],
    "race_ethnicity": [],
    "gender": [],
    "indigenous": [],
    "address_line_1": [],
    "address_line_2": [],
    "home_address_city": [],
    "home_address_postal_code": ["home_addres_postal_code"],
    "last_name": [],
    "legal_first_name": [],
    "legal_full_name_formatted": [],
    "primary_work_email_address": [],
}


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    """Every data line bound by its own file's header, with ``reject_reason`` (NULL when accepted).

    Of columns that differ in case only, the first one counts; columns that a file
    lacks are NULL.
    """
    rows = bind_lines(lines, delimiter=",")
    field = {
        name: F.coalesce(*[F.try_element_at("_fields", F.lit(n)) for n in [name, *older]]) for name, older in PROFILE_FIELDS.items()
    }
    born = parse_flexible_date(field["date_of_birth"])
    reason = F.when(~F.col("_field_count_ok"), F.lit("field_count")).when(field["date_of_birth"].isNotNull() & born.isNull(), F.lit("bad_date"))
    values = [(born if name == "date_of_birth" else value).alias(name) for name, value in field.items()]
    # a generator keeps the line from being split again for every field
    return rows.select("source_file_name", "dt", "line_number", "line", F.inline(F.array(F.struct(*values, reason.alias("reject_reason")))))


def load_profile_feed(lines: DataFrame, folder: str) -> None:
    """Replace the staging table under ``folder`` and the quarantine of rejected lines beside it.

    A load that fails leaves the committed version of the staging table in place.
    """
    parsed = parse_profile_lines(lines)
    rejected = F.col("reject_reason").isNotNull()
    overwrite_table(parsed.filter(rejected).select("source_file_name", "dt", "line_number", "line", "reject_reason"), f"{folder}/rejects")
    overwrite_table(parsed.filter(~rejected).drop("line", "reject_reason"), f"{folder}/stg_worker_profile")


def stage_profile_feed(spark: SparkSession, root: str) -> DataFrame:
    """The staged worker profiles of every file in one schema."""
    folder = run_dir(spark, "stg-worker-profile")
    load_profile_feed(Tables(spark, root).profile_feed_lines, folder)
    return read_table(spark, f"{folder}/stg_worker_profile")
