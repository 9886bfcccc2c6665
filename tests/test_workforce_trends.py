"""Retention, restated headcounts, stored-fact reports and the profile feed on hand-made rows."""

import datetime as dt

from roster.plans.profile_feed import load_profile_feed, parse_profile_lines
from roster.plans.source_layer import job_history
from roster.plans.workforce_trends import headcount_reports, hire_retention, restatement_impact
from roster.session import run_dir
from roster.sources.sinks import read_table

JOBS = """employee_id string, transaction_effective_date date, transaction_entry_date timestamp_ntz, transaction_wid string,
    worker_status string, action_reason string, supervisory_organization string, termination_date date,
    sequence_number int, pay_through_date date, retired boolean, primary_termination_reason string"""


def jobs(spark, rows):
    day = dt.date.fromisoformat
    full = [
        (who, day(at), dt.datetime.fromisoformat(entered), wid, status, reason, org, day(at) if status == "Terminated" else None, 1, None, False, None)
        for who, at, entered, wid, status, reason, org in rows
    ]
    return spark.createDataFrame(full, JOBS)


def rescinds(spark, *rows):
    rows = [(wid, code, dt.datetime.fromisoformat(at)) for wid, code, at in rows]
    return spark.createDataFrame(rows, "workday_id string, idp_table string, rescinded_moment timestamp_ntz")


def test_retention_counts_leavers_and_returners(spark):
    rows = [
        ("stays", "2020-02-29", "2020-02-29", "1", "Active", " HIRE ", "a"),
        ("leaves", "2020-05-01", "2020-05-01", "2", "Active", "Hire", "a"),
        ("leaves", "2021-05-01", "2021-05-01", "3", "Terminated", "Quit", "a"),  # on the first anniversary
        ("returns", "2020-07-01", "2020-07-01", "4", "Active", "Hire", "a"),
        ("returns", "2021-01-01", "2021-01-01", "5", "Terminated", "Quit", "a"),
        ("returns", "2022-01-01", "2022-01-01", "6", "On Leave", "Rehire", "a"),
        ("unknown", "2020-01-01", "2020-01-01", "7", "Active", None, "a"),
        ("late", "2022-12-31", "2022-12-31", "8", "Active", "Hire", "a"),
    ]
    found = hire_retention(job_history(jobs(spark, rows), rescinds(spark)), "2022-06-30").collect()
    assert sorted((r["cohort_year"], r["years_since"], r["reached"], r["employed"], str(r["retention_rate"])) for r in found) == [
        (2020, 1, 3, 1, "33.33"),
        (2020, 2, 2, 1, "50.00"),
    ]


def test_restated_headcount(spark):
    from roster.plans.source_layer import JOB_CODE

    rows = [
        ("same", "2024-01-01", "2024-01-01", "1", "Active", "Hire", "a"),
        ("late entry", "2024-01-15", "2024-02-10", "2", "Active", "Hire", "a"),
        ("rescinded", "2024-01-10", "2024-01-10", "3", "Active", "Hire", "a"),
        ("moved", "2024-01-05", "2024-01-05", "4", "Active", "Hire", None),
        ("moved", "2024-01-05", "2024-02-29T23:00", "5", "Active", "Hire", "b"),
        ("ahead", "2024-02-01", "2024-01-02", "6", "Active", "Hire", "a"),
    ]
    gone = rescinds(spark, ("3", JOB_CODE, "2024-02-20"), ("1", "another feed", "2024-01-02"))
    found = restatement_impact(jobs(spark, [*rows, rows[0]]), gone, "2024-02-29", 3).collect()
    assert sorted(map(tuple, found)) == [
        (dt.date(2023, 12, 31), 0, 0, 0, 0, 0),
        (dt.date(2024, 1, 31), 3, 3, 1, 1, 1),
        (dt.date(2024, 2, 29), 4, 4, 0, 0, 0),
    ]


def test_reports_add_up_to_the_total(spark):
    day = dt.date(2025, 12, 31)
    rows = [(day, "A", "C1", "D1", None, 1), (day, "L", "C1", None, "L1", 1), (day, "A", None, "D1", "L1", 1)]
    schema = "snapshot_date date, status_code string, company_id string, supervisory_organization string, location string, workers long"
    found = {(r["report"], r["group_id"]): (r["headcount"], r["on_leave"]) for r in headcount_reports(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        ("total", "All"): (2, 1),
        ("company", "C1"): (1, 1),
        ("company", "Unknown"): (1, 0),
        ("department", "D1"): (2, 0),
        ("department", "Unknown"): (0, 1),
        ("location", "L1"): (1, 1),
        ("location", "Unknown"): (1, 0),
    }


def test_profile_layouts_bind_by_name(spark):
    # made-up people
    texts = {
        "old": ["Worker_ID,Indigenous,Home_Addres_Postal_Code,INDIGENOUS,Date_of_Birth,Legal_Full_Name_Formatted", '007,No,01234 ,Yes,05/12/1999,"Doe, ""Jo"" "', "008,No,1", "009,,,,1999-02-30,x"],
        "new": ["Date_of_Birth,Worker_ID,Home_Address_Postal_Code,Address_Line_1", ",010,5,  "],
    }
    rows = [(name, dt.date(2025, 12, 31), n, line) for name, lines in texts.items() for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "source_file_name string, dt date, line_number int, line string")
    assert {r["line"][:3]: r["reject_reason"] for r in parse_profile_lines(lines).collect()} == {"007": None, "008": "field_count", "009": "bad_date", ",01": None}
    folder = run_dir(spark, "profile-test")
    load_profile_feed(lines, folder)
    found = {r["worker_id"]: r for r in read_table(spark, f"{folder}/stg_worker_profile").collect()}
    old, new = found["007"], found["010"]
    assert (old["indigenous"], old["home_address_postal_code"], old["date_of_birth"]) == ("No", "01234", dt.date(1999, 5, 12))
    assert old["legal_full_name_formatted"] == 'Doe, "Jo"' and old["address_line_1"] is None
    assert (new["home_address_postal_code"], new["date_of_birth"], new["address_line_1"]) == ("5", None, None)
    assert read_table(spark, f"{folder}/rejects").count() == 2
