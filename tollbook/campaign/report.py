"""Weekly report of qualifying subscribers, used by marketing to issue rewards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tollbook.functions.dates import compact_date
from tollbook.operators.ranking import number_rows
from tollbook.schemas import FACT_PHONE, PHONE
from tollbook.sources.export import export_delimited

REPORT_EXPORT = "weekly_report"

# Report columns in output order, mapped to the headers that marketing's spreadsheets expect.
REPORT_HEADERS = {
    "reporting_date": "Reporting Date",
    "week_start_date": "Week Start Date",
    "week_end_date": "Week End Date",
    "region": "Region",
    "cell_phone_number": "Cell_Phone_Number",
    "first_name": "First_Name",
    "last_name": "Last_Name",
    "total_revenue": "Total_Revenue",
    "total_sms_count": "Total_SMS_Count",
    "total_call_count": "Total_Call_Count",
}


def build_ordered_report(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join qualifying weeks to subscriber names and regions, and number the rows in ``report_row``.

    Rows are ordered by week descending, then revenue descending, with the phone number as tie-breaker.
    """
    report = fact.drop("fact_id", "region").withColumnRenamed(FACT_PHONE, PHONE)
    report = report.join(
        dimension.select(PHONE, "first_name", "last_name", "region"), PHONE
    )
    ordered = number_rows(
        report, [desc("reporting_date"), desc("total_revenue"), PHONE], "report_row"
    )
    date_cols = {
        "week_start_date": compact_date("date_sub(reporting_date, 6)"),
        "week_end_date": compact_date("reporting_date"),
        "reporting_date": compact_date("reporting_date"),
    }
    return ordered.withColumns(date_cols).select("report_row", *REPORT_HEADERS)


def export_report(
    report: DataFrame, folder: str, upper_case_headers: bool = False
) -> str | None:
    """Export the output of :func:`build_ordered_report` in row order. Return the path, or None if the report is empty."""
    export_df = report.select(
        [col(name).alias(header) for name, header in REPORT_HEADERS.items()]
    )
    return export_delimited(
        export_df, folder, REPORT_EXPORT, upper_case_headers=upper_case_headers
    )
