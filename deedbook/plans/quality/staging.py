"""Cross-batch data quality checks for staged forms: check digits, trends and field profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from deedbook.functions import check_digits
from deedbook.functions.sql import to_columns, is_not_blank, month_start
from deedbook.model.form import BANK_SLOTS, FORM_FIELDS
from deedbook.operators import validation
from deedbook.sources.warehouse import Tables

# 2 ** 14 HyperLogLog registers keep the standard error of distinct counts below 1%.
SKETCH_BITS = 14

CHECK_DIGIT_FAILURES = {
    "inn": check_digits.has_invalid_inn_checksum("inn"),
    "ogrn": check_digits.has_invalid_registration_checksum(
        "ogrn", length=13, modulus=11
    ),
    "ogrnip": check_digits.has_invalid_registration_checksum(
        "ogrnip", length=15, modulus=13
    ),
    **{
        f"account_number_{n}": check_digits.has_invalid_account_checksum(
            f"account_number_{n}", f"bik_{n}"
        )
        for n in BANK_SLOTS
    },
}


def verify_check_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Return tax, registration and account numbers that are well-formed but fail check digit validation."""
    stack_args = ", ".join(
        f"'{field}', IF({condition}, {field}, NULL)"
        for field, condition in CHECK_DIGIT_FAILURES.items()
    )
    failures_expr = (
        f"stack({len(CHECK_DIGIT_FAILURES)}, {stack_args}) AS (field_name, value)"
    )
    return (
        Tables(spark, folder)["requisites_raw"]
        .selectExpr("raw_id", failures_expr)
        .filter("value IS NOT NULL")
    )


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quality rule's finding count and rate per staging month, with the previous month's rate."""
    tables = Tables(spark, folder)
    raw = tables["requisites_raw"].selectExpr(
        "*", f"{month_start('created_at')} AS month"
    )
    monthly_row_counts = raw.groupBy("month").count()
    monthly_findings = (
        validation.explode_findings(
            validation.validate_rows(raw, tables["counterparties"])
        )
        .groupBy("month", "field_name", "error_code", "severity")
        .agg(
            *to_columns(
                "count(*) AS finding_count",
                "count(DISTINCT load_batch_id) AS affected_batches",
            )
        )
        .join(monthly_row_counts.withColumnRenamed("count", "staged_rows"), "month")
        .join(
            monthly_row_counts.selectExpr(
                "add_months(month, 1) AS month", "count AS rows_before"
            ),
            "month",
            "left",
        )
    )
    window = "OVER (PARTITION BY field_name, error_code ORDER BY month)"
    previous_count_expr = f"IF(lag(month) {window} = add_months(month, -1), lag(finding_count) {window}, 0)"
    return monthly_findings.selectExpr(
        "month",
        "field_name",
        "error_code",
        "severity",
        "finding_count",
        "staged_rows",
        "finding_count / staged_rows AS finding_rate",
        f"{previous_count_expr} / rows_before AS previous_rate",
        "affected_batches",
    )


def approx_staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each form field: exact null, blank and filled counts, maximum length and approximate distinct count."""
    values = Tables(spark, folder)["requisites_raw"].unpivot(
        [], list(FORM_FIELDS), "field_name", "value"
    )
    values = values.selectExpr("*", f"IF({is_not_blank('value')}, value, NULL) AS text")
    profile = values.groupBy("field_name").agg(
        *to_columns(
            "count(*) - count(value) AS null_count",
            "count(value) - count(text) AS blank_count",
            "count(text) AS filled_count",
            "bigint(max(length(text))) AS max_length",
            f"hll_sketch_estimate(hll_sketch_agg(text, {SKETCH_BITS})) AS distinct_estimate",
        )
    )
    fields = spark.range(1, numPartitions=1).select(
        explode(lit(list(FORM_FIELDS))).alias("field_name")
    )
    return fields.join(profile, "field_name", "left").fillna(
        0, profile.drop("max_length").columns
    )
