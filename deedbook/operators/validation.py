"""Apply data quality rules to staged rows.

All rules are evaluated in a single pass. Each row's violations are encoded as an integer bitmask, so downstream
joins and aggregations shuffle only a few bytes per row. The mask is expanded into findings only where needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deedbook.functions.sql import to_columns, is_not_blank, first_matching_code, quoted
from deedbook.model.rules import ALL_RULES, ERROR, FIELD_RULES, INN_RULES, WARNING, Rule
from deedbook.operators.groups import disable_broadcast, skew_join
from deedbook.operators.lineage import materialize

FINDING_COLUMNS = (
    "raw_id",
    "field_name",
    "error_code",
    "load_batch_id",
    "row_number",
    "severity",
)
ROW_COUNTERS = ("total_rows", "valid_rows", "warning_rows", "invalid_rows")
BATCH_STATUS_SQL = "IF(invalid_rows > 0, 'INVALID', 'VALIDATED')"

_MAX_RULES = 63
_BATCH_INN_KEY = ["load_batch_id", "inn"]


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``rule_hits`` bitmask, in which bit n is set if the row violates rule n."""
    return df.withColumn("rule_hits", expr(_build_hit_mask_sql(rules)))


def with_inn_flags(df: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Add the flags used by the tax number (INN) rules. INNs are compared exactly, without trimming."""
    stored_inns = (
        counterparties.select("inn")
        .distinct()
        .selectExpr("inn", "true AS inn_is_stored")
    )
    return skew_join(
        skew_join(df, disable_broadcast(stored_inns), "inn"),
        _find_duplicate_inns(df),
        _BATCH_INN_KEY,
    )


def validate_rows(
    raw: DataFrame, counterparties: DataFrame, batches: DataFrame | None = None
) -> DataFrame:
    """Apply the full rule catalog to all rows, or only to those in the given batches.

    Adds ``rule_hits``, the counts by severity and the new ``processing_status``.
    """
    df = apply_rules(raw, FIELD_RULES)
    if batches is not None:
        # Spark would push a semi join below rule evaluation, shuffling full rows instead of their bitmasks.
        df = skew_join(
            df,
            disable_broadcast(batches.select("load_batch_id")),
            "load_batch_id",
            "inner",
        )
    flagged = with_inn_flags(df, counterparties)
    df = flagged.withColumn(
        "rule_hits",
        expr(f"rule_hits | {_build_hit_mask_sql(INN_RULES, len(FIELD_RULES))}"),
    )
    with_counts = df.selectExpr(
        "* EXCEPT (processing_status)",
        f"bigint(bit_count(rule_hits & {_build_severity_mask_sql(ERROR)})) AS error_count",
        f"bigint(bit_count(rule_hits & {_build_severity_mask_sql(WARNING)})) AS warning_count",
    )
    status = first_matching_code(
        {"INVALID": "error_count > 0", "VALID_WITH_WARNINGS": "warning_count > 0"},
        "VALID",
    )
    return with_counts.selectExpr("*", f"{status} AS processing_status")


def filter_error_free_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that ``validate_rows`` would not mark INVALID, without evaluating warning rules.

    Duplicate INNs are usually few. Materializing them gives Spark their size, so it can avoid shuffling the wide rows.
    """
    valid = raw.filter(
        f"{_build_hit_mask_sql([rule for rule in FIELD_RULES if rule.severity == ERROR])} = 0"
    )
    return skew_join(
        valid, materialize(_find_duplicate_inns(raw)), _BATCH_INN_KEY, "left_anti"
    )


def build_rule_hits_sql(rules: Sequence[Rule] = ALL_RULES) -> str:
    """Build SQL that decodes ``rule_hits`` into an array of rules, each with its field, code, severity and message."""
    rule_structs = ", ".join(
        f"named_struct('field_name', {quoted(rule.field_name)}, 'error_code', {quoted(rule.error_code)}, "
        f"'severity', {quoted(rule.severity)}, 'error_message', {quoted(rule.error_message)})"
        for rule in rules
    )
    return f"IF(rule_hits = 0, array(), filter(array({rule_structs}), (rule, bit) -> getbit(rule_hits, bit) = 1))"


def explode_findings(
    validated: DataFrame, rules: Sequence[Rule] = ALL_RULES
) -> DataFrame:
    """Return one row per violation, keeping the source row's columns. ``rules`` must be those that were applied."""
    return validated.selectExpr("*", f"inline({build_rule_hits_sql(rules)})")


def count_by_status(validated: DataFrame, *by: str) -> DataFrame:
    """Count rows by status, findings by severity, and rows with a stored INN or no legal form, per group."""
    return validated.groupBy(*by).agg(
        *to_columns(
            "count(*) AS total_rows",
            "count_if(error_count = 0 AND warning_count = 0) AS valid_rows",
            "count_if(error_count = 0 AND warning_count > 0) AS warning_rows",
            "count_if(error_count > 0) AS invalid_rows",
            "sum(error_count) AS error_count",
            "sum(warning_count) AS warning_count",
            "count_if(inn_is_stored) AS stored_inn_rows",
            "count_if(legal_form IS NULL) AS formless_rows",
        )
    )


def roll_up_batches(batches: DataFrame, validated: DataFrame) -> DataFrame:
    """Recompute each batch's counters and status. Any error makes a batch INVALID; an empty batch is VALIDATED."""
    counts = disable_broadcast(count_by_status(validated, "load_batch_id"))
    with_counts = (
        batches.drop(*ROW_COUNTERS)
        .join(counts, "load_batch_id", "left")
        .fillna(0, counts.columns[1:])
    )
    return with_counts.withColumn("load_status", expr(BATCH_STATUS_SQL))


def filter_by_batches(batches: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows that belong to one of the given batches."""
    return skew_join(df, batches.select("load_batch_id"), "load_batch_id", "left_semi")


def filter_open_batches(batches: DataFrame) -> DataFrame:
    """Return the batches that have not been imported."""
    return batches.filter("load_status <> 'IMPORTED'")


def _find_duplicate_inns(df: DataFrame) -> DataFrame:
    """Find INNs duplicated within a batch. Avoids a window because one placeholder INN can fill a huge batch."""
    duplicates = (
        df.filter(is_not_blank("inn"))
        .groupBy(_BATCH_INN_KEY)
        .count()
        .filter("count > 1")
    )
    return duplicates.selectExpr(*_BATCH_INN_KEY, "true AS inn_is_repeated")


def _build_hit_mask_sql(rules: Sequence[Rule], first_bit: int = 0) -> str:
    if first_bit + len(rules) > _MAX_RULES:
        raise ValueError(
            f"One pass applies at most {_MAX_RULES} rules; split the catalog."
        )
    bit_exprs = []
    for bit, rule in enumerate(rules, first_bit):
        in_scope = f"counterparty_type = {quoted(rule.scope)}" if rule.scope else "true"
        bit_exprs.append(f"IF({in_scope} AND ({rule.condition}), {1 << bit}L, 0L)")
    return f"({' | '.join(bit_exprs)})"


def _build_severity_mask_sql(severity: str) -> str:
    return f"{sum(1 << bit for bit, rule in enumerate(ALL_RULES) if rule.severity == severity)}L"
