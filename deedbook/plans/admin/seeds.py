"""Seed code dictionaries, users, legal entities and templates. Rerunning a seed adds no new rows.

Source rows arrive as a DataFrame whose ``position`` column defines their order; new ids are assigned in that order.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from deedbook.functions.sql import (
    to_columns,
    first_matching_code,
    is_in,
    null_unless,
    quoted,
    timestamp_literal,
)
from deedbook.model.codes import (
    DICTIONARIES,
    DOCUMENT_TYPES,
    FINAL_STATUSES,
    USER_ROLES,
)
from deedbook.model.form import SIGNATORY_FIELDS
from deedbook.model.tables import CODE_COLUMNS
from deedbook.operators.groups import first_per_group
from deedbook.operators.ids import assign_ids
from deedbook.operators.lineage import materialize, materialize_and_measure, union_all
from deedbook.operators.parties import (
    get_current_signatories,
    deduplicate_entities_by_name,
)
from deedbook.operators.sequences import (
    nulls_last,
    number_rows,
    build_ordered_groups,
    running_total,
)
from deedbook.sources.last_ids import greatest_ids, get_last_used_ids
from deedbook.sources.warehouse import Merge, Replace, Tables, Warehouse

UNLISTED_SORT_ORDER = 99

_TEMPLATE_FIELDS = "template_id, document_type_code, template_name, template_path, template_version, is_active, content"


def seed_dictionaries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the five default dictionaries and return all codes with their business sort order.

    Existing codes keep their ids, and custom codes are preserved and sort last. A dictionary that has not been
    stored yet is initialized from the codes in use.
    """
    warehouse = Warehouse(spark, folder, output)
    stored = {
        name: (
            warehouse[name] if name in warehouse else _get_codes_in_use(warehouse, name)
        )
        for name in DICTIONARIES
    }
    defaults = _union_dictionaries(
        {name: _get_default_codes(spark, name) for name in DICTIONARIES}
    )
    codes = _merge_codes(
        warehouse, stored, defaults.withColumnRenamed("id", "position")
    )
    sort_order = f"int(coalesce(position, {UNLISTED_SORT_ORDER})) AS sort_order"
    return codes.selectExpr(
        "dictionary", "code", "change", sort_order, "is_final", "dictionary_rows"
    )


def edit_dictionary(
    spark: SparkSession,
    folder: str,
    dictionary: str,
    codes: Sequence[str],
    names: Sequence[str],
    output: str | None = None,
) -> DataFrame:
    """Upsert ``codes`` into one dictionary, using the corresponding ``names`` as their display names."""
    entries = [
        (position, dictionary, *entry)
        for position, entry in enumerate(zip(codes, names, strict=True))
    ]
    source = spark.createDataFrame(
        entries, "position int, dictionary string, code string, name string"
    )
    return upsert_codes(Warehouse(spark, folder, output), source)


def upsert_codes(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Insert codes or update their names, and return every code in the affected dictionaries with its ``change``.

    ``source`` has ``dictionary``, ``code`` and ``name``; the last row per code is used. Existing codes keep their
    ids, and no other table is written. Names are for display only and do not make a code valid in requests.
    """
    source = first_per_group(
        source.filter("code IS NOT NULL"), ["dictionary", "code"], "position DESC"
    )
    source, affected = materialize_and_measure(
        source, "collect_set(coalesce(dictionary, 'null'))"
    )
    if unknown := set(affected) - set(DICTIONARIES):
        raise ValueError(f"There is no code list {', '.join(sorted(unknown))}.")
    codes = _merge_codes(
        warehouse,
        {name: get_dictionary(warehouse, name) for name in affected or DICTIONARIES},
        source,
    )
    return codes.select("dictionary", "id", "code", "name", "change")


def get_dictionary(tables: Tables, dictionary: str) -> DataFrame:
    """Return a dictionary's ``id``, ``code``, ``name`` and ``is_final``, using the defaults if it is not stored."""
    return (
        tables[dictionary]
        if dictionary in tables
        else _get_default_codes(tables.spark, dictionary)
    )


def upsert_users(warehouse: Warehouse, source: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert users by username, and return every user with its ``change``. Rows with an unknown role are skipped.

    ``source`` has ``username``, ``full_name``, ``role_code``, ``email`` and ``is_active``. Existing users keep their
    id and creation time; all other columns are overwritten, even with nulls.
    """
    users = warehouse["app_users"]
    source = source.select(
        "position", "username", "full_name", "role_code", "email", "is_active"
    )
    source = first_per_group(
        source.filter(is_in("role_code", USER_ROLES)), ["username"], "position DESC"
    )
    unchanged = users.join(source, "username", "left_anti").selectExpr(
        "*", "'KEPT' AS change"
    )
    updated = source.join(
        users.selectExpr("username", "user_id", "created_at", "'UPDATED' AS change"),
        "username",
    )
    inserted = source.join(users, "username", "left_anti")
    inserted = inserted.selectExpr(
        "*", f"{timestamp_literal(as_of)} AS created_at", "'INSERTED' AS change"
    )
    last_id = greatest_ids(warehouse, "app_users")["app_users"]
    upserts = materialize(
        union_all([updated, assign_ids(inserted, "user_id", last_id, ["position"])])
    )
    warehouse.commit(Merge("app_users", upserts))
    return union_all([unchanged, upserts]).select(
        "username",
        "user_id",
        "full_name",
        "role_code",
        "email",
        "is_active",
        "created_at",
        "change",
    )


def insert_missing_legal_entities(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Insert missing legal entities and signatories, and return every entity with its ``change``.

    ``source`` has ``short_name``, ``full_name`` and any of the six signatory fields. An existing entity is never
    overwritten, and the source signatory is added only if the entity has no active one.
    """
    entities = warehouse["legal_entities"]
    last_entity_id = greatest_ids(warehouse, "legal_entities")["legal_entities"]
    last_signatory_id = get_last_used_ids(warehouse, "legal_entity_signatories")[
        "legal_entity_signatories"
    ]
    stored = deduplicate_entities_by_name(entities).withColumnRenamed(
        "full_name", "stored_name"
    )
    joined = first_per_group(source, ["short_name"], "position").join(
        stored, "short_name", "left"
    )
    needs_signatory = joined.filter(
        "NOT coalesce(exists(signatories, signatory -> signatory.is_active), false)"
    )
    numbered = build_ordered_groups(needs_signatory, [], ["position"]).scan(
        new_entities=running_total("int(legal_entity_id IS NULL)"),
        new_signatories=running_total(),
    )
    fields = ", ".join(
        name if name in source.columns else f"string(NULL) AS {name}"
        for name in SIGNATORY_FIELDS
    )
    signatory_sql = f"struct({last_signatory_id} + new_signatories AS signatory_id, {fields}, true AS is_active)"
    upserts = numbered.rows.selectExpr(
        f"coalesce(legal_entity_id, {last_entity_id} + new_entities) AS legal_entity_id",
        "coalesce(stored_name, full_name) AS full_name",
        "short_name",
        f"array_append(coalesce(signatories, array()), {signatory_sql}) AS signatories",
        "templates",
        "IF(legal_entity_id IS NULL, 'INSERTED', 'SIGNATORY_ADDED') AS change",
    )
    upserts = materialize(upserts)
    warehouse.commit(Merge("legal_entities", upserts))

    signatories = get_current_signatories(
        warehouse["legal_entity_signatories"], "legal_entity_id"
    )
    return (
        number_rows(
            warehouse["legal_entities"],
            "sort_position",
            ["short_name", "legal_entity_id"],
        )
        .join(
            signatories.selectExpr(
                "legal_entity_id", "full_name_nom AS active_signatory"
            ),
            "legal_entity_id",
            "left",
        )
        .join(upserts.select("legal_entity_id", "change"), "legal_entity_id", "left")
        .select(
            "legal_entity_id",
            "sort_position",
            "short_name",
            "full_name",
            "active_signatory",
            "change",
        )
        .fillna({"change": "KEPT"})
    )


def upsert_templates(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Upsert templates by path, and return the ``outcome`` for each source template.

    ``source`` has ``legal_entity_short_name``, ``document_type_code``, ``template_name``, ``template_path``,
    ``template_version``, ``is_active`` and ``content``; null content preserves the stored file. A row is rejected
    if it would give a legal entity a second active template of the same type.
    """
    outcomes, row_count = materialize_and_measure(
        _resolve_template_outcomes(warehouse, source), "count(*)"
    )
    last_id = greatest_ids(warehouse, "document_templates")["document_templates"]
    numbered = build_ordered_groups(outcomes, [], ["position"], row_count).scan(
        added=running_total("int(outcome = 'INSERTED')")
    )
    is_accepted = "outcome IN ('INSERTED', 'UPDATED')"
    with_ids = numbered.rows.selectExpr(
        "* EXCEPT (content)",
        f"IF(old IS NULL, {last_id} + added, old.template_id) AS template_id",
        "coalesce(content, old.content) AS content",
    )
    warehouse.commit(
        Replace(
            "legal_entities", _merge_templates(warehouse, with_ids.filter(is_accepted))
        )
    )
    return with_ids.selectExpr(
        "template_path",
        "outcome",
        "legal_entity_id",
        *null_unless(is_accepted, "template_id"),
    )


def _get_default_codes(spark: SparkSession, dictionary: str) -> DataFrame:
    entries = enumerate(DICTIONARIES[dictionary].items(), 1)
    values_sql = ", ".join(
        f"({code_id}L, {quoted(code)}, {quoted(name)})"
        for code_id, (code, name) in entries
    )
    return spark.sql(
        f"SELECT *, {_build_is_final_sql(quoted(dictionary))} FROM VALUES {values_sql} AS standard(id, code, name)"
    )


def _get_codes_in_use(tables: Tables, dictionary: str) -> DataFrame:
    """Derive a dictionary from the distinct codes in use, since exports do not include dictionary tables."""
    table, column = CODE_COLUMNS[dictionary]
    codes = tables[table].selectExpr(f"{column} AS code").dropna().distinct()
    return codes.selectExpr("bigint(NULL) AS id", "code", "code AS name")


def _build_is_final_sql(dictionary_sql: str) -> str:
    return f"IF({dictionary_sql} = 'document_statuses', {is_in('code', FINAL_STATUSES)}, NULL) AS is_final"


def _union_dictionaries(dfs: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(f"'{name}' AS dictionary", "id", "code", "name")
        for name, df in dfs.items()
    )


def _merge_codes(
    warehouse: Warehouse, stored: Mapping[str, DataFrame], source: DataFrame
) -> DataFrame:
    """Merge the source codes into the stored dictionaries, commit them, and return all their codes."""
    source = source.selectExpr("dictionary", "code", "name AS offered_name", "position")
    joined = (
        _union_dictionaries(stored)
        .withColumn("is_stored", lit(True))
        .join(source, ["dictionary", "code"], "full")
    )
    merged = joined.selectExpr(
        *("dictionary", "code", "id", "position"),
        "IF(position IS NULL, name, offered_name) AS name",
        f"{first_matching_code({'KEPT': 'position IS NULL', 'UPDATED': 'is_stored'}, 'INSERTED')} AS change",
        _build_is_final_sql("dictionary"),
    )
    merged, row_count = materialize_and_measure(merged, "count(*)")
    stats = merged.groupBy("dictionary").agg(
        *to_columns("count(*) AS dictionary_rows", "coalesce(max(id), 0) AS last_id")
    )
    numbered = build_ordered_groups(
        merged, ["dictionary"], [*nulls_last("position"), "code"], row_count
    )
    numbered = numbered.scan(new_codes=running_total("int(id IS NULL)")).rows.join(
        stats, "dictionary"
    )
    codes = materialize(
        numbered.withColumn("id", expr("coalesce(id, last_id + new_codes)"))
    )
    warehouse.commit(
        *(
            Replace(name, codes.filter(f"dictionary = {quoted(name)}"))
            for name in stored
        )
    )
    return codes


def _resolve_template_outcomes(tables: Tables, source: DataFrame) -> DataFrame:
    """Add each source template's legal entity, ``outcome`` and ``old``, the stored template with the same path."""
    stored = tables["document_templates"]
    keys = ["legal_entity_id", "document_type_code"]
    entities = deduplicate_entities_by_name(tables["legal_entities"])
    entities = entities.selectExpr(
        "short_name AS legal_entity_short_name", "legal_entity_id"
    )
    active_paths = (
        stored.filter("is_active")
        .groupBy(keys)
        .agg(expr("collect_list(struct(template_path)) AS in_use"))
    )
    latest_by_path = first_per_group(
        stored, ["template_path"], "template_id DESC, legal_entity_id, list_position"
    )
    rejection_rules = {
        "UNKNOWN_ENTITY": "legal_entity_id IS NULL",
        "UNKNOWN_TYPE": f"NOT {is_in('document_type_code', DOCUMENT_TYPES)}",
        "ACTIVE_CONFLICT": "is_active AND exists(in_use, other -> NOT other.template_path <=> template_path)",
    }
    running_count = f"count_if(is_active AND refusal IS NULL) OVER (PARTITION BY {', '.join(keys)} ORDER BY position)"
    outcome_rules = {
        "ACTIVE_CONFLICT": f"is_active AND {running_count} > 1",
        "INSERTED": "old IS NULL",
    }
    return (
        first_per_group(source, ["template_path"], "position DESC")
        .join(entities, "legal_entity_short_name", "left")
        .join(active_paths, keys, "left")
        .join(
            latest_by_path.selectExpr("template_path", "struct(*) AS old"),
            "template_path",
            "left",
        )
        .selectExpr("*", f"{first_matching_code(rejection_rules, None)} AS refusal")
        .selectExpr(
            "*",
            f"coalesce(refusal, {first_matching_code(outcome_rules, 'UPDATED')}) AS outcome",
        )
    )


def _merge_templates(tables: Tables, accepted: DataFrame) -> DataFrame:
    """Return the legal entities with the accepted templates upserted into their ``templates`` arrays."""
    replaced = accepted.select("old.legal_entity_id", "old.list_position")
    unchanged = tables["document_templates"].join(
        replaced, ["legal_entity_id", "list_position"], "left_anti"
    )
    entry_sql = (
        f"struct(position, list_position, struct({_TEMPLATE_FIELDS}) AS template)"
    )
    by_entity = union_all([unchanged, accepted]).groupBy("legal_entity_id")
    by_entity = by_entity.agg(
        expr(f"sort_array(collect_list({entry_sql})).template AS templates")
    )
    return (
        tables["legal_entities"]
        .drop("templates")
        .join(by_entity, "legal_entity_id", "left")
    )
