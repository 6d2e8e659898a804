"""Document hierarchies: a contract with its addenda, protocols and editions, nested to any depth."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sql import to_columns
from deedbook.operators.graphs import find_roots
from deedbook.operators.groups import skew_join
from deedbook.operators.statuses import document_standings
from deedbook.sources.warehouse import Tables


def document_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's root, its depth and the number of documents in its hierarchy.

    ``chain_state`` is ROOTED if the parent chain ends at a document without a parent, BROKEN if it ends at one whose
    parent is missing, and CYCLE if it runs into a cycle.
    """
    documents = Tables(spark, folder)["contract_documents"]
    existing_parents = documents.selectExpr(
        "document_id AS parent_document_id", "document_id AS parent"
    )
    nodes = documents.join(existing_parents, "parent_document_id").selectExpr(
        "document_id", "parent"
    )
    nodes = documents.join(nodes, "document_id", "left").selectExpr(
        "document_id AS node", "parent"
    )
    node_roots = find_roots(nodes)
    roots = documents.selectExpr(
        "document_id AS root",
        "document_number AS root_document_number",
        "IF(parent_document_id IS NULL, 'ROOTED', 'BROKEN') AS chain_state",
    )
    ancestry = skew_join(
        node_roots,
        node_roots.groupBy("root").count().join(roots, "root"),
        "root",
        "inner",
    )
    return (
        documents.selectExpr("document_id AS node")
        .join(ancestry, "node", "left")
        .selectExpr(
            "node AS document_id",
            "coalesce(chain_state, 'CYCLE') AS chain_state",
            "root AS root_document_id",
            "root_document_number",
            "depth",
            "count AS family_size",
        )
    )


def effective_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective version of each contract: the latest that is signed, ``is_actual`` and not archived.

    The candidates are the contract itself and its editions, including editions of editions.
    """
    tables = Tables(spark, folder)
    versions = tables["contract_documents"].filter(
        "document_type_code = IF(parent_document_id IS NULL, 'CONTRACT', 'NEW_EDITION')"
    )
    node_roots = find_roots(
        versions.selectExpr("document_id AS node", "parent_document_id AS parent")
    )
    latest_expr = "max(struct(document_date, document_id, document_number, depth))"
    is_effective = "is_actual AND NOT is_archived AND current_status_code = 'SIGNED'"
    return (
        document_standings(versions, tables["document_status_history"])
        .join(node_roots.withColumnRenamed("node", "document_id"), "document_id")
        .groupBy("root")
        .agg(
            *to_columns(
                "count(*) - 1 AS edition_count",
                f"{latest_expr} FILTER (WHERE {is_effective}) AS effective",
            )
        )
        .selectExpr(
            "root AS document_id",
            "edition_count",
            "effective.document_id AS effective_document_id",
            "effective.document_number AS effective_document_number",
            "effective.depth AS effective_depth",
        )
    )
