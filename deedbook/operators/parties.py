"""Look up users, legal entities, counterparties and documents by the natural keys used in requests.

These keys should be unique, but source exports do not guarantee it. Duplicates are resolved to the lowest id,
so a lookup join never fans out a request.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deedbook.operators.groups import first_per_group, skew_join


def with_user_id(df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Add the ``user_id`` for each row's ``username``, or null if there is no match. Inactive users also match."""
    return skew_join(
        df,
        users_df.groupBy("username").agg(F.min("user_id").alias("user_id")),
        "username",
    )


def deduplicate_entities_by_name(entities_df: DataFrame) -> DataFrame:
    """Deduplicate legal entities by short name, keeping the lowest id."""
    return first_per_group(entities_df, ["short_name"], "legal_entity_id")


def get_current_signatories(signatories_df: DataFrame, owner_column: str) -> DataFrame:
    """Return the active signatory with the highest id for each value of ``owner_column``."""
    order_by = (
        "signatory_id DESC, list_position"
        if "list_position" in signatories_df.columns
        else "signatory_id DESC"
    )
    return first_per_group(signatories_df.filter("is_active"), [owner_column], order_by)


def lookup_requested_rows(
    df: DataFrame, requests_df: DataFrame, key_column: str, id_column: str
) -> DataFrame:
    """Return the row with the lowest id for each ``key_column`` value that appears in the requests.

    The semi-join runs before deduplication, so a small batch of requests avoids shuffling a large table.
    """
    return first_per_group(
        df.join(requests_df.select(key_column).distinct(), key_column, "left_semi"),
        [key_column],
        id_column,
    )


def with_document(requests_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Left-join requests to documents on ``document_number``; ``document_id`` is null if there is no match.

    ``documents_df`` must have one row per number. If it has a ``created_seq`` column, a document is visible only to
    requests after the one that created it.
    """
    joined_df = skew_join(requests_df, documents_df, "document_number")
    if "created_seq" not in documents_df.columns:
        return joined_df
    return joined_df.withColumn(
        "document_id", expr("IF(request_seq < created_seq, NULL, document_id)")
    )
