"""Exact similarity self-join of names by trigram Jaccard similarity, without comparing all pairs.

Uses prefix filtering: with trigrams sorted by ascending frequency, if at most d of a name's trigrams are missing from
a similar name, their first k shared trigrams are among its first d + k (Wang, Li and Feng, "Can We Beat the Prefix
Filtering?", 2012). There are so few distinct trigrams that each becomes frequent as the table grows, so the join key
is a triple of rare trigrams. Names are deduplicated first into *variants*, one per kind and trigram set.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
)

from deedbook.functions.sql import to_columns
from deedbook.functions.text import fold_case
from deedbook.operators.groups import skew_join
from deedbook.operators.lineage import materialize
from deedbook.session import get_shuffle_partitions

_IGNORED_CHARACTERS = "[^а-яa-z0-9]"

# Two names with more trigrams than this produce too many triples, so they are joined on single trigrams.
_MAX_SIZE_FOR_TRIPLES = 48
# Target number of records per salt bucket (tile) when expanding a variant into id pairs.
_TILE_SIZE = 256

_TRIPLES_SQL = """flatten(transform(rare, (a, i) -> flatten(transform(slice(rare, 1, i), (b, j) ->
    transform(slice(rare, 1, j), c -> xxhash64(kind, a, b, c))))))"""


def find_similar_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of the same kind whose ``similarity`` is at least the threshold.

    ``names`` has ``id``, ``kind`` and ``name``. Only letters and digits are compared, ignoring case.
    In each pair, ``left_id`` is less than ``right_id``.
    """
    if not 0.7 <= threshold <= 1:
        raise ValueError(
            "The threshold must lie between 0.7 and 1; below that, similar names may share no triple."
        )
    normalized_name = regexp_replace(fold_case(col("name")), _IGNORED_CHARACTERS, "")
    trigrams = sort_array(
        array_distinct(regexp_extract_all(normalized_name, lit("(?=(...))"), 1))
    )
    records = names.select("id", "kind", trigrams.alias("trigrams")).filter(
        "size(trigrams) > 0"
    )
    variants = materialize(
        records.groupBy("kind", "trigrams").agg(
            *to_columns("min(id) AS variant", "count(*) AS holder_count")
        )
    )
    records = materialize(
        skew_join(records, variants, ["kind", "trigrams"], "inner").selectExpr(
            "id",
            "variant",
            f"pmod(xxhash64(id), ceil(holder_count / {_TILE_SIZE})) AS tile",
        )
    )
    exact_matches = variants.filter("holder_count > 1").selectExpr(
        "variant", "variant AS other", "1D AS similarity", "holder_count"
    )
    return _expand_to_id_pairs(
        _find_similar_variants(variants, threshold).unionByName(exact_matches), records
    )


def _find_similar_variants(variants: DataFrame, threshold: float) -> DataFrame:
    signatures = materialize(_build_signatures(variants, threshold))
    other_signatures = signatures.selectExpr(
        "signature", "variant AS other", "size AS other_size"
    )
    candidates = (
        signatures.join(other_signatures, "signature")
        .filter(
            f"variant < other AND least(size, other_size) >= {threshold}BD * greatest(size, other_size)"
        )
        .select("variant", "other")
        .distinct()
    )
    overlaps = (
        candidates.join(variants.select("variant", "trigrams"), "variant")
        .join(
            variants.selectExpr(
                "variant AS other", "trigrams AS other_trigrams", "holder_count"
            ),
            "other",
        )
        .selectExpr("*", "size(array_intersect(trigrams, other_trigrams)) AS shared")
    )
    return overlaps.selectExpr(
        "variant",
        "other",
        "shared / (size(trigrams) + size(other_trigrams) - shared) AS similarity",
        "holder_count",
    ).filter(col("similarity") >= threshold)


def _build_signatures(variants: DataFrame, threshold: float) -> DataFrame:
    occurrences = variants.selectExpr("variant", "kind", "explode(trigrams) AS trigram")
    # Safe to broadcast: the alphabet has 68 characters, so there are at most 68 ** 3 rows.
    frequencies = broadcast(occurrences.groupBy("trigram").count())
    ordered = occurrences.join(frequencies, "trigram").groupBy("variant", "kind")
    ordered = ordered.agg(
        expr("sort_array(collect_list(struct(count, trigram))).trigram AS trigrams")
    )
    prefixes = ordered.selectExpr(
        "variant",
        "kind",
        "size(trigrams) AS size",
        f"int(ceil({threshold}BD * size)) AS min_shared",
        "slice(trigrams, 1, size - min_shared + 3) AS rare",
    )
    single_hashes_sql = (
        "transform(slice(rare, 1, size - min_shared + 1), a -> xxhash64(kind, a))"
    )
    return prefixes.selectExpr(
        "variant",
        "size",
        f"""explode(concat(IF(min_shared <= {_MAX_SIZE_FOR_TRIPLES}, {_TRIPLES_SQL}, array()),
            IF(size > {_MAX_SIZE_FOR_TRIPLES}, {single_hashes_sql}, array()))) AS signature""",
    )


def _expand_to_id_pairs(matches: DataFrame, records: DataFrame) -> DataFrame:
    """Expand variant matches into id pairs. The join is salted by ``tile`` to spread frequent names across tasks."""
    num_partitions = get_shuffle_partitions(matches.sparkSession)
    salted = matches.join(records.drop("tile"), "variant").repartition(
        num_partitions, "id"
    )
    salted = salted.selectExpr(
        "*", f"explode(sequence(0L, ceil(holder_count / {_TILE_SIZE}) - 1)) AS tile"
    )
    pairs = salted.join(
        records.selectExpr("id AS other_id", "variant AS other", "tile"),
        ["other", "tile"],
    )
    return pairs.filter("variant <> other OR id < other_id").selectExpr(
        "least(id, other_id) AS left_id",
        "greatest(id, other_id) AS right_id",
        "similarity",
    )
