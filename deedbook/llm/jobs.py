"""Jobs that run each corpus operator with its production settings on a full table in a data folder."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    trim,
)

from deedbook.llm.bpe import encode_and_decode, load_vocabulary
from deedbook.llm.chosen_paths import find_components
from deedbook.llm.clustering import cluster_vectors
from deedbook.llm.corpus import read_table_repartitioned, read_table, get_tokenizer_path
from deedbook.llm.decontamination import split_question_answer, with_benchmark_matches
from deedbook.llm.licenses import with_license_notices
from deedbook.llm.main_text import (
    extract_main_text,
    fit_weights,
    label_by_markup,
    sample_pages,
)
from deedbook.llm.near_duplicates import similarity_join
from deedbook.llm.quality import evaluate_quality
from deedbook.llm.quotations import format_chats, link_replies
from deedbook.llm.repeats import find_repeats
from deedbook.llm.sharding import assign_shards, write_shards
from deedbook.llm.token_counts import count_tokens
from deedbook.llm.vectors import is_finite, quantize
from deedbook.llm.whitening import (
    fit_whitening,
    identity_error,
    scaled_squared_distance,
    whiten,
)
from deedbook.llm.words import SPACE_PATTERN
from deedbook.operators.lineage import materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def repeated_passages(spark: SparkSession, folder: str, window: int = 13) -> DataFrame:
    """Count each document's words that duplicate a passage of an earlier document, and checksum the remaining text."""
    deduplicated_df = find_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text"), window
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), f"{SPACE_PATTERN}+", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and whether they are normal for its language and source."""
    return evaluate_quality(read_table_repartitioned(spark, folder, "documents")).drop(
        "row_key"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report their overlap with the questions and answers."""
    benchmark_df = split_question_answer(read_table(spark, folder, "benchmark"))
    matched_df = with_benchmark_matches(_texts(spark, folder), benchmark_df)
    return matched_df.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "matches",
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 2048
) -> DataFrame:
    """Return each document's exact token count and whether it exceeds the context length ``limit``."""
    counts_df = count_tokens(
        _texts(spark, folder), tokenizer or get_tokenizer_path(WORD_TOKENIZER)
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} AS over_limit", "n_chunks"
    )


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return checksums of its token ids and of the decoded text."""
    vocabulary = load_vocabulary(tokenizer or get_tokenizer_path(BYTE_TOKENIZER))
    return encode_and_decode(_texts(spark, folder), vocabulary, packed=True).selectExpr(
        "doc_id",
        "octet_length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def page_texts(
    spark: SparkSession, folder: str, training_pages: int = 2000
) -> DataFrame:
    """Extract each web page's main text, fitting the weights on up to ``training_pages`` pages with article markup."""
    pages_df = read_table_repartitioned(spark, folder, "pages").select(
        "page_id", "url", "html"
    )
    extracted_df = extract_main_text(
        pages_df, fit_weights(label_by_markup(sample_pages(pages_df, training_pages)))
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(char_length(text)) AS n_chars"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license notices, along with the license and Dice coefficient of the best match."""
    best_match_exprs = (
        "get(notices, 0).license AS license",
        "get(notices, 0).dice AS dice",
    )
    return with_license_notices(_texts(spark, folder)).selectExpr(
        "doc_id", *best_match_exprs, "notices"
    )


def threaded_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as chats in reply order, linking quoted text to its source and removing it."""
    return format_chats(
        link_replies(
            read_table(spark, folder, "conversations"),
            order=["turn"],
            thread=["conv_id"],
        )
    )


def near_duplicate_classes(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents similar to it."""
    return similarity_join(_texts(spark, folder), threshold=threshold).drop("text_key")


def balanced_shards(
    spark: SparkSession, folder: str, shards: int = 40, output: str | None = None
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes. Write the shards to ``output`` if given."""
    docs_df = read_table(spark, folder, "documents")
    assignments_df = assign_shards(docs_df, shards=shards)
    if output:
        write_shards(docs_df, assignments_df, output)
    # Byte-balanced sharding does not guarantee where a row lands if a shard is added, so grown_shard is null.
    strategy_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return assignments_df.selectExpr(
        "doc_id", "size", "text_crc32", strategy_expr, "shard", "slot", grown_shard_expr
    )


def whitened_embeddings(
    spark: SparkSession, folder: str, components: int = 4
) -> DataFrame:
    """Return each finite embedding's whitened coordinate on each leading component, quantized to steps of 1/256.

    Vectors are deduplicated before fitting so that heavily duplicated ones do not form a component. Given ``n``
    distinct vectors with sum ``S``, the ``deviation`` of a vector ``x`` is ``|n * x - S|^2``, or null on long overflow.
    ``explained`` is the component's explained variance ratio, and ``identity_error`` measures the whitening error.
    """
    vectors_df = _quantized_embeddings(spark, folder)
    distinct_df = materialize(vectors_df.select("vector").distinct())
    model = fit_whitening(distinct_df, components, "vector")
    error = identity_error(
        materialize(whiten(distinct_df, model, "vector").select("whitened"))
    )
    whitened_df = whiten(vectors_df, model, "vector").withColumn(
        "deviation", scaled_squared_distance(model.moments, "vector")
    )
    variance_ratios = lit(model.explained.tolist()).cast("array<double>")
    return whitened_df.select(
        "*", posexplode(variance_ratios).alias("place", "explained")
    ).select(
        "vec_id",
        expr("place + 1 AS component"),
        lit(model.moments.count).cast("long").alias("n"),
        "deviation",
        expr("whitened[place] AS whitened"),
        "explained",
        lit(error).alias("identity_error"),
    )


def near_duplicate_components(
    spark: SparkSession, folder: str, shingle: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Return each document's connected component of near duplicates and whether it is the retained representative."""
    return find_components(_texts(spark, folder), shingle, threshold).drop("row_key")


def embedding_clusters(
    spark: SparkSession,
    folder: str,
    dimension: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    seed: int = 2,
) -> DataFrame:
    """Return each finite embedding's cluster and squared distance to its centroid, quantized to steps of 1/256.

    Inertia (the sum of these distances) is reported per cluster and overall, and is null on long overflow.
    ``centroid_sha256`` is the checksum of the centroid's comma-separated components.
    """
    assignments_df, centroids = cluster_vectors(
        _quantized_embeddings(spark, folder), dimension, clusters, rounds, seed
    )
    distance_sums = dict(
        assignments_df.groupBy("cluster")
        .agg(F.sum(col("distance").cast("decimal(28)")))
        .collect()
    )
    inertias = [str(distance_sums.get(cluster, 0)) for cluster in range(len(centroids))]
    checksums = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    return assignments_df.select(
        "*",
        get(lit(inertias).try_cast("array<long>"), "cluster").alias("cluster_inertia"),
        lit(str(sum(map(int, inertias)))).try_cast("long").alias("inertia"),
        get(lit(checksums).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )


def _quantized_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    finite_df = read_table(spark, folder, "embeddings").filter(is_finite("embedding"))
    return finite_df.select("vec_id", quantize("embedding").alias("vector"))


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_repartitioned(spark, folder, "documents").select("doc_id", "text")
