"""Small synthetic corpora and naive reference implementations of the operators."""

import math
import os
import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from deedbook.statements import load_statement

SYLLABLES = "ba de fi go ku la me ni po ru sa té vü zo".split()

# Edge cases such as null, empty and whitespace-only text, and non-ASCII whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break here \x1c 😀 é",
    "\n\nlead and trail \n",
]

# Vectors that are null or contain a null, NaN or infinite element.
INVALID_VECTORS = [
    None,
    [None, 1.0],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 1.0],
]

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = """shard bucket home others words lines text_key row_key node block count size rank matches kept
    sketch path component vector cluster distance products""".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if i % 17 == 16 else " ") for i, word in enumerate(words)
    ).strip()


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def create_df(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in CLASHING_COLUMNS), "map(1, 2) AS `a.b`"
    )


def write_embeddings(spark, folder: Path, rows) -> str:
    embeddings_df = with_clashing_columns(
        create_df(spark, list(rows), "vec_id long, embedding array<float>")
    )
    embeddings_df.write.parquet(str(folder / "embeddings.parquet"))
    return str(folder)


def quantize_rows(rows) -> list[tuple]:
    """Drop invalid vectors and return the rest with their IDs, quantized in steps of 1/256."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(c is not None and math.isfinite(c) for c in row[1])
    ]
    return [
        (vec_id, tuple(math.floor(256 * c) for c in vector))
        for vec_id, vector in valid_rows
    ]


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))


def get_sample_folder(scale: str = "sf0.001") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{get_sample_folder(scale)}/{table}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def run_reference_sql(name: str, table: str) -> list[tuple]:
    """Run the named SQL statement against one sample table in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        connection.register(
            table, pq.read_table(f"{get_sample_folder()}/{table}.parquet")
        )
        return connection.execute(load_statement(name)).fetchall()


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t\n\x0b\x0c\r]+", text or "")


def ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def reference_span_dedup(rows, window=13) -> list[tuple]:
    """Return each row's ID, word count, removed word count and text after span deduplication."""
    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in ngrams(split_words(text), window) if doc_id is not None else ():
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    result = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(ngrams(words, window)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return result


def reference_similarity_clusters(rows, n=5, threshold=0.8) -> list[tuple]:
    """Return each row's ID, cluster ID and number of similar rows, using all-pairs Jaccard similarity."""
    shingle_sets = [
        (
            set(ngrams(words, min(n, len(words))))
            if (words := split_words(text))
            else set()
        )
        for _, text in rows
    ]
    clusters = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        if (overlap := len(shingle_sets[a] & shingle_sets[b])) and overlap / (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ) >= threshold:
            degrees.update((a, b))
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    member_ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in clusters
    ]
    return [
        (doc_id, min(member_ids[i], default=None), degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]
