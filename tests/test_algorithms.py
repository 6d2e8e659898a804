"""Compare the iterative operators with brute-force results on adversarial inputs."""

import random
import re
from datetime import date
from itertools import combinations

import pyarrow as pa
import pytest

from deedbook.operators.graphs import connected_components, find_roots
from deedbook.operators.similarity import find_similar_pairs
from deedbook.plans.documents.lifecycle import create_documents
from tests.support import rows
from tests.support.clerk import ReferenceRequestProcessor
from tests.support.exports import (
    assert_matches_reference,
    assert_same_rows,
    collect_column,
    read_export,
    write_export,
)

pytestmark = pytest.mark.scenario


def create_df(session, values, *columns):
    return session.createDataFrame(pa.table(list(zip(*values)), columns))


def test_find_roots_resolves_long_chain_and_excludes_cycles_and_orphans(spark):
    chain = [(0, None)] + [(node, node - 1) for node in range(1, 100)]
    rootless_edges = [
        (500, 500),
        (501, 500),
        (600, 601),
        (601, 602),
        (602, 600),
        (700, 999),
        (701, 700),
    ]
    roots_df = find_roots(create_df(spark, chain + rootless_edges, "node", "parent"))
    assert_same_rows(
        roots_df, [{"node": node, "root": 0, "depth": node} for node in range(100)]
    )


def test_connected_components_on_shuffled_path_and_star_graph(spark, strained):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((2000, node) for node in range(1000, 1300)),
        (7000, 7000),
    ]
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 1300), 2000], 1000
    )
    for session in (spark, strained):
        components = connected_components(
            create_df(session, edges, "node", "neighbour")
        ).collect()
        assert sorted(map(tuple, components)) == sorted(expected.items())


def test_document_chains_enforce_number_length_limit_and_cascade_rejections(
    spark, tmp_path
):
    requests = rows.sequence_requests(
        rows.create("ADDITIONAL_AGREEMENT", "АБВ-250602-1"),
        rows.create("NEW_EDITION", "АБВ-250602-1-ДС-1"),
        rows.create("NEW_EDITION", "АБВ-250602-1-ДС-1-РЕД"),
        rows.create(),
        *(
            rows.create("NEW_EDITION", "АБВ-250602-1" + "-РЕД" * depth)
            for depth in range(24)
        ),
        rows.create("ADDITIONAL_AGREEMENT", "АБВ-250602-1"),
        rows.create("NEW_EDITION", "АБВ-250602-1-ДС-1"),
    )
    input_dir = write_export(
        tmp_path, **rows.minimal_tables(document_requests=requests)
    )
    expected = ReferenceRequestProcessor(read_export(input_dir)).answer()
    assert collect_column(expected, "outcome") == [
        *["PARENT_NOT_FOUND"] * 3,
        *["CREATED"] * 23,
        *["NUMBER_TOO_LONG", "PARENT_NOT_FOUND", "CREATED", "CREATED"],
    ]
    assert_matches_reference(create_documents(spark, input_dir), expected)


def test_document_numbering_matches_reference_with_frequent_collisions(spark, tmp_path):
    """Each legal entity has a small pool of document numbers, shared across three centuries and two counterparties."""
    rng = random.Random(0)
    tables = {"legal_entities": [], "contract_links": [], "contract_documents": []}
    requests = []

    def random_date():
        return date(rng.choice([1925, 2025, 2025, 2125]), 6, 2)

    def random_document_number(entity_name):
        suffixes = rng.choices(
            ["-ДС-1", "-ДС-1", "-ДС-2", "-ДС-3", "-РЕД"],
            k=rng.choice([0, 0, 1, 1, 2, 3]),
        )
        return (
            f"{entity_name}-250602-{rng.choice([1, 2, 2, 3, 3, 6])}{''.join(suffixes)}"
        )

    for entity_id in range(50):
        entity_name, first_id = f"К{entity_id}", 100 * entity_id
        tables["legal_entities"].append(
            rows.entity(entity_id, entity_name, templates=[])
        )
        tables["contract_links"] += [
            rows.link(first_id + party_id, entity_id, party_id) for party_id in (1, 2)
        ]
        for document_id in range(first_id, first_id + rng.randrange(12)):
            overrides = {
                "contract_id": first_id + rng.choice([1, 2]),
                "document_date": random_date(),
            }
            overrides["document_type_code"] = rng.choice(
                ["CONTRACT", "ADDITIONAL_AGREEMENT"]
            )
            overrides["parent_document_id"] = rng.randint(first_id, document_id)
            tables["contract_documents"].append(
                rows.document(
                    document_id, random_document_number(entity_name), **overrides
                )
            )
        for document_type in rng.choices(
            ["CONTRACT", "ADDITIONAL_AGREEMENT", "NEW_EDITION"], [2, 6, 2], k=70
        ):
            parties = {
                "legal_entity_short_name": entity_name,
                "counterparty_inn": f"{rng.choice([1, 1, 1, 2]):010d}",
            }
            parent_number = (
                None
                if document_type == "CONTRACT"
                else random_document_number(entity_name)
            )
            requests.append(
                rows.create(
                    document_type, parent_number, document_date=random_date(), **parties
                )
            )
    tables["counterparties"] = [rows.counterparty(party_id) for party_id in (1, 2)]
    tables["counterparty_signatories"] = [
        rows.signatory(party_id, party_id) for party_id in (1, 2)
    ]
    input_dir = write_export(
        tmp_path,
        **rows.minimal_tables(
            **tables, document_requests=rows.sequence_requests(*requests)
        ),
    )
    assert_matches_reference(
        create_documents(spark, input_dir),
        ReferenceRequestProcessor(read_export(input_dir)).answer(),
    )


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_find_similar_pairs_matches_brute_force_jaccard(spark, threshold):
    rng, names = random.Random(0), ["Ёж-1"] * 300 + ["еж 1", "ёж", "", None]
    for length in [4, 5, 6, 7, 9, 12, 20, 45, 50, 55, 62, 70, 120] * 2:
        stem = "".join(rng.choices("абвгдежзик12", k=length))
        names += [
            stem[rng.randrange(length // 4 + 1) :] + rng.choice(["", "я", " Z!"])
            for _ in range(5)
        ]
    normalized = [
        re.sub("[^а-яa-z0-9]", "", (name or "").lower().replace("ё", "е"))
        for name in names
    ]
    trigrams = {
        n: {text[i : i + 3] for i in range(len(text) - 2)}
        for n, text in enumerate(normalized)
        if len(text) > 2
    }
    expected = [
        {"left_id": left, "right_id": right, "similarity": len(a & b) / len(a | b)}
        for (left, a), (right, b) in combinations(trigrams.items(), 2)
        if (left % 50 == 0) == (right % 50 == 0)
        and len(a & b) / len(a | b) >= threshold
    ]
    names_df = create_df(
        spark,
        [(n, str(n % 50 == 0), name) for n, name in enumerate(names)],
        "id",
        "kind",
        "name",
    )
    assert_same_rows(find_similar_pairs(names_df, threshold), expected)
