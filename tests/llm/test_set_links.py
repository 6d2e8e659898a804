"""Tests that each text in a candidate group is shuffled a bounded number of times, regardless of group size."""

import pytest

from deedbook.llm.corpus import bloom_semi_join
from deedbook.llm.set_links import SetLinker
from deedbook.llm.shingles import Shingling
from tests.llm.corpora import mutate_text, create_df, generate_text

pytestmark = pytest.mark.scenario

BASE, COUNT = generate_text(1, 200), 4000
SIMILAR_TEXT_CASES = {
    "near copies": (lambda seed: mutate_text(BASE, seed, 2), COUNT - 1),
    "one template": (lambda seed: f"{BASE} {generate_text(seed, 30)}", 0),
}


@pytest.mark.parametrize(
    "make_text, links", SIMILAR_TEXT_CASES.values(), ids=SIMILAR_TEXT_CASES
)
def test_texts_in_large_candidate_group_are_compared_about_once(
    spark, make_text, links
):
    compared_counts = []

    class CountingLinker(SetLinker):
        def _compare(self, texts, *args):
            compared_counts.append(texts.count())
            return super()._compare(texts, *args)

    texts_df = create_df(
        spark,
        [(node, make_text(node + 2)) for node in range(COUNT)],
        "text_key long, text string",
    )
    keys_df = texts_df.selectExpr("text_key AS node", "text_key", "1L AS copies")
    linker = CountingLinker(Shingling(5), 0.8)
    linker_inputs = (keys_df.selectExpr("node", "0L AS neighbour"), keys_df, texts_df)
    assert linker.classes(*linker_inputs).count() == links
    assert (
        sum(row.links for row in linker.link_counts(*linker_inputs).collect())
        == COUNT * links
    )
    assert sum(compared_counts) < 1.2 * COUNT


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000)
    filtered_df = bloom_semi_join(df, "id", df.filter("id % 2 = 0"))
    assert filtered_df.columns == ["id"]
    assert (
        filtered_df.filter("id % 2 = 0").count() == 100_000
        and filtered_df.filter("id % 2 = 1").count() < 100
    )
