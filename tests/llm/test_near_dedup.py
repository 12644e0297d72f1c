"""Test near-duplicate detection against brute force, plus its MinHash and graph helpers."""

import itertools
import random
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pytest

from cohortrisk.llm import near_dedup, queries
from cohortrisk.llm.components import connected_components
from cohortrisk.llm.group_links import spanning_links
from cohortrisk.llm.minhash import SimilarityConfig
from cohortrisk.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from cohortrisk.session import create_small_table
from tests.llm.builders import (
    CLASHING_NAMES,
    make_documents_df,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def brute_force(texts: dict[int, str]) -> list[tuple]:
    shingles = {
        doc_id: set(itertools.pairwise(text.split())) for doc_id, text in texts.items()
    }
    pairs = itertools.combinations(shingles.items(), 2)
    edges = ((i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= 80 * len(a | b))
    components = reference_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for i in rng.sample(range(len(edited)), n_edits):
        edited[i] += str(rng.randrange(10**6))
    return edited


@pytest.mark.parametrize("block_docs", [12, 2048])
def test_components_match_brute_force_for_any_block_size(
    spark, as_if_large, block_docs
):
    rng = random.Random(6)
    template = words(rng, 100)
    passage = words(rng, 60)
    chain = [words(rng, 100)]
    while len(chain) < 40:
        chain.append(apply_random_edits(rng, chain[-1], 4))
    outliers = [apply_random_edits(rng, template, 8) for _ in range(30)]
    tokenized_docs = [
        *chain,
        *(apply_random_edits(rng, template, rng.randrange(7)) for _ in range(100)),
        *outliers,
        *(apply_random_edits(rng, outlier, 2) for outlier in outliers),
        *(passage + words(rng, rng.randrange(5, 40)) for _ in range(60)),
    ]
    texts = dict(
        zip(
            rng.sample(range(-99, 999), len(tokenized_docs)),
            map(" ".join, tokenized_docs),
        )
    )
    result_df = find_near_duplicates(
        make_documents_df(spark, texts.items()), BIGRAM_SIMILARITY, block_docs
    )
    assert_same_rows(result_df, brute_force(texts))


@pytest.mark.parametrize("n_own", [40, 90])
def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch, n_own):
    rng, n_pages = random.Random(28), 3000
    template = words(rng, 200)
    pages = [template + words(rng, n_own) for _ in range(n_pages)]
    copy_to_source = {
        n_pages + source_id: source_id for source_id in range(0, n_pages, 100)
    }
    texts = dict(enumerate(pages)) | {
        copy_id: apply_random_edits(rng, pages[source_id], 3)
        for copy_id, source_id in copy_to_source.items()
    }
    n_compared = {
        name: spark.sparkContext.accumulator(0) for name in ("SketchTest", "SetTest")
    }

    def make_counting_matcher(matcher_cls: type, accumulator):
        class CountingMatcher(matcher_cls):
            def __call__(self, member: int, others: np.ndarray) -> np.ndarray:
                accumulator.add(len(others))
                return super().__call__(member, others)

        return CountingMatcher

    for name, accumulator in n_compared.items():
        monkeypatch.setattr(
            near_dedup,
            name,
            make_counting_matcher(getattr(near_dedup, name), accumulator),
        )
    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in texts.items()]
    )
    duplicates_df = find_near_duplicates(
        docs_df, BIGRAM_SIMILARITY, block_docs=200
    ).where("NOT kept")
    assert (
        dict(duplicates_df.select("doc_id", "component_id").collect()) == copy_to_source
    )
    # Comparing all pairs would take 1,500 comparisons per page in every shared LSH band.
    assert n_compared["SetTest"].value < 30 * n_pages
    assert n_compared["SketchTest"].value < 30 * n_pages * BIGRAM_SIMILARITY.banding[0]


def test_prefix_filter_keeps_matches_based_only_on_template_shingles(
    spark, as_if_large
):
    rng = random.Random(29)
    template = words(rng, 101)
    sizes = [3, *range(14, 60), *rng.choices(range(23, 60), k=150)]
    pages = [
        template + [f"{i}.{n}" for n in range(size)] for i, size in enumerate(sizes)
    ]
    pages += [
        apply_random_edits(rng, page, rng.randrange(5, 12)) for page in pages[20:80]
    ]
    texts = dict(enumerate(map(" ".join, pages)))
    result_df = find_near_duplicates(
        make_documents_df(spark, texts.items()), BIGRAM_SIMILARITY, block_docs=8
    )
    assert_same_rows(result_df, brute_force(texts))


def test_edge_case_rows_and_threshold_boundary(spark):
    long_doc_words = words(random.Random(7), 150_000)
    n_shingles = len(set(itertools.pairwise(long_doc_words)))
    cases = [
        ((1, "a b c d e f"), (5, 1, True)),
        ((2, "A\tB c d\ne"), (4, 1, False)),
        ((3, "a b c d"), (3, 3, True)),
        ((4, "É"), (1, 4, True)),
        ((5, "é"), (1, 5, True)),
        ((6, " é "), (1, 5, False)),
        ((None, "é"), (1, 5, False)),
        ((7, None), (0, 7, True)),
        ((8, ""), (0, 8, True)),
        ((9, " \n"), (0, 9, True)),
        *[((10, "sent twice"), (1, 10, True))] * 2,
        ((2, "shares its id"), (2, 2, True)),
        ((None, "no id"), (1, None, True)),
        ((11, " ".join(long_doc_words)), (n_shingles, 11, True)),
        ((12, " ".join(["new", *long_doc_words])), (n_shingles + 1, 11, False)),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, [row for row, _ in cases]))
    assert_same_rows(
        find_near_duplicates(docs_df, BIGRAM_SIMILARITY),
        [(r[0], *outcome) for r, outcome in cases],
    )
    expected_kept = {(*row, *CLASHING_NAMES) for row, outcome in cases if outcome[2]}
    assert_same_rows(drop_near_duplicates(docs_df, BIGRAM_SIMILARITY), expected_kept)


def test_empty_input_returns_no_near_duplicates(no_docs):
    assert find_near_duplicates(no_docs).count() == 0


def test_query_matches_reference_sql(spark, medium_data, on_documents):
    expected = on_documents(queries.NEAR_DUPLICATES_SQL)
    assert_same_rows(queries.near_duplicates(spark, medium_data), expected)


@pytest.mark.parametrize(("n_shared", "n_own"), [(8, 1), (800, 100), (950, 25)])
def test_pairs_at_or_above_threshold_share_a_band_and_pass_sketch_filter(
    n_shared, n_own
):
    rng, estimates = np.random.default_rng(8), []
    for _ in range(500):
        shingles = rng.integers(2**64, size=n_shared + 2 * n_own, dtype=np.uint64)
        signatures = np.array(
            [
                BIGRAM_SIMILARITY.samples(shingles[n_own:]),
                BIGRAM_SIMILARITY.samples(shingles[:-n_own]),
            ]
        )
        bands, sketches = BIGRAM_SIMILARITY.bands_and_sketches(signatures)
        hamming_distance = int(np.bitwise_count(sketches[0] ^ sketches[1]).sum())
        assert (
            bands[0] == bands[1]
        ).any() and hamming_distance <= BIGRAM_SIMILARITY.max_odd_bits
        estimates.append(BIGRAM_SIMILARITY.estimate(hamming_distance))
    assert np.mean(estimates) == pytest.approx(n_shared / len(shingles), abs=0.005)
    assert (
        np.std(estimates) < 0.035
        and BIGRAM_SIMILARITY.estimate(BIGRAM_SIMILARITY.max_odd_bits) > 0.6
    )


def test_comparison_count_is_linear_for_large_duplicate_cluster():
    comparison_counts = []

    def match_all(member: int, others: np.ndarray) -> np.ndarray:
        comparison_counts.append(len(others))
        return np.ones(len(others), bool)

    assert (
        len(list(spanning_links(np.arange(2000), match_all)))
        == sum(comparison_counts)
        == 1999
    )


def test_connects_chain_and_star_graphs_across_partitions(spark):
    rng = random.Random(9)
    edges = [(i, i + 1) for i in range(300)] + [(1500, i) for i in range(1000, 1400)]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(200)]
    actual = defaultdict(set)
    edges_df = create_small_table(spark, edges, "node long, other long")
    for node, component in connected_components(edges_df, links_per_task=150).collect():
        actual[component].add(node)
    expected = reference_components(itertools.chain(*edges), edges)
    assert set(map(frozenset, actual.values())) == set(expected.values())
