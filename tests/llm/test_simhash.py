import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql.functions import coalesce, lit
from xxhash import xxh64_intdigest

from tabwright.limits import BROADCAST_BYTES
from tabwright.llm import queries
from tabwright.llm.components import connected_components
from tabwright.llm.hamming import build_hamming_edges
from tabwright.llm.simhash import drop_near_duplicates, find_near_copies, simhash
from tests.llm.support import (
    collect_in_id_order,
    generate_text,
    make_text_df,
    with_conflicting_columns,
)
from tests.support import read_pandas, make_df

MASK_64_BITS = (1 << 64) - 1


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(edges) -> set[frozenset]:
    component_by_node = {}
    for left, right in edges:
        if left not in component_by_node.get(right, ()):
            merged = component_by_node.get(
                left, frozenset([left])
            ) | component_by_node.get(right, frozenset([right]))
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def distance(left: int, right: int) -> int:
    return ((left ^ right) & MASK_64_BITS).bit_count()


def test_simhash_matches_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "É é\x0bx\xa0y \x1c z",
        "a b c d",
        "x y z " * 9,
        generate_text(1, 30_000),
    ]
    actual = collect_in_id_order(
        make_text_df(spark, texts).withColumn(
            "bits", simhash(coalesce("text", lit("")))
        ),
        "bits",
    )
    assert [bits & MASK_64_BITS for bits in actual] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    "radius, cell_variants", [(3, 1 << 21), (3, 60_000), (2, 1 << 21), (4, 1 << 21)]
)
def test_hamming_edges_yield_same_components_as_all_pairs(spark, radius, cell_variants):
    rng = random.Random(radius)
    fingerprints = {0, -1, 7, -(1 << 63)}
    for cluster_size, max_flips in [(150, 3), *[(4, 4)] * 80]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips))
            )
            fingerprints.add((centre ^ flip_mask) - (1 << 63))
    df = make_df(spark, "fingerprint long", [(bits,) for bits in fingerprints])
    edges = build_hamming_edges(df, len(fingerprints), radius, cell_variants).collect()
    assert reference_components(edges) == reference_components(
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    )


@pytest.mark.parametrize("residual_links", [0, 1000])
def test_connected_components_of_chain_star_and_self_loop(spark, residual_links):
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(-1, 1000 + i) for i in range(30)]
        + [(500, 500), (3, 2), (3, 2)]
    )
    labels = connected_components(
        make_df(spark, "left long, right long", edges), residual_links
    ).collect()
    assert len(labels) == 73
    assert reference_components(labels) == reference_components(edges)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_deduplication_handles_edge_case_rows_and_skew(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    long_text = generate_text(2, 5000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, long_text + " more"),
        (None, "quite alone here"),
    ]
    rows += [(None, "the hot text"), *[(100 + i, "The HOT text") for i in range(200)]]
    docs = with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated_df.collect()) == [
        (i, "own") for i in (0, 1, 3, 100)
    ]


def test_overwrites_conflicting_columns_and_handles_empty_input(spark):
    result_df = find_near_copies(with_conflicting_columns(make_text_df(spark, [])))
    assert (
        result_df.select(
            "doc_id", "fingerprint", "component_id", "kept", "row"
        ).collect()
        == []
    )


def test_job_matches_brute_force(spark, tiny_dir):
    docs = read_pandas(tiny_dir, "documents")
    fingerprints = dict(zip(docs.doc_id, map(plain_fingerprint, docs.text)))
    components = reference_components(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if distance(fingerprints[a], fingerprints[b]) <= 3
    )
    expected = sorted(
        (i, f"{fingerprints[i]:016x}", min(component))
        for component in components
        for i in component
    )
    assert (
        sorted(map(tuple, queries.near_copy_components(spark, tiny_dir).collect()))
        == expected
    )
