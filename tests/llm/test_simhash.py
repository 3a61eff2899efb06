"""Tests for SimHash fingerprints, the grid join and connected components against brute-force references."""

import random
import re

import pytest
import xxhash

from featureloom.llm import jobs
from featureloom.llm.components import connected_components
from featureloom.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_hamming_edges,
    simhash_components,
)
from featureloom.sources.tables import read_table
from tests.llm.conftest import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    collect_by_id,
    collect_doc_ids,
    collect_edge_case_rows,
)


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        )
        or "0",
        2,
    )


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    "text", ["", "one", "One\x0btwo", "a b c d", "É é x\x1cy z", "the the the the the"]
)
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(text.encode(), 3) == signed(
        compute_reference_simhash(text)
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_grid_join_components_match_brute_force(table, setting, max_distance):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng = random.Random(max_distance)
    hashes = [0, 2**64 - 1, 2**63, 2**62, *(rng.getrandbits(64) for _ in range(6))]
    for _ in range(150):
        hashes.append(
            rng.choice(hashes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    hashes = list(dict.fromkeys(hashes))
    edges_df = find_hamming_edges(
        table("node long, fingerprint long", enumerate(map(signed, hashes))),
        max_distance,
    )
    nodes = range(len(hashes))
    component_ids = brute_force_components(
        nodes, lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    )
    assert dict(connected_components(edges_df).collect()) == {
        node: component_ids[node] for node in nodes if node != component_ids[node]
    }


def test_components_of_long_path_and_star_graph_across_partitions(table, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(0).sample(range(-150, 150), 300)
    star_edges = [(2000, leaf) for leaf in range(1000, 1400)]
    edges = [
        *zip(path, path[1:]),
        *star_edges,
        (5000, 5000),
        (6000, 6001),
        (6001, 6000),
    ]
    expected = (
        dict.fromkeys(range(-149, 150), -150)
        | dict.fromkeys([*range(1001, 1400), 2000], 1000)
        | {6001: 6000}
    )
    assert sorted(
        connected_components(table("a long, b long", edges)).collect()
    ) == sorted(expected.items())


def test_job_matches_brute_force(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    hashes = {doc_id: compute_reference_simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force_components(
        hashes, lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= 2
    )
    expected = {
        doc_id: (doc_id, f"{hashes[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    }
    assert collect_by_id(jobs.near_duplicate_groups(spark, small_dir)) == expected


def test_edge_case_rows(odd, as_if_large):
    rows = collect_edge_case_rows(simhash_components(odd))
    assert {doc_id: row.component_id for doc_id, row in rows.items()} == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 5,
        6: 6,
        7: 6,
    }
    assert all(
        row.fingerprint == signed(compute_reference_simhash(EDGE_CASE_TEXTS[doc_id]))
        for doc_id, row in rows.items()
    )
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns and collect_doc_ids(
        deduplicated_df
    ) == [1, 4, 5, 6]


def test_empty_input(corpus):
    assert simhash_components(corpus([])).isEmpty()
