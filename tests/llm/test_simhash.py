import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm.queries import simhash_groups
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
)
from tallyhouse.storage.scratch import Workspace
from tests.comparison import assert_rows
from tests.llm import corpus


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(rows):
    """Return each document's fingerprint and its group representative (the first document in the group)."""
    fingerprints = {
        row: reference_fingerprint(row[1])
        for row in corpus.deduplicate_and_sort_documents(rows)
    }
    return fingerprints, corpus.find_connected_components(
        list(fingerprints),
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3,
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [corpus.generate_text(rng, 500)]
    for _ in range(60):
        texts.append(
            corpus.replace_random_words(rng, rng.choice(texts[-3:]), rng.randrange(4))
        )
    texts += ["Up AND down", "up and\n\tdown", "É", "é"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *corpus.generate_edge_case_documents(rng, long_words=40_000),
    ]


def test_fingerprints_and_groups_match_reference(spark, rows, tmp_path):
    corpus.add_conflicting_columns(corpus.table(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints, representatives = reference_simhash_groups(rows)
    assert 5 < len(set(representatives.values())) < len(set(fingerprints.values())) - 20
    expected = [
        (
            row[0],
            f"{fingerprints[row]:016x}",
            representatives[row][0],
            representatives[row] == row,
        )
        for row in rows
    ]
    assert_rows(simhash_groups(spark, str(tmp_path)), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    deduplicated = drop_near_duplicates(
        corpus.add_conflicting_columns(corpus.table(spark, rows))
    ).collect()
    representatives = set(reference_simhash_groups(rows)[1].values())
    assert (
        len(deduplicated) == len(representatives)
        and {(row.doc_id, row.text) for row in deduplicated} == representatives
    )
    corpus.assert_conflicting_columns_preserved(deduplicated)


@pytest.mark.parametrize("max_distance, max_cell_size", [(3, 1000), (3, 3), (4, 20)])
def test_finds_all_hamming_pairs_regardless_of_cell_size(
    spark, max_distance, max_cell_size
):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(64)
    flippable_bits = [0, 1, 2, 5, 9, 17, 31, 32, 40, 62, 63]
    fingerprints = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(6)))
        for _ in range(300)
    }
    expected = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    }
    signed_df = corpus.table(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    with Workspace(spark) as workspace:
        pairs = find_hamming_pairs(
            workspace, signed_df, max_distance, max_cell_size
        ).collect()
    assert {
        tuple(sorted(value % (1 << 64) for value in pair)) for pair in pairs
    } == expected


def test_fingerprint_joins_are_not_broadcast(spark, rows, written_plans):
    find_near_duplicate_groups(corpus.table(spark, rows))
    assert set(
        re.findall(r"(\w+Join) \[(?:fingerprint|match)#", "".join(written_plans))
    ) == {"SortMergeJoin"}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(corpus.table(spark, [])).collect() == []
