import random

import numpy as np
import pytest

from tallyhouse.llm.hashing import random_values
from tallyhouse.llm.minhash import Banding, cluster_similar_nodes
from tallyhouse.llm.paragraph_dedup import (
    remove_repeated_paragraphs,
    strip_repeated_paragraphs,
)
from tallyhouse.operators.joins import fan_out_join
from tallyhouse.storage.scratch import Workspace
from tests.comparison import assert_rows
from tests.llm import corpus


def is_similar(left, right):
    return 5 * len(left & right) >= 4 * len(left | right)


def reference_paragraph_dedup(rows):
    """Return the words remaining in each document after brute-force deduplication."""
    documents = corpus.deduplicate_and_sort_documents(rows)
    shingles = {}
    for row in documents:
        offset = 0
        for words in map(bytes.split, (row[1] or "").encode().lower().split(b"\n")):
            if len(words) >= 20:
                shingles[row, offset, offset + len(words)] = {
                    tuple(words[i : i + 5]) for i in range(len(words) - 4)
                }
            offset += len(words)
        if 0 < offset < 50:
            words = row[1].encode().lower().split()
            shingles[row, 0, offset] = {
                tuple(words[i : i + 5]) for i in range(max(offset - 4, 1))
            }
    near_dup_positions = {row: set() for row in documents}
    for paragraph, root in corpus.find_connected_components(
        list(shingles), lambda a, b: is_similar(shingles[a], shingles[b])
    ).items():
        if paragraph[0] != root[0] or paragraph[1] >= root[2]:
            near_dup_positions[paragraph[0]].update(range(*paragraph[1:]))

    seen, kept_words = set(), {}
    for row in documents:
        words, exact_dup_positions = (row[1] or "").encode().split(), set()
        for span in (range(i, i + 50) for i in range(len(words) - 49)):
            if not near_dup_positions[row].issuperset(span):
                if (window := b" ".join(words[span.start : span.stop]).lower()) in seen:
                    exact_dup_positions.update(span)
                seen.add(window)
        kept_words[row] = [
            word
            for i, word in enumerate(words)
            if i not in near_dup_positions[row] and i not in exact_dup_positions
        ]
    return kept_words


def test_tuned_banding_meets_recall_and_expected_false_positive_rate():
    banding = Banding.tuned(threshold=0.8, recall=0.999)
    elements = random_values(4000 * 50, seed=9).reshape(4000, 50)

    def measure_collision_rate(size):
        sides = (elements[:, :size], elements[:, -size:])
        left_buckets, right_buckets = (
            banding.buckets(side.ravel(), np.arange(4000) * size) for side in sides
        )
        return (left_buckets == right_buckets).any(axis=1).mean()

    assert measure_collision_rate(45) >= 0.997
    assert measure_collision_rate(30) == pytest.approx(
        banding.collision_probability(0.2), abs=0.005
    )


def find_groups_in_single_bucket(spark, sets):
    members = spark.range(len(sets)).selectExpr(
        "id AS node", "1 AS bucket", f"{len(sets)} AS size"
    )
    with Workspace(spark) as workspace:
        elements = corpus.table(
            spark, enumerate(map(list, sets)), "node long, elements array<long>"
        )
        return cluster_similar_nodes(workspace, members, elements, 0.8)


def variant(node, size, edit_position, origin=0):
    """Return the shingles of a text with one word replaced by a word unique to this node."""
    unique_shingles = range(-5 * node - 5, -5 * node)
    return (
        set(range(origin, origin + size))
        .difference(range(origin + edit_position, origin + edit_position + 5))
        .union(unique_shingles)
    )


def test_bucket_without_hub_matches_brute_force_components(spark):
    rng = random.Random(6)
    sets = [set(range(start, start + 45)) for start in (0, 5, 10, 15, 21, 26)]
    sets += [set(rng.sample(range(100, 120), rng.randint(10, 14))) for _ in range(80)]
    for size in (40, 45, 60, 100):
        sets += [
            variant(len(sets) + i, size, rng.choice([0, 1, 9, 20]), origin=size * 100)
            for i in range(12)
        ]
    sets += [
        set(range(40_000, 40_036)),
        *(variant(500 + i, 41, 36, origin=40_000) for i in range(3)),
    ]
    roots = corpus.find_connected_components(
        list(range(len(sets))), lambda a, b: is_similar(sets[a], sets[b])
    )
    assert [roots[node] for node in range(6)] == [0, 0, 0, 0, 4, 4]
    assert_rows(
        find_groups_in_single_bucket(spark, sets),
        [(node, root) for node, root in roots.items() if node != root],
    )


def test_large_cluster_without_original_avoids_all_pairs_join(spark, monkeypatch):
    candidate_counts = []

    def count_and_join(left, right, *args):
        candidate_counts.append(right.select("other").distinct().count())
        return fan_out_join(left, right, *args)

    monkeypatch.setattr("tallyhouse.llm.minhash.fan_out_join", count_and_join)
    clusters = find_groups_in_single_bucket(
        spark, [variant(node, 60, node % 8) for node in range(5000)]
    )
    assert_rows(clusters, [(node, 0) for node in range(1, 5000)])
    assert candidate_counts == [8]


def test_edge_from_another_bucket_does_not_merge_dissimilar_members(spark):
    sets, buckets = {}, []
    # Three sets share a passage and a bucket. The first also shares a second bucket with a near-duplicate,
    # and either of the two can be that bucket's hub.
    for first_node, duplicate_is_hub in ((0, False), (10, True)):
        origin = 1000 * first_node
        duplicate = first_node + 3
        for i in range(3):
            unique_start = origin + 56 + 60 * i
            sets[first_node + i] = {
                *range(origin, origin + 56),
                *range(unique_start, unique_start + 60),
            }
        sets[duplicate] = variant(duplicate, 116, 80, origin)
        buckets += [
            [first_node, first_node + 1, first_node + 2],
            [first_node, duplicate],
        ]
        if duplicate_is_hub:
            sets[duplicate + 1] = set(range(origin + 500, origin + 600))
            buckets += [[duplicate, duplicate + 1]] * 2
    rows = [
        (node, bucket, len(nodes))
        for bucket, nodes in enumerate(buckets)
        for node in nodes
    ]
    members = corpus.table(spark, rows, "node long, bucket long, size long")
    elements = corpus.table(
        spark,
        [(node, list(sets[node])) for node in sets],
        "node long, elements array<long>",
    )

    roots = corpus.find_connected_components(
        sorted(sets), lambda a, b: is_similar(sets[a], sets[b])
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert expected == [(3, 0), (13, 10)]
    with Workspace(spark) as workspace:
        assert_rows(cluster_similar_nodes(workspace, members, elements, 0.8), expected)


def test_dedup_matches_reference_on_clusters_passages_and_edge_cases(spark):
    rng = random.Random(7)
    chain = [corpus.generate_text(rng, 90)]
    hub = corpus.generate_text(rng, 70)
    passage = corpus.generate_text(rng, 51)
    for _ in range(12):
        chain.append(corpus.replace_random_words(rng, chain[-1], 1))
    lines = (
        chain
        + [corpus.replace_random_words(rng, hub, rng.randrange(4)) for _ in range(40)]
        + ["A short line that recurs."] * 9
    )
    lines += [
        f"{corpus.generate_text(rng, 30)} {passage} {corpus.generate_text(rng, 9)}"
        for _ in range(5)
    ]
    lines += [
        passage.replace(" ", "\n", 40),
        "la " * 120,
        *(corpus.generate_text(rng, size) for size in range(15, 35)),
    ]
    rng.shuffle(lines)
    rows = [
        (i, "\n".join(lines[i : i + 3])) for i in range(0, len(lines), 3)
    ] + corpus.generate_edge_case_documents(rng)

    docs = corpus.add_conflicting_columns(corpus.table(spark, rows)).selectExpr(
        "*", "text AS old"
    )
    actual = remove_repeated_paragraphs(docs).collect()
    expected = reference_paragraph_dedup(rows)
    assert len(actual) == len(rows)
    for row in actual:
        expected_words = expected[row.doc_id, row.old]
        remainder = bytearray((row.old or "").encode())
        for start, end in reversed(row.removed):
            del remainder[start:end]
        assert (
            row.text or ""
        ).encode() == remainder and remainder.split() == expected_words, row.doc_id
        assert row.n_words - row.n_removed_words == len(expected_words)
        assert (
            bool(row.source_doc_ids)
            == (row.text != row.old)
            == (row.n_removed_words > 0)
        )
    corpus.assert_conflicting_columns_preserved(actual)


def test_stripping_preserves_text_layout_and_schema(spark):
    rng = random.Random(8)
    paragraph = corpus.generate_text(rng, 55)
    prefix = corpus.generate_text(rng, 20)
    before_and_after = [
        (paragraph, paragraph),
        (f"Top\n{paragraph}\nEnd", "Top\nEnd"),
        (f"{paragraph}\nFoot", "Foot"),
        (f"Head\n{paragraph}", "Head"),
        (f"{prefix} {paragraph} between\nEnd", f"{prefix} between\nEnd"),
        ("", ""),
    ]
    rows = [
        (doc_id, text, len(text)) for doc_id, (text, _) in enumerate(before_and_after)
    ]
    docs = corpus.table(
        spark,
        [*rows, (8, None, None), (9, paragraph, 1)],
        "doc_id long, text string, n_chars long",
    )
    stripped_df = strip_repeated_paragraphs(docs)
    assert stripped_df.dtypes == docs.dtypes
    expected = [
        (doc_id, text, len(text)) for doc_id, (_, text) in enumerate(before_and_after)
    ]
    assert_rows(stripped_df, [*expected, (8, None, None)])


def test_short_text_is_deduplicated_as_one_paragraph_and_by_long_lines(spark):
    rng = random.Random(9)
    short_line, long_line, first_line, last_line, repeated_line, unique_line = (
        corpus.generate_text(rng, size) for size in (9, 25, 30, 30, 24, 15)
    )
    multiline_text = "\n".join(corpus.generate_text(rng, 7) for _ in range(7))
    before_and_after = [
        (short_line, short_line),
        (short_line, ""),
        ("Two words", "Two words"),
        ("two\nWORDS", ""),
        ("Two others", "Two others"),
        (multiline_text, multiline_text),
        (multiline_text, ""),
        (f"{multiline_text}x", ""),
        (f"{long_line}\n{short_line}", f"{long_line}\n{short_line}"),
        (f"{long_line}\n{short_line}", ""),
        (f"{unique_line}\n{long_line}", unique_line),
        # A text is never a duplicate of one of its own lines, however similar they are.
        (f"{first_line}\nFoot", f"{first_line}\nFoot"),
        (f"{first_line} Foot", ""),
        (f"Head\n{last_line}", f"Head\n{last_line}"),
        (f"Head\n{repeated_line}\n{repeated_line}", f"Head\n{repeated_line}"),
        (" ", " "),
        (" ", " "),
    ]
    rows = list(enumerate(before for before, _ in before_and_after))
    expected = list(enumerate(after for _, after in before_and_after))
    assert list(reference_paragraph_dedup(rows).values()) == [
        text.encode().split() for _, text in expected
    ]
    assert_rows(
        remove_repeated_paragraphs(corpus.table(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_paragraphs(corpus.table(spark, [])).collect() == []
