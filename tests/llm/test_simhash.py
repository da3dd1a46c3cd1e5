import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from leadhouse.llm import simhash
from leadhouse.operators.shaping import literal_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus, random_text


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def test_groups_match_all_pairs_comparison(spark, sample_rows, odd_rows):
    rows = sample_rows + odd_rows
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints, 4)

    def get_min_doc_id(fp):
        return min(
            (
                n
                for (n, _), other in zip(rows, fingerprints)
                if other in groups[fp] and n is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fp:016x}", get_min_doc_id(fp))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    assert_same_rows(simhash.near_duplicate_groups(make_corpus(spark, rows)), expected)


@pytest.mark.parametrize(
    "max_distance, key_segments",
    [(1, 2), (3, 3), (4, 1), (4, 3), (4, 4), (4, 5), (7, 3)],
)
def test_near_duplicate_pairs_share_bucket_key_and_pass_chain_filter(
    max_distance, key_segments
):
    ring = simhash.SegmentRing(max_distance, key_segments)
    probes = ring.probes()
    chains = ring.chains()
    rng = random.Random(0)
    for _ in range(2000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        starts = [start for start, mask in probes if not diff_bits & mask]
        assert any(
            all(
                (diff_bits & int(masks[s])).bit_count() <= threshold
                for masks, threshold in chains
            )
            for s in starts
        )


def test_chain_filter_prunes_nearly_all_unrelated_pairs_in_bucket():
    ring = simhash.SegmentRing(4, 3)
    start, mask = ring.probes()[0]
    diff_bits = np.random.default_rng(0).integers(
        0, 2**64, 10_000, np.uint64
    ) & ~np.uint64(mask)
    for masks, threshold in ring.chains():
        diff_bits = diff_bits[np.bitwise_count(diff_bits & masks[start]) <= threshold]
    assert len(diff_bits) < 10


def test_key_segments_scale_with_corpus_size():
    assert [
        simhash.SegmentRing.sized(4, count).key_segments
        for count in (0, 10**6, 10**9, 10**11)
    ] == [3, 3, 4, 5]


def test_oversized_buckets_preserve_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_MEMBERS", 3)
    monkeypatch.setattr(simhash, "EDGES_AT_ONCE", 200)
    rng = random.Random(1)
    fingerprints = {
        -sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 6))) - 1
        for _ in range(300)
    }
    fingerprints_df = literal_rows(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    components = {}
    for fp, component_id in simhash.cluster_fingerprints(
        fingerprints_df, simhash.SegmentRing(4, 3)
    ).collect():
        components.setdefault(component_id, set()).add(fp)
    expected = {
        frozenset(group)
        for group in reference_groups(fingerprints, 4).values()
        if len(group) > 1
    }
    assert set(map(frozenset, components.values())) == expected


def test_deduplication_keeps_one_full_row_per_group(spark):
    long_text = random_text(1, 3000)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (7, random_text(2, 60)),
        (7, random_text(2, 60)),
        (7, random_text(3, 60)),
    ]
    docs_df = make_corpus(
        spark, [*rows, (8, None), (9, " "), (None, random_text(4, 60))]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], rows[3], rows[5], (8, None), (None, random_text(4, 60))],
    )


def test_empty_corpus_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_corpus(spark, [])).collect() == []
