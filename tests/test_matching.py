"""Tests for duplicate detection using brute force and injected duplicates. All personal data is synthetic."""

import random
from itertools import combinations

import pytest

from leadhouse.matching import scoring
from leadhouse.matching.queries import customer_match_model, similar_customers
from leadhouse.matching.scoring import score_customer_pairs
from leadhouse.operators import pairs, similar_text
from leadhouse.operators.shaping import literal_rows
from tests.building import make_source_df
from tests.comparing import run_sql, assert_same_rows
from tests.measuring import measure_io_bytes


def edit_distance(a, b):
    costs = range(len(b) + 1)
    for i, left in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, right in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (left != right),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def find_close_pairs(records):
    candidates = [
        (id_a, id_b, edit_distance(a, b))
        for (id_a, block_a, a), (id_b, block_b, b) in combinations(sorted(records), 2)
        if block_a == block_b and abs(len(a) - len(b)) <= 2
    ]
    return [pair for pair in candidates if pair[2] <= 2]


def misspell(rng, text, letters):
    pos = rng.randrange(len(text) + 1)
    return (
        text[:pos]
        + rng.choice(["", rng.choice(letters)])
        + text[pos + rng.randrange(2) :]
        or text
    )


@pytest.mark.parametrize("comparisons_per_text", [1, 10**6])
def test_similar_pairs_match_brute_force_in_oversized_block(
    spark, monkeypatch, comparisons_per_text
):
    monkeypatch.setattr(similar_text, "COMPARISONS_PER_TEXT", comparisons_per_text)
    monkeypatch.setattr(pairs, "TILE_MEMBERS", 4)
    rng, letters = random.Random(0), "abع😀"
    texts = ["copy"] * 15
    for _ in range(40):
        text = rng.choice(["", "a common beginning "]) + "".join(
            rng.choices(letters, k=rng.randrange(1, 9))
        )
        texts += [
            misspell(rng, misspell(rng, text, letters), letters) for _ in range(8)
        ] + [text]
    records = [
        (n, rng.choice(["tower"] * 9 + ["house"]), text) for n, text in enumerate(texts)
    ]
    actual = similar_text.find_similar_pairs(
        literal_rows(spark, records, "id bigint, block string, text string")
    )
    assert_same_rows(actual, find_close_pairs(records))


def test_similar_pairs_match_brute_force_when_buckets_exceed_task_row_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(similar_text, "TASK_ROWS", 40)
    rng = random.Random(1)
    records = [
        (n, "tower", rng.choice(["", "the "]) + "".join(rng.choices("abc", k=n % 7)))
        for n in range(300)
    ]
    actual = similar_text.find_similar_pairs(
        literal_rows(spark, records, "id bigint, block string, text string")
    )
    assert_same_rows(actual, find_close_pairs(records))


def test_names_with_common_words_are_not_shuffled_once_per_edit_variant(spark):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abdeiklmnorstu", k=rng.randrange(7, 10)))
        for _ in range(30)
    ]
    names = [
        f"{first} {middle} {last}"
        for first in words
        for middle in words
        for last in words
    ]
    records = [(n, "town", name) for n, name in enumerate([*names, f"x{names[0]}x"])]
    df = literal_rows(spark, records, "id bigint, block string, text string")
    actual = []
    io_bytes = measure_io_bytes(
        spark, lambda: actual.extend(similar_text.find_similar_pairs(df).collect())
    )
    assert actual == [(0, len(names), 2)]
    assert io_bytes < 1000 * len(records)


def test_phones_differing_in_any_single_digit_are_scored(spark):
    phone = "1234567812"
    phones = [
        phone,
        *(f"{phone[:pos]}9{phone[pos + 1 :]}" for pos in range(len(phone))),
    ]
    customers = [
        {"customer_id": n, "phone_number": number} for n, number in enumerate(phones)
    ]
    scored = score_customer_pairs(
        make_source_df(spark, "raw_customers", customers),
        make_source_df(spark, "raw_leads", []),
    )
    assert_same_rows(
        scored.select("customer_a", "customer_b"),
        [(0, n) for n in range(1, len(phones))],
    )


def test_similar_customers_match_brute_force(spark, awkward_dir, sample_dir):
    def normalise(text):
        return " ".join(word for word in (text or "").lower().split(" ") if word)

    for data_dir in (awkward_dir, sample_dir("sf0.001")):
        customers = run_sql(
            data_dir,
            "WITH ${customers} SELECT customer_id, address, name FROM customers",
        )
        records = [
            (n, normalise(address), normalise(name)) for n, address, name in customers
        ]
        expected = find_close_pairs([record for record in records if all(record[1:])])
        assert expected
        assert_same_rows(similar_customers(spark, data_dir), expected)


def test_co_occurrence_avoids_pair_explosion_for_two_large_baskets(spark):
    large_baskets = spark.range(200_003).selectExpr(
        "id DIV 100003 AS basket", "if(id < 100003, id, id - 3) AS item"
    )
    small_baskets = [
        (basket, item) for basket in range(2, 8) for item in (0, basket // 2, -basket)
    ]
    actual = pairs.co_occurrence(
        large_baskets.union(
            literal_rows(spark, small_baskets, "basket bigint, item bigint")
        )
    )
    overlap = [(*pair, 2) for pair in combinations(range(100_000, 100_003), 2)]
    assert_same_rows(
        actual.select("low", "high", "shared"),
        [*overlap, (0, 1, 3), (0, 2, 3), (0, 3, 3)],
    )


def test_scoring_flags_injected_duplicates_but_not_household_members(spark):
    rng, letters = random.Random(0), "abdeiklmnorstu"

    def make_customer():
        return {
            "name": " ".join("".join(rng.choices(letters, k=6)) for _ in range(2)),
            "address": f"{rng.randrange(999)} {''.join(rng.choices(letters, k=7))} street",
            "phone_number": f"+999{rng.randrange(10**9, 10**10)}",
            "customer_type": rng.choice(["individual", "individual", "investor", None]),
        }

    customers = [
        {"customer_id": None},
        {"customer_id": -1},
        {"customer_id": -2, "name": ""},
    ]
    duplicates = set()
    for n in range(0, 2400, 2):
        first, second = make_customer(), make_customer()
        customers.append({"customer_id": n, **first})
        if n % 8 == 0:
            changed_col = rng.choice(["address", "phone_number", "customer_type"])
            second = {
                **first,
                "name": misspell(rng, first["name"], letters).upper(),
                changed_col: second[changed_col],
            }
            duplicates.add((n, n + 1))
        elif n % 8 == 2:
            second["address"] = first["address"]
        customers.append({"customer_id": n + 1, **second})

    scored = score_customer_pairs(
        make_source_df(spark, "raw_customers", customers),
        make_source_df(spark, "raw_leads", []),
    ).collect()
    merged = {
        (pair.customer_a, pair.customer_b) for pair in scored if pair.advice == "merge"
    }
    flagged = {
        (pair.customer_a, pair.customer_b)
        for pair in scored
        if pair.advice != "keep_apart"
    }
    assert flagged == duplicates
    assert len(merged) > 0.9 * len(duplicates)
    assert all(0 <= pair.match_probability <= 1 for pair in scored)


def test_all_pairs_with_same_phone_or_similar_name_at_same_address_are_scored(
    spark, sample_dir
):
    data_dir = sample_dir("sf0.01")
    same_phone = run_sql(
        data_dir,
        """WITH RECURSIVE ${people}
        SELECT a.customer_id, b.customer_id FROM details AS a JOIN details AS b USING (phone)
        WHERE a.customer_id < b.customer_id AND length(phone) = 10 AND phone != '0000000000'""",
    )
    expected = {
        *same_phone,
        *(row[:2] for row in similar_customers(spark, data_dir).collect()),
    }
    scored = [row[:2] for row in customer_match_model(spark, data_dir).collect()]
    assert expected <= set(scored) and len(scored) == len(set(scored))


def test_oversized_blocks_are_split_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(scoring, "CROWDED_BLOCK", 3)
    rows = [(n, "Same Person", "1 Same St", "9991111111111") for n in range(5)]
    # Unrelated names sort between these two spellings, whether ordered by name or by reversed name.
    rows += [
        (10, "abel stone", "The Tower", None),
        (11, "zbel stonz", "The Tower", None),
    ]
    rows += [
        (20 + n, letter * 9, "The Tower", None) for n, letter in enumerate("fghijk")
    ]
    rows += [
        (30, None, "5 Palm Road", "9992345678901"),
        (31, "Dana Hale", "5 Palm Rosd", "9992345678001"),
    ]
    rows += [
        (40, "Old Name", None, "9998765432100"),
        (40, "New Name", None, None),
        (41, "Other", None, "8765432100"),
    ]
    customers = [
        dict(zip(("customer_id", "name", "address", "phone_number"), row))
        for row in rows
    ]
    scored = score_customer_pairs(
        make_source_df(spark, "raw_customers", customers),
        make_source_df(spark, "raw_leads", []),
    )
    expected = [*combinations(range(5), 2), (10, 11), (30, 31), (40, 41)]
    assert_same_rows(scored.select("customer_a", "customer_b"), expected)


def test_duplicates_in_oversized_blocks_are_paired_across_areas_and_addresses(spark):
    count = scoring.CROWDED_BLOCK + 10
    rows = [
        (n, "Same Person", f"{n} Palm Road" if n % 2 else None, "9991234567890")
        for n in range(count)
    ]
    rows += [(count, "Same Persan", None, "9991234567891")]
    customers = [
        dict(zip(("customer_id", "name", "address", "phone_number"), row))
        for row in rows
    ]
    leads = [{"id": n, "customer_id": n, "area_id": n % 20} for n in range(count)]
    scored = score_customer_pairs(
        make_source_df(spark, "raw_customers", customers),
        make_source_df(spark, "raw_leads", leads),
    )
    assert_same_rows(
        scored.select("customer_a", "customer_b"),
        list(combinations(range(count + 1), 2)),
    )
