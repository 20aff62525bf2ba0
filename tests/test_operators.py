"""Compare operators with brute-force implementations on random rows with ties, nulls and a hot key."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import count, shiftright

from fundflow.operators.clipping import clip_high_outliers
from fundflow.operators.components import connected_components
from fundflow.operators.dedup import keep_unique_keys, keep_last, symmetric_difference
from fundflow.operators.joins import as_of_join, skew_join
from fundflow.operators.ordering import (
    exact_quantiles,
    first_rows,
    last_rows,
    with_descending_rank,
    with_row_number,
)
from fundflow.operators.sequences import (
    detect_changes,
    build_timeline,
    with_previous_row,
)
from fundflow.operators.similarity import one_edit_pairs, similar_word_sets
from tests.compare import assert_rows_equal


@pytest.fixture
def rng():
    return random.Random(11)


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_deduplication_treats_nulls_as_one_key_and_keeps_null_values(spark, rng):
    rows = [
        (rng.choice([None, 0, rng.randrange(60)]), seq, rng.choice([None, "a", "b"]))
        for seq in range(120)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, seq long, text string"
    )
    key_counts = Counter(key for key, *_ in rows)
    assert_rows_equal(keep_last(df, ["key"]), {row[0]: row for row in rows}.values())
    assert_rows_equal(
        keep_unique_keys(df, ["key"]), [row for row in rows if key_counts[row[0]] == 1]
    )


def test_symmetric_difference_excludes_rows_duplicated_on_one_side(spark):
    left = spark.createDataFrame([(1,), (2,), (2,), (None,)], "x int")
    right = spark.createDataFrame([(1,), (3,)], "x int")
    assert_rows_equal(symmetric_difference(left, right), [(3,), (None,)])


def test_skew_join_is_null_safe_only_when_requested(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "key string, l int")
    right = spark.createDataFrame([("a", 4), ("a", 5), (None, 6)], "key string, r int")
    assert_rows_equal(
        skew_join(left, right, ["key"], "left_anti"), [(None, 2), ("b", 3)]
    )
    expected = [("a", 1, 4), ("a", 1, 5), (None, 2, 6), ("b", 3, None)]
    assert_rows_equal(
        skew_join(left, right, ["key"], "left", nulls_match=True), expected
    )


def test_skew_join_matches_equal_keys_of_different_types(spark):
    left = spark.createDataFrame([(1,), (2,)], "key int")
    right = spark.createDataFrame([(1,), (2**40,)], "key long")
    assert_rows_equal(skew_join(left, right, ["key"]), [(1,)])


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join(spark, rng, strict):
    left = rng.sample(
        list(itertools.product(["a", "b", "c", None], [None, *range(20)])), 50
    )
    right = [
        (key, time, rng.choice([None, 1, 2])) for key, time in left[::3] if key != "c"
    ]

    def find_latest(key, time):
        candidates = [
            row for row in right if None not in (key, time, row[1]) and row[0] == key
        ]
        return max(
            (row[1:] for row in candidates if row[1] <= time - strict),
            default=(None, None),
        )

    dfs = map(
        spark.createDataFrame,
        (left, right),
        ("key string, at int", "key string, since int, v int"),
    )
    assert_rows_equal(
        as_of_join(*dfs, "key", "at", "since", strict=strict),
        [(*row, *find_latest(*row)) for row in left],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, configure, rng):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [
        (rng.choice(["hot", "hot", None, f"k{rng.randrange(50)}"]), seq)
        for seq in range(400)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))
    df = spark.createDataFrame(rows, "key string, seq int")
    order_cols = ["key", "seq"]

    def add_row_numbers(records):
        return [(*row, row_number) for row_number, row in enumerate(records, start=1)]

    assert_rows_equal(with_row_number(df, order_cols), add_row_numbers(sorted_rows))
    assert_rows_equal(first_rows(df, order_cols, 3), add_row_numbers(sorted_rows[:3]))
    assert_rows_equal(last_rows(df, order_cols, 3), add_row_numbers(sorted_rows[-3:]))


def test_ranks_are_exact_across_buckets_with_many_ties(spark, rng):
    keys = ["a", "a", "b", None]
    rows = [
        (seq, rng.choice(keys), rng.choice([0.0, -0.0, 0.5, rng.gauss(0, 1)]))
        for seq in range(600)
    ]
    values_by_key = group_pairs(row[1:] for row in rows)
    expected = [
        (*row, 1 + sum(value > row[2] for value in values_by_key[row[1]]))
        for row in rows
    ]
    df = spark.createDataFrame(rows, "seq int, key string, x double")
    assert_rows_equal(with_descending_rank(df, ["key"], "x", "rank"), expected)


@pytest.mark.parametrize("accuracy", [20, 100, 10_000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, rng, accuracy):
    sizes = {"one": 1, "two": 2, "border": 20, None: 101, "hot": 5000}
    rows = [
        (key, rng.choice([0.0, *(rng.paretovariate(1) for _ in range(2))]))
        for key in Counter(sizes).elements()
    ]
    quantiles = {"least": 0.0, "low": 0.33, "median": 0.5, "high": 0.95, "most": 1.0}
    expected = [
        (key, len(xs), *np.quantile(xs, list(quantiles.values())))
        for key, xs in group_pairs(rows).items()
    ]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "key string, x double")
    assert_rows_equal(
        exact_quantiles(df, ["key"], "x", quantiles, [count("*").alias("n")], accuracy),
        expected,
    )


def test_detect_changes_handles_deletes_reinserts_and_nulls(spark):
    rows = [("a", 1, 5), ("a", 2, 5), ("a", 7, 5), ("b", 2, None), ("b", 4, 3)]
    states = spark.createDataFrame(rows, "key string, step int, x int")
    actual = detect_changes(
        states.join(build_timeline(states, "step"), "step"), ["key"], "step", ["x"]
    )
    expected = [
        ("a", 4, (5,), None),
        ("a", 7, None, (5,)),
        ("b", 2, None, (None,)),
        ("b", 4, (None,), (3,)),
        ("b", 7, (3,), None),
    ]
    assert_rows_equal(actual, expected)


def test_finds_previous_row_across_block_boundaries(spark, rng):
    rows = [
        (rng.choice("aaab"), position)
        for position in sorted(rng.sample(range(400), 150))
    ]
    expected = [
        (key, position, prev_position)
        for key, positions in group_pairs(rows).items()
        for position, prev_position in zip(positions, [None, *positions])
    ]
    df = spark.createDataFrame(rows, "key string, position int")
    actual = with_previous_row(df, ["key"], ["position"], [shiftright("position", 4)])
    assert_rows_equal(actual.select("key", "position", "previous.position"), expected)


def test_connected_components_on_path_star_and_random_graphs(spark, rng):
    path_nodes = rng.sample(range(300), 300)
    star_edges = [(1500, leaf) for leaf in range(1000, 2000)]
    random_edges = [
        (rng.randrange(5000, 5200), rng.randrange(5000, 5200)) for _ in range(150)
    ]
    edges = [*itertools.pairwise(path_nodes), *star_edges, *random_edges]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(
            spark.createDataFrame([*edges, (1, None)], "a int, b int"), "a", "b"
        ),
        expected,
    )


def test_one_edit_pairs_finds_all_pairs_at_edit_distance_one(spark, rng):
    def generate_strings_df(col_name):
        rows = [("".join(rng.choices("01é", k=rng.randrange(6))),) for _ in range(150)]
        return spark.createDataFrame([*rows, (None,)], f"{col_name} string")

    def is_one_edit_apart(a, b):
        short, long = sorted([a, b], key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    left = generate_strings_df("a")
    right = generate_strings_df("b")
    pairs = itertools.product(
        *({text for (text,) in df.dropna().collect()} for df in (left, right))
    )
    assert_rows_equal(
        one_edit_pairs(left, right, "a", "b"),
        [pair for pair in pairs if is_one_edit_apart(*pair)],
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3), Fraction(1)])
def test_similar_word_sets_matches_brute_force_jaccard(spark, rng, threshold):
    vocabulary = [f"w{i}" for i in range(200)]
    bases = [
        rng.sample(vocabulary[: 3 * size + 2], size)
        for size in (0, 1, 2, 4, 5, 9, 18, 31, 36, 41, 96)
    ]

    def generate_variants():
        for base in bases * 12:
            edit_limit = len(base) // 4 + 2
            sampled_words = rng.sample(
                base, max(0, len(base) - rng.randrange(edit_limit))
            )
            yield {
                *sampled_words,
                *rng.sample(vocabulary, rng.choice([0, rng.randrange(edit_limit)])),
            }

    left = list(enumerate(generate_variants()))
    right = list(enumerate(generate_variants()))
    expected = [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in itertools.product(left, right)
        if a and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    dfs = [
        spark.createDataFrame(
            [(-1, None), *((n, sorted(ws)) for n, ws in rows)],
            f"{id_col} int, words array<string>",
        )
        for id_col, rows in (("one", left), ("other", right))
    ]
    assert len(expected) > 50
    assert_rows_equal(
        similar_word_sets(*dfs, "words", threshold).select(
            "one", "other", "similarity"
        ),
        expected,
    )


@pytest.mark.parametrize("most_in_one_row", [0, 60, 1000])
def test_in_row_and_multi_pass_clipping_match_reference(spark, rng, most_in_one_row):
    groups = {
        "equal": [0.1] * 70,
        "single": [4.0],
        "equal after one pass": [0.1] * 30 + [9.0],
        "small": [rng.lognormvariate(0, 1) for _ in range(50)],
        "hot": [rng.lognormvariate(0, 0.7) for _ in range(300)],
    }

    def sigma_clip(values, passes=0):
        mean = statistics.mean(values)
        limit = mean + 3 * statistics.stdev(values) if len(values) > 1 else None
        if limit is None or max(values) <= limit:
            return len(values), passes, mean, limit
        return sigma_clip([value for value in values if value <= limit], passes + 1)

    df = spark.createDataFrame(
        [(key, x) for key, xs in groups.items() for x in xs], "key string, x double"
    )
    expected = [
        (key, len(values), *sigma_clip(values)) for key, values in groups.items()
    ]
    assert_rows_equal(clip_high_outliers(df, "key", "x", 3, most_in_one_row), expected)


@pytest.mark.parametrize("most_in_one_row", [0, 1000])
def test_clipping_keeps_boundary_value_regardless_of_group_size(spark, most_in_one_row):
    rows = [
        (scale, value * scale / 1000)
        for scale in range(1, 41)
        for value in [1, 7] + [4] * 17
    ]
    clipped = clip_high_outliers(
        spark.createDataFrame(rows, "key int, x double"), "key", "x", 3, most_in_one_row
    )
    assert_rows_equal(clipped.select("kept_count", "passes").distinct(), [(19, 0)])
