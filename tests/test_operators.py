"""Tests that compare operators with brute-force results and check partition balance under key skew."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from payloom.operators.edit_distance import close_pairs
from payloom.operators.frames import (
    first_per_key,
    have_same_rows,
    repeat_rows,
    create_small_df,
)
from payloom.operators.graphs import find_ancestors, connected_components
from payloom.operators.joins import join_per_key
from payloom.operators.key_filters import (
    filter_by_keys,
    count_by_key,
    reduce_duplicate_keys,
    split_by_keys,
)
from payloom.operators.sampling import stratified_sample
from payloom.operators.skew import find_hot_keys
from payloom.operators.windows import (
    with_group_stats,
    with_lower_median,
    with_preceding_aggregate,
)
from payloom.settings import HOT_KEY_ROWS, SMALL_TABLE_ROWS
from tests.support import to_multiset, column, get_shuffle_bytes, spark_settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return (key, position, value) rows skewed toward the "hot" and null keys, as a list and a DataFrame."""
    rng = random.Random(0)
    keys = ["hot"] * 200 + [None] * 101 + [f"k{rng.randrange(40)}" for _ in range(100)]
    rng.shuffle(keys)
    rows = [(key, position, rng.randrange(60)) for position, key in enumerate(keys)]
    return rows, create_small_df(
        spark, rows, "key string, position bigint, value bigint"
    )


def group_values_by_key(rows):
    groups = defaultdict(list)
    for key, _, value in rows:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join(
    spark, skewed, large_plans, how, match_nulls
):
    rows, df = skewed
    labels = {"hot": 1, None: 2, "k1": 3, "unused": 4}
    joined_df = join_per_key(
        df,
        create_small_df(spark, labels.items(), "key string, label int"),
        ["key"],
        how,
        match_nulls=match_nulls,
    )
    labeled = [
        (*row, labels.get(row[0]) if row[0] or match_nulls else None) for row in rows
    ]
    expected = {
        "left": labeled,
        "inner": [r for r in labeled if r[3]],
        "left_anti": [r[:3] for r in labeled if not r[3]],
    }
    assert to_multiset(joined_df) == to_multiset(expected[how])


def test_group_stats(skewed, either_plan):
    rows, df = skewed
    groups = group_values_by_key(rows)
    result_df = with_group_stats(
        df, ["key"], {"sum": F.sum("value")}, frequencies_of=["value"]
    )
    assert to_multiset(result_df) == to_multiset(
        (
            key,
            position,
            value,
            sum(groups[key]),
            groups[key].count(value) / max(Counter(groups[key]).values()),
        )
        for key, position, value in rows
    )


@pytest.mark.parametrize(
    ("combine", "plain"), [(F.max, max), (F.sum, sum)], ids=["max", "sum"]
)
def test_running_aggregates(skewed, either_plan, combine, plain):
    rows, df = skewed
    order = [F.asc("position")]
    block = F.expr("position DIV 7")
    result_df = with_preceding_aggregate(
        df, "so_far", combine, F.col("value"), keys=["key"], order=order, block=block
    )
    preceding = [
        [value for other_key, _, value in rows[:position] if other_key == key]
        for key, position, _ in rows
    ]
    assert to_multiset(result_df) == to_multiset(
        (*row, plain(values) if values else None)
        for row, values in zip(rows, preceding)
    )


def test_lower_median(skewed, either_plan):
    rows, df = skewed
    groups = group_values_by_key(rows)
    result_df = with_lower_median(df, ["key"], "value", F.expr("value DIV 8"))
    assert to_multiset(result_df) == to_multiset(
        (*row, len(groups[row[0]]), median_low(groups[row[0]])) for row in rows
    )


SKEW_AWARE_OPERATORS = {
    "join": lambda df: join_per_key(df, df.groupBy("key").count(), ["key"]),
    "stats": lambda df: with_group_stats(df, ["key"], {"least": F.min("id")}),
    "median": lambda df: with_lower_median(df, ["key"], "id", F.expr("id DIV 100")),
    "running": lambda df: with_preceding_aggregate(
        df,
        "last",
        F.max,
        F.col("id"),
        keys=["key"],
        order=[F.asc("id")],
        block=F.expr("id DIV 100"),
    ),
}


@pytest.mark.parametrize("name", SKEW_AWARE_OPERATORS)
def test_hot_key_is_spread_across_partitions(spark, name):
    df = spark.range(40_000, numPartitions=16).withColumn(
        "key", F.expr("IF(id % 2 = 0, -1, id DIV 10)")
    )
    settings = {
        HOT_KEY_ROWS: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with spark_settings(spark, settings):
        assert column(
            df.filter(find_hot_keys(df, ["key"])).select("key").distinct(), "key"
        ) == [-1]
        result = (
            SKEW_AWARE_OPERATORS[name](df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    rows_per_task = Counter(row.task for row in result if row.key == -1)
    assert rows_per_task.total() == 20_000
    assert max(rows_per_task.values()) <= 10_000


def test_repeat_rows_numbers_copies_across_chunks(spark):
    counts_df = spark.range(8).selectExpr("id AS times")
    expected = [
        (times, copy_no) for times in range(8) for copy_no in range(1, times + 1)
    ]
    assert to_multiset(repeat_rows(counts_df, "times", run_length=3)) == to_multiset(
        expected
    )


def test_have_same_rows_respects_duplicates_and_null_positions(spark):
    def rows_equal(left_rows, right_rows):
        dfs = (
            create_small_df(spark, rows, "a string, b string")
            for rows in (left_rows, right_rows)
        )
        return have_same_rows(*dfs, ["a", "b"])

    null_in_b, null_in_a = ("x", None), (None, "x")
    assert rows_equal([], [])
    assert rows_equal([null_in_b, null_in_a], [null_in_a, null_in_b])
    assert not rows_equal([null_in_b], [null_in_a])
    assert not rows_equal(
        [null_in_b, null_in_b, null_in_a], [null_in_b, null_in_a, null_in_a]
    )


def test_connected_components_of_chain_star_and_cycle(spark, either_plan):
    nodes = random.Random(0).sample(range(1000), 300)
    chain = nodes[:150]
    star = nodes[150:290]
    cycle = nodes[290:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ] * 2
    result_df = connected_components(create_small_df(spark, edges, "a int, b int"))
    assert to_multiset(result_df) == to_multiset(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    )


def test_find_ancestors_handles_deep_hierarchies_and_cycles(spark):
    parents = {node: node - 1 for node in range(20)} | {
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        40: 40,
        41: None,
    }
    expected = [(node, ancestor) for node in range(20) for ancestor in range(node)]
    expected += [
        (node, ancestor)
        for node in range(30, 34)
        for ancestor in range(30, 33)
        if node != ancestor
    ]
    assert to_multiset(
        find_ancestors(create_small_df(spark, parents.items(), "node int, parent int"))
    ) == to_multiset(expected)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("crowd_size", [0, 3, 1000])
def test_close_pairs_matches_brute_force(spark, crowd_size):
    rng = random.Random(crowd_size)
    alphabet = "abcdé\N{MATHEMATICAL BOLD SMALL A}"
    texts = {f"{i:02}commonsuffix" for i in range(30)}
    for length in (1, 3, 8, 9, 13, 25):
        base = "".join(rng.choices(alphabet, k=length))
        for _ in range(70):
            text = base
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(text) + 1)
                text = (
                    text[:pos]
                    + rng.choice(["", rng.choice(alphabet)])
                    + text[pos + rng.randrange(2) :]
                )
            texts.add(text)
    distances = (
        (a, b, edit_distance(a, b))
        for a, b in combinations(sorted(texts), 2)
        if abs(len(a) - len(b)) <= 2
    )
    pairs_df = close_pairs(
        create_small_df(spark, zip([*texts, *texts, None]), "text string"), crowd_size
    )
    assert to_multiset(pairs_df) == to_multiset(
        pair for pair in distances if pair[2] <= 2
    )


def test_close_pairs_handles_long_runs_of_repeated_characters(spark, either_plan):
    texts = [chr(ord("A") + i) + "z" * 300 for i in range(40)]
    non_match = "z111" + "z" * 297
    assert close_pairs(
        create_small_df(spark, zip([*texts, non_match]), "text string")
    ).count() == math.comb(40, 2)


def test_identical_deletion_variants_do_not_duplicate_pairs(spark):
    texts_df = create_small_df(
        spark, [(chr(ord("A") + i) + "z" * 40,) for i in range(40)], "text string"
    )
    assert close_pairs(texts_df, crowd_size=0).count() == math.comb(40, 2)


@pytest.mark.parametrize(("firms", "bytes_per_text"), [(200, 16_000), (400, 50_000)])
def test_close_pairs_is_exact_with_bounded_shuffle_for_long_common_suffix(
    spark, firms, bytes_per_text
):
    rng = random.Random(0)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    suffix = "".join(rng.choices(alphabet, k=70))
    texts = ["".join(rng.choices(alphabet, k=14)) + suffix for _ in range(firms)]
    expected = set()
    for text in texts[: firms // 5]:
        typo = text
        for pos in rng.choices(range(28), k=2):
            typo = typo[:pos] + rng.choice(["", "0"]) + typo[pos + rng.randrange(2) :]
        if typo != text:
            texts.append(typo)
            expected.add((*sorted([text, typo]), edit_distance(text, typo)))
    pairs_df = close_pairs(create_small_df(spark, zip(texts), "text string"))
    assert to_multiset(pairs_df) == to_multiset(expected)
    assert 0 < get_shuffle_bytes(pairs_df) < bytes_per_text * len(texts)


def test_split_by_keys_has_no_false_negatives_and_few_false_positives(spark):
    with spark_settings(spark, {SMALL_TABLE_ROWS: 100}):
        candidates, unmatched = split_by_keys(
            spark.range(11_000), spark.range(1000), ["id"]
        )
    candidates = column(candidates, "id")
    unmatched = column(unmatched, "id")
    assert candidates[:1000] == list(range(1000))
    assert len(candidates) < 2000
    assert sorted(candidates + unmatched) == list(range(11_000))


@pytest.mark.parametrize(
    "words", [1, 1_000_000], ids=["overfull filter", "roomy filter"]
)
def test_key_filter_operators_are_exact_at_any_filter_size(
    spark, skewed, large_plans, words
):
    rows, df = skewed
    keys = {None, *(f"k{i}" for i in range(0, 400, 2))}
    keys_df = create_small_df(spark, zip(keys), "key string")

    def get_latest_per_key(duplicates_df):
        return first_per_key(duplicates_df, ["key"], [F.desc("position")])

    with spark_settings(spark, {SMALL_TABLE_ROWS: words}):
        assert to_multiset(
            filter_by_keys(df, keys_df, ["key"], "left_semi")
        ) == to_multiset(r for r in rows if r[0] in keys)
        assert to_multiset(
            filter_by_keys(df, keys_df, ["key"], "left_anti")
        ) == to_multiset(r for r in rows if r[0] not in keys)
        deduplicated_df = reduce_duplicate_keys(
            df, count_by_key(df, ["key"]), ["key"], get_latest_per_key
        )
        assert to_multiset(deduplicated_df) == to_multiset(
            {row[0]: row for row in rows}.values()
        )


def test_stratified_sample_has_exact_sizes_and_counts_duplicates_separately(spark):
    sizes = {"one": 1, "ten": 10, "eleven": 11, None: 6000}
    rows = [
        (stratum, 0 if i % 2 else i)
        for stratum, size in sizes.items()
        for i in range(1, size + 1)
    ]
    df = create_small_df(spark, rows, "stratum string, item int")
    sample = stratified_sample(df, ["stratum"], 10, seed=1).collect()

    assert Counter(row.stratum for row in sample) == {
        stratum: math.ceil(size / 10) for stratum, size in sizes.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(rows))
    assert not to_multiset(row[:2] for row in sample) - to_multiset(rows)
    assert 250 < sum(row[:2] == (None, 0) for row in sample) < 350
    assert to_multiset(
        stratified_sample(df.repartition(3), ["stratum"], 10, seed=1)
    ) == to_multiset(sample)
    assert to_multiset(stratified_sample(df, ["stratum"], 10, seed=2)) != to_multiset(
        sample
    )
