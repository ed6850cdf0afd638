"""Test the skew-resistant operators against brute-force references on data with hot keys."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.support import (
    NAN,
    assert_rows_equal,
    collect_rows,
    run_sql,
    table,
    transactions,
)
from tillmark.analytics.customers import resolve_identities
from tillmark.operators.components import find_connected_components
from tillmark.operators.copies import count_copies, restore_copies
from tillmark.operators.ranking import (
    number_rows,
    value_positions,
    with_preceding_aggregates,
)
from tillmark.operators.skew import (
    aggregate_in_one_shuffle,
    salted_join,
    split_hot_keys,
    with_group_aggregates,
)
from tillmark.queries.customers import customer_identity_groups
from tillmark.session import temporary_settings

SCHEMA = "key string, value int"


@pytest.fixture(scope="module")
def skewed():
    """Return rows with many duplicates: about a third share one key and a third have a null key."""
    rng = random.Random(2)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(900)}"]) for _ in range(9000)]
    return [(key, rng.choice([7, rng.randrange(500)])) for key in keys]


def group_values_by_key(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def reference_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def test_split_hot_keys_isolates_only_skewed_keys(spark, skewed):
    regular_df, hot_df = split_hot_keys(table(spark, skewed, SCHEMA), ["key"])
    assert {row.key for row in hot_df.collect()} == {"hot", None}
    assert_rows_equal(regular_df.union(hot_df), skewed)
    assert split_hot_keys(spark.range(20_000), ["id"])[1] is None


def test_group_aggregates_are_added_to_every_row(spark, skewed):
    rows = [
        (NAN if key == "hot" else key and float(key[1:]), value)
        for key, value in skewed
    ]
    aggregates = {"size": F.count("*"), "largest": F.max("value")}
    result = with_group_aggregates(
        table(spark, rows, "key double, value int"), ["key"], aggregates
    )
    groups = group_values_by_key(rows)
    assert_rows_equal(
        result, [(key, value, len(groups[key]), groups[key][-1]) for key, value in rows]
    )


def test_chained_aggregates_in_one_shuffle_match_reference(spark, skewed):
    def count_distinct_values(df):
        return df.distinct().groupBy("key").count()

    result = aggregate_in_one_shuffle(
        table(spark, skewed, SCHEMA), ["key"], count_distinct_values
    )
    assert_rows_equal(
        result,
        [
            (key, len(set(values)))
            for key, values in group_values_by_key(skewed).items()
        ],
    )


def test_row_numbers_are_consecutive_across_partitions_and_duplicates(spark, skewed):
    numbered_df = number_rows(
        table(spark, skewed, SCHEMA), ["key"], [desc("value")], "place"
    )
    assert_rows_equal(
        numbered_df,
        [
            (key, value, row_number)
            for key, values in group_values_by_key(skewed).items()
            for row_number, value in enumerate(reversed(values), 1)
        ],
    )


def test_preceding_aggregates_carry_across_partitions(spark, skewed):
    rows = [(key, i * 7919 % 10_007) for i, (key, _) in enumerate(skewed)]
    value = col("value")
    result = with_preceding_aggregates(
        table(spark, rows, SCHEMA),
        ["key"],
        [value],
        {"total": value},
        {"previous": value},
    )
    assert_rows_equal(
        result,
        [
            (key, *row)
            for key, values in group_values_by_key(rows).items()
            for row in zip(values, accumulate(values, initial=0), [None, *values])
        ],
    )


def test_value_positions_match_full_sort(spark, skewed):
    assert_rows_equal(
        value_positions(table(spark, skewed, SCHEMA), ["key"], "value"),
        [
            (
                key,
                value,
                values.index(value) + 1,
                values.index(value) + count,
                len(values),
            )
            for key, values in group_values_by_key(skewed).items()
            for value, count in Counter(values).items()
        ],
    )


def test_duplicates_are_restored_numbered_and_distributed_across_partitions(spark):
    counts = {"one": 1, None: 1000, "more": 1001, "most": 30_000}
    df = table(
        spark, [(key,) for key, n in counts.items() for _ in range(n)], "key string"
    )
    restored = collect_rows(
        restore_copies(count_copies(df)).select("*", spark_partition_id())
    )
    expected = [(key, i + 1) for key, n in counts.items() for i in range(n)]
    assert_rows_equal([row[:2] for row in restored], expected)
    assert max(Counter(partition_id for *_, partition_id in restored).values()) < 20_000


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1060), 60)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(2000, 4000))]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(90)] + [
        (999, 999)
    ]
    expected = [
        pair
        for pair in reference_connected_components(edges).items()
        if pair[0] != pair[1]
    ]
    assert_rows_equal(
        find_connected_components(table(spark, edges, "a int, b int")), expected
    )


def test_resolve_identities_groups_emails_by_shared_order_ids(spark):
    order_emails = [
        ("1", "C@x"),
        ("1", "d@x"),
        ("2", "D@x"),
        ("2", "b@x"),
        ("3", " b@x"),
        ("3", None),
    ]
    order_emails += [
        ("4", "none"),
        ("4", "e@x"),
        ("5", "none"),
        ("5", "f@x"),
        ("1", "c@x"),
    ]
    order_emails += [("hot", f"z{i}@x") for i in range(1500)]
    raw_df = transactions(
        spark, *((order_id, email, None, None) for order_id, email in order_emails)
    )
    expected = [(email, "b@x", 3) for email in ("b@x", "c@x", "d@x")]
    expected += [(email, email, 1) for email in (" b@x", "e@x", "f@x")]
    expected += [(f"z{i}@x", "z0@x", 1500) for i in range(1500)]
    assert_rows_equal(resolve_identities(raw_df), expected)


def test_identity_groups_match_reference_on_extracts(spark, extract):
    query = "SELECT order_id, customer_email FROM raw_transactions"
    first_email_by_order, edges = {}, set()
    for order_id, email in run_sql(query, extract)[1]:
        if email and "@" in email:
            edges.add(
                (
                    email.lower(),
                    first_email_by_order.setdefault(order_id, email.lower()),
                )
            )
    roots = reference_connected_components(edges)
    component_sizes = Counter(roots.values())
    assert max(component_sizes.values()) > 2
    expected = [(email, root, component_sizes[root]) for email, root in roots.items()]
    assert_rows_equal(customer_identity_groups(spark, extract), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    left_df = table(spark, skewed, SCHEMA).repartition(6)
    right_rows = [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("unused", 5)]
    right_df = table(spark, right_rows, "key string, partner int")
    assert_rows_equal(
        salted_join(left_df, right_df, ["key"], how),
        collect_rows(left_df.join(right_df, "key", how)),
    )


def test_salted_join_distributes_duplicates_when_join_key_types_differ(spark):
    left_df = spark.range(40_000, numPartitions=16).select(lit(7).alias("key"))
    right_df = table(spark, [(7,), (2**40,)], "key long")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, shuffle_join_conf):
        joined_df = salted_join(left_df, right_df, ["key"])
        partition_sizes = [
            n for _, n in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 20_000


def test_salted_join_rejects_full_outer_join(spark):
    df = table(spark, [], SCHEMA)
    with pytest.raises(ValueError, match="repeat"):
        salted_join(df, df, ["key"], "full")
