import random
from functools import reduce
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cvelake.operators.components import connected_components
from cvelake.operators.html_elements import with_elements
from cvelake.operators.keys import first_per_key, last_per_key, filter_new_rows
from cvelake.operators.numbering import assign_surrogate_keys, with_row_number
from cvelake.operators.parallel import side_by_side
from cvelake.operators.skew import KeySkew, salted_multiway_join, salted_join
from cvelake.operators.staging import (
    releasing_staged,
    new_scratch_dir,
    get_shared_dir,
    stage_table,
)
from cvelake.operators.stemming import stem
from cvelake.sources import files
from tests.compare import assert_same_rows, collect_sorted_values
from tests.tables import create_text_df


@pytest.fixture
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and just over a tenth have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 1 THEN id % 500 END AS key"
    )


def largest_task_share(df):
    partition_sizes = collect_sorted_values(
        df.groupBy(F.spark_partition_id()).count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


def test_deduplicates_to_first_or_last_row_per_key(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 5, "y"), (None, 6, "z")]
    df = spark.createDataFrame(rows, "key string, at int, value string")
    assert collect_sorted_values(
        first_per_key(df, ["key"], ["at"]), "key", "value"
    ) == [(None, "y"), ("a", None)]
    assert collect_sorted_values(last_per_key(df, ["key"], ["at"]), "key", "value") == [
        (None, "z"),
        ("a", "x"),
    ]


def test_filter_new_rows_without_broadcast(spark, no_broadcast):
    assert collect_sorted_values(
        filter_new_rows(spark.range(95, 103), spark.range(100), ["id"]), "id"
    ) == [100, 101, 102]


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    numbered_df = with_row_number(
        spark.range(5000).selectExpr("id * 7919 % 5000 AS value"),
        [F.desc("value")],
        "number",
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_values(numbered_df, "value", "number") == [
        (value, 5000 - value) for value in range(5000)
    ]


def test_row_number_on_empty_input(spark):
    assert with_row_number(spark.range(0), ["id"], "number").collect() == []


def test_existing_members_keep_lowest_surrogate_key(spark, many_partitions):
    members_df = spark.createDataFrame([("c",), ("a",), ("b",)], "name string")
    existing_df = spark.createDataFrame(
        [("b", 7), ("b", 4), ("z", 9)], "name string, id bigint"
    )
    result_df = assign_surrogate_keys(
        members_df, "name", "id", ["name"], existing_df, after=9
    )
    assert collect_sorted_values(result_df, "name", "id", "stored_id") == [
        ("a", 10, None),
        ("b", 4, 4),
        ("c", 11, None),
    ]


def test_hot_key_detection_skips_broadcastable_tables(crowded, settings):
    assert KeySkew(crowded, "key", "id").hot == {}
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert set(KeySkew(crowded, "key", "id").hot) == {0, None}
    assert (
        KeySkew(crowded, "id", "key").hot
        == KeySkew(crowded.filter("id < 0"), "key", "id").hot
        == {}
    )


def test_detects_hot_keys_in_sorted_input_with_empty_partitions(
    spark, no_broadcast, many_partitions
):
    skewed_df = (
        spark.range(8000, numPartitions=8)
        .filter("id < 3000")
        .selectExpr("id", "greatest(id, 999) AS key")
    )
    assert KeySkew(skewed_df, "key", "id").hot == {999: pytest.approx(1 / 3, abs=0.02)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, crowded, no_broadcast, how):
    right_df = spark.range(900).selectExpr(
        "nullif(id % 600 * 2, 4) AS key", "id AS other_id"
    )
    salted_df = salted_join(crowded, right_df, "key", "id", how)
    assert_same_rows(salted_df, crowded.join(right_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, crowded, no_broadcast, many_partitions
):
    right_df = spark.range(500).selectExpr("id AS key")
    assert (
        largest_task_share(salted_join(crowded, right_df, "key", "id", "left")) < 1 / 4
    )


def test_multiway_join_handles_skew_on_both_sides(
    spark, crowded, no_broadcast, many_partitions
):
    right_df = spark.range(900).selectExpr(
        "if(id % 3 = 1, 7, id) AS key", "id AS other_id"
    )
    joined_df = salted_multiway_join("key", {"id": crowded, "other_id": right_df})
    assert_same_rows(joined_df, crowded.join(right_df, "key"))
    assert largest_task_share(joined_df) < 1 / 4


def test_multiway_join_keeps_hot_key_distributed_through_all_joins(
    spark, crowded, no_broadcast, many_partitions
):
    parent_df = spark.range(600).selectExpr("nullif(id, 4) AS key")
    predicates = dict(few="id < 7", many="id >= 7", none="id % 3 = 1 AND id < 300")
    child_dfs = {
        name: crowded.filter(predicate).withColumnRenamed("id", name)
        for name, predicate in predicates.items()
    }
    joined_df = salted_multiway_join("key", child_dfs, parent_df)
    assert_same_rows(
        joined_df,
        reduce(
            lambda acc, df: acc.join(df, "key", "left"), child_dfs.values(), parent_df
        ),
    )
    assert largest_task_share(joined_df) < 1 / 4


def test_empty_salt_buckets_add_no_extra_rows(spark, crowded, no_broadcast):
    parent_df = spark.range(3).selectExpr("id AS key")
    child_df = crowded.filter("id < 4")
    assert_same_rows(
        salted_multiway_join("key", {"id": child_df}, parent_df),
        parent_df.join(child_df, "key", "left"),
    )


def test_hot_key_count_is_not_capped(spark, settings, no_broadcast):
    settings({"spark.sql.shuffle.partitions": "5000"})
    assert set(
        KeySkew(
            spark.range(30_000).selectExpr("id", "id % 3000 AS key"), "key", "id"
        ).hot
    ) == set(range(3000))


def test_connected_components_of_chain_cycle_and_star(
    spark, many_partitions, no_broadcast
):
    nodes = random.Random(1).sample(range(-500, 5000), 900)
    chain = nodes[:400]
    cycle = nodes[400:600]
    star = nodes[600:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((star[0], node) for node in star),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint"), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, cycle, star)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_values(roots_df, "node", "root") == sorted(expected)


def test_connected_components_ignores_self_loops(spark):
    assert (
        connected_components(
            spark.range(3).selectExpr("id AS a", "id AS b"), "a", "b"
        ).collect()
        == []
    )


def test_html_elements_nest_despite_unclosed_and_unmatched_tags(spark):
    html = "<DIV class='a  b'><p>x &lt; <br>y < z</span></div><!-- <p> --><script>'<p>'</script><i> end "
    (page,) = with_elements(create_text_df(spark, [html]).toDF("html")).collect()
    contents = [
        (
            element.tag,
            element.last_position - element.position,
            page.texts[element.first_text - 1 : element.last_text],
        )
        for element in page.elements
    ]
    assert contents == [
        ("div", 2, ["x <", "y < z"]),
        ("p", 1, ["x <", "y < z"]),
        ("br", 0, []),
        ("i", 0, ["end"]),
    ]
    assert page.elements[0].classes == " a b "


def test_stem_matches_published_examples():
    pairs = """
        consign consign, consigned consign, consignment consign, consistency consist, consistently consist,
        consolation consol, consolatory consolatori, consolidating consolid, consolingly consol, conspicuously conspicu,
        conspiracy conspiraci, conspirators conspir, constables constabl, constancy constanc, knackeries knackeri,
        knaves knave, kneeling kneel, knightly knight, knitting knit, knives knive, generously generous,
        communication communic, ties tie, cries cri, gas gas, gaps gap, kiwis kiwi, hoping hope, hopping hop,
        luxuriated luxuri, agreed agre, feed feed, skies sky, dying die, succeeds succeed, say say, cry cri, by by,
        controlling control, injection inject, vulnerabilities vulner, authentication authent, yields yield, x509s x509s
    """
    expected = dict(pair.split() for pair in pairs.split(","))
    assert {word: stem(word) for word in expected} == expected


def test_concurrent_tasks_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        side_by_side(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert new_scratch_dir(spark).startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_staging_context_deletes_only_its_own_tables(spark):
    outer_df = stage_table(spark.range(3))
    with releasing_staged(spark):
        (inner_paths,) = side_by_side(spark, lambda: stage_table(outer_df).inputFiles())
        assert all(files.exists(spark, path) for path in inner_paths)
    assert not any(files.exists(spark, path) for path in inner_paths)
    assert stage_table(outer_df).count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
