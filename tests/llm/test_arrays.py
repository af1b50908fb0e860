"""Tests for the array and grouping helpers shared by the operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, collect_rows
from tillmark.frames import create_small_df
from tillmark.llm import arrays
from tillmark.llm.components import Components
from tillmark.llm.groups import with_group_row_number, with_group_totals


@settings(deadline=None)
@given(
    st.lists(
        st.text("abé \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=8), min_size=1, max_size=6
    )
)
def test_word_splitters_split_on_ascii_whitespace(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    sliced = pa.array(["skipped", *texts])[1:]
    words, indices, offsets = arrays.distinct_words(sliced)
    assert arrays.to_list_array(words.take(indices), offsets).to_pylist() == expected
    data, offsets = arrays.to_byte_buffer(sliced)
    assert [
        bytes(data[start:end]).decode()
        for start, end in zip(*arrays.word_bounds(data, offsets))
    ] == sum(expected, [])


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9), min_size=1, max_size=40),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_rebatch_by_key_preserves_rows_without_splitting_groups(
    keys, input_batch_size, target_batch_size
):
    batches = pa.table({"key": sorted(keys)}).to_batches(input_batch_size)
    rebatched = [
        batch["key"].to_pylist()
        for batch in arrays.rebatch_by_key(batches, "key", target_batch_size)
    ]
    assert sum(rebatched, []) == sorted(keys) and all(
        left[-1] < right[0] for left, right in zip(rebatched, rebatched[1:])
    )


def test_group_totals_and_row_numbers_handle_skewed_keys(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id % 50) AS k")
    group_sizes = dict(collect_rows(df.groupBy("k").count()))
    totals_df = with_group_totals(df, "k", ["id"], n=(F.sum, lit(1)))
    assert_same_rows(
        totals_df.select("k", "n"),
        [(k, n) for k, n in group_sizes.items() for _ in range(n)],
    )
    numbered_df = with_group_row_number(df, "k", ["id"], [], "n")
    assert_same_rows(
        numbered_df.select("k", "n"),
        [(k, i) for k, n in group_sizes.items() for i in range(n)],
    )


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    chain = np.random.default_rng(0).permutation(24).tolist()
    edges = [sorted(pair) for pair in zip(chain, chain[1:])] + [
        (leaf, 200) for leaf in range(100, 110)
    ]
    components = Components().linked(
        create_small_df(spark, edges, "low bigint, high bigint")
    )
    roots = dict(collect_rows(components.with_root(spark.range(201), "id", "root")))
    assert roots == {
        node: 0 if node < 24 else 100 if node in (*range(100, 110), 200) else node
        for node in range(201)
    }
