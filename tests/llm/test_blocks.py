"""Tests that blocks contain every row exactly once and that key-aligned blocks never split a key group."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from trafficlens.llm.blocks import iter_text_blocks, iter_key_aligned_blocks


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(-3, 9), st.binary(max_size=30)), min_size=1),
    st.integers(1, 9),
    st.data(),
)
def test_blocks_are_bounded_and_do_not_split_key_groups(rows, rows_per_batch, data):
    keys, texts = zip(*sorted(rows))
    batches = pa.table({"text": texts, "key": keys}).to_batches(rows_per_batch)
    block_size = data.draw(st.integers(1, 60))

    text_blocks = [
        block.to_pylist() for block, _ in iter_text_blocks(batches, block_size)
    ]
    assert [text for block in text_blocks for text in block] == list(texts)
    assert all(
        sum(map(len, block)) - max(map(len, block)) <= 1.5 * block_size
        for block in text_blocks
    )

    key_blocks = [
        block["key"].to_pylist()
        for block in iter_key_aligned_blocks(batches, "key", block_size)
    ]
    assert [key for block in key_blocks for key in block] == list(keys)
    assert sum(len(set(block)) for block in key_blocks) == len(set(keys))
