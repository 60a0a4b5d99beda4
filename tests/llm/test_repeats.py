import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import bag, collect_rows
from threadlens.llm import induced_sort, queries, repeats
from threadlens.llm.anchors import anchor_windows
from threadlens.llm.arrays import flatten_bytes
from threadlens.llm.disk_queue import DiskQueue, SpillWorkspace
from threadlens.llm.induced_sort import sort_suffixes
from threadlens.llm.repeats import remove_repeated_substrings, search_shard


def brute_force(rows, window_size):
    """Yield each row's ID, size, removed spans and remaining bytes by counting every window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[pos : pos + window_size]
        for t in texts
        for pos in range(len(t) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - window_size + 1):
            if window_counts[text[pos : pos + window_size]] > 1:
                removal_mask[pos : pos + window_size] = b"x" * window_size
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def found(result_df):
    return bag(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), r.kept)
        for r in result_df.collect()
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    pieces=st.lists(
        st.tuples(st.lists(st.integers(1, 4), max_size=25), st.integers(1, 6))
    ),
    limit=st.sampled_from([1, 3, 200]),
    items=st.sampled_from([5, 64, 4096]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pieces, limit, items):
    text = [symbol for piece, repeat_count in pieces for symbol in piece * repeat_count]
    assert_matches_naive_suffix_sort(text, limit, items)


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize("induce_names", [False, True])
def test_suffix_sort_handles_long_runs_of_repeated_symbols_and_words(
    monkeypatch, induce_names, seed
):
    if induce_names:
        monkeypatch.setattr(
            induced_sort._RecursionLevel, "_name_by_sorting", lambda *_: None
        )
    rng = random.Random(seed)
    words = [[2], [3], [2, 3], [3, 2, 2], [1], [4], [4, 1]]
    repeat_counts = rng.choices(
        [1, 2, 5, 127, 128, 129, 300], [9, 9, 9, 1, 1, 1, 1], k=60
    )
    text = [symbol for count in repeat_counts for symbol in rng.choice(words) * count]
    assert_matches_naive_suffix_sort(
        text + text[:900], [7, 200, 1500][seed % 3], [50, 700][seed % 2]
    )


def assert_matches_naive_suffix_sort(symbols, limit, queue_items):
    text = bytes([*symbols, 0])
    batches = sort_suffixes(
        np.frombuffer(text, np.uint8), 5, limit, SpillWorkspace(None, queue_items)
    )
    positions, lcp = (np.concatenate(column).tolist() for column in zip(*batches))
    assert sorted(positions) == list(range(len(text)))
    prefixes = [text[pos : pos + limit] for pos in positions]
    assert prefixes == sorted(prefixes)
    assert lcp == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


def test_disk_queue_keeps_priority_order_for_items_pushed_while_draining(tmp_path):
    queue = DiskQueue(1000, SpillWorkspace(str(tmp_path), 16))
    drained = []
    queue.push(np.arange(7), np.arange(7))
    for values in queue.drain():
        drained += values.tolist()
        next_values = values[values < 993] + 7
        queue.push(next_values, next_values)
    assert drained == list(range(1000))
    with pytest.raises(LookupError):
        list(DiskQueue(3, SpillWorkspace(None)).drain())


def test_shard_search_peak_memory_is_below_half_the_shard_size(tmp_path):
    rng = np.random.default_rng(0)
    passage = rng.bytes(300)
    num_docs = 500
    doc_size = 4000

    def generate_batches():
        for n in range(num_docs):
            text = rng.integers(97, 99, doc_size, np.uint8).tobytes()
            text_with_passage = (
                text[:1000] + bytes([n % 7]) + passage + bytes([n % 7]) + text[1000:]
            )
            yield pa.record_batch(
                {
                    "key": [b"%d" % n],
                    "text": [text_with_passage if n in (3, 90) else text],
                }
            )

    list(
        search_shard(
            200, SpillWorkspace(str(tmp_path)), iter([next(generate_batches())])
        )
    )
    tracemalloc.start()
    results = search_shard(
        200, SpillWorkspace(str(tmp_path), 2**11), generate_batches()
    )
    spans = [row for batch in results for row in batch.to_pylist()]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert spans == [
        {"key": key, "spans": [{"start": 1001, "end": 1301}]} for key in (b"3", b"90")
    ]
    assert peak_bytes < num_docs * doc_size / 2
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("slack", [0, 5, 11])
def test_equal_windows_share_an_anchor_and_each_window_is_in_exactly_one_run(slack):
    rng = random.Random(slack)
    texts = ["".join(rng.choices("ab", k=size)) for size in (0, 11, 12, 40_000, 30)]
    texts += ["a" * 13, "ab" * 50]
    runs = anchor_windows(*flatten_bytes(pa.array(texts)), 12, slack)
    anchors = {}
    positions = []
    for text_index, start, count, anchor, may_repeat in zip(
        *(field.tolist() for field in runs)
    ):
        windows = [
            texts[text_index][pos : pos + 12] for pos in range(start, start + count)
        ]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert may_repeat or len(set(windows)) == count
        positions += [(text_index, pos) for pos in range(start, start + count)]
    assert positions == [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 11)
    ]


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_prose(rng, 60, "žá шо 字 ki")
    row = (7, generate_prose(rng, 80))
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 200),
        (4, "y" * 201),
        (5, "z" * 199),
        (6, "z" * 199),
    ]
    rows += [row, row, (7, passage), (None, "é" + passage), (None, "©" + passage + "!")]
    rows += [(8, row[1][:150]), (9, row[1][150:300]), (10, "ab" * 50_000)]
    rows += [(11, generate_prose(rng, 40_000) + passage + generate_prose(rng, 100))]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert found(remove_repeated_substrings(docs_df)) == bag(brute_force(rows, 200))


def test_empty_input_returns_no_rows(spark):
    result_df = remove_repeated_substrings(documents(spark, []))
    assert (result_df.columns, collect_rows(result_df)) == (
        ["doc_id", "n_bytes", "spans", "kept"],
        [],
    )


def test_skewed_passage_is_split_across_shards_within_size_limit(spark, monkeypatch):
    rng = random.Random(2)

    def random_text(size):
        return "".join(rng.choices("abcdefgh", k=size))

    passage = random_text(90)
    shard_bytes = 2000
    shard_size_dfs = []
    texts = [
        random_text(n % 50) + passage[n % 9 :] + random_text(n % 43) for n in range(200)
    ]
    texts += [random_text(100) for _ in range(300)] + [random_text(3000)] * 100
    original_sort = repeats._RepeatFinder._sort_in_shards

    def record_sizes_and_sort(finder, sharded_df):
        shard_size_dfs.append(
            sharded_df.selectExpr("home", "length(text) AS size")
            .groupBy("home")
            .sum("size")
        )
        return original_sort(finder, sharded_df)

    monkeypatch.setattr(repeats._RepeatFinder, "_sort_in_shards", record_sizes_and_sort)
    result_df = remove_repeated_substrings(
        documents(spark, texts), 40, shard_bytes, queue_items=512
    )
    assert found(result_df) == bag(brute_force(list(enumerate(texts)), 40))
    assert len(shard_size_dfs) == 3
    assert (
        max(size for sizes_df in shard_size_dfs for _, size in sizes_df.collect())
        <= shard_bytes
    )


def test_documents_table_matches_brute_force(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    rows = collect_rows(
        queries.read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force(rows, 200)
    ]
    assert any(n_removed for _, _, n_removed, *_ in expected)
    assert bag(queries.removed_repeats(spark, data_dir)) == bag(expected)
