import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, with_clashing_columns
from tests.support import get_physical_plan, collect_rows
from threadlens.llm import queries
from threadlens.llm.packing import assemble_sequences, pack_documents
from threadlens.llm.token_ids import Encoder


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


def sort_and_check_pieces(pieces_df, sequence_length):
    """Return the sorted pieces, asserting that they are contiguous and fill all but the last sequence."""
    rows = sorted(pieces_df.collect(), key=lambda p: (p.sequence_id, p.offset))
    position = 0
    for piece in rows:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return rows


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(Path(tokenizer_path(name)).read_text("utf-8"))
    fragments = [*"   \n\t\xa0 \x85\x1cé🙂1.,!'s", "the", "'ll", "<|endoftext|>"]

    @given(
        st.lists(
            st.lists(st.sampled_from(fragments)).map("".join), min_size=1, max_size=4
        )
    )
    @settings(deadline=None, max_examples=300)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def test_every_document_token_is_packed_exactly_once(spark, usual_site, ids_of):
    docs_df = queries.read_corpus_table(spark, usual_site, "documents").select(
        "doc_id", "text"
    )
    ids_by_doc = {doc_id: ids_of(text) for doc_id, text in collect_rows(docs_df)}
    packed_counts = Counter()
    pieces_df = queries.packed_pieces(spark, usual_site)
    assert "hashpartitioning" not in get_physical_plan(pieces_df)
    for piece in sort_and_check_pieces(pieces_df, 2048):
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def test_edge_case_rows_round_trip_across_many_partitions(spark, ids_of):
    rows = [(1, None), (2, ""), (3, "twice"), (3, "twice"), (None, "no id")]
    rows += [(4, "so long " * 600_000), (5, "x" * 20_000), (6, " a" * 511)]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(11)
    )
    restored = []
    for piece in sort_and_check_pieces(
        pack_documents(docs_df, tokenizer_path(), 1, 512), 512
    ):
        if not piece.start:
            restored.append((piece.doc_id, []))
        restored[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in restored) == Counter(
        (doc_id, ids_of(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(("words", "padding"), [(6, 5), (7, 0), (11, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, ids_of, words, padding
):
    texts = [" a b c", " d" * words]
    pieces_df = pack_documents(
        documents(spark, texts), tokenizer_path(), 1, sequence_length=8
    )
    first, last = sorted(assemble_sequences(pieces_df, 9, sequence_length=8).collect())
    token_ids = np.frombuffer(first.ids + last.ids, "<u4").tolist()
    assert token_ids == [*ids_of(texts[0]), *ids_of(texts[1]), *[9] * padding]
    assert [tuple(piece) for piece in first.boundaries] == [(0, 0, 0, 4), (4, 1, 0, 4)]
