"""Tests that compare packing with a list-based best-fit reference, and token IDs with full-text tokenization."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dugout.llm import tokens
from dugout.llm.packing import OpenBins, assemble_sequences, pack_documents
from dugout.llm.queries import (
    PACKING_TOKENIZER,
    packed_pieces,
    read_table,
    get_tokenizer_path,
)
from dugout.llm.tokens import TokenEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import get_executed_plan, values


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(PACKING_TOKENIZER)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_bitset_placement_matches_best_fit_reference(lengths, max_open_bins):
    bins = OpenBins(12, max_open_bins)
    open_bins = []
    next_bin_id = 0
    for length in lengths:
        candidates = [
            (bin_id, used) for bin_id, used in open_bins if used + length <= 12
        ]
        if candidates:
            best_bin = max(candidates, key=lambda entry: entry[1])
            open_bins.remove(best_bin)
        else:
            if len(open_bins) == max_open_bins and length < 12:
                open_bins.remove(max(open_bins, key=lambda entry: entry[1]))
            best_bin = (next_bin_id, 0)
            next_bin_id = next_bin_id + 1
        assert bins.place(length) == best_bin
        if best_bin[1] + length < 12:
            open_bins.insert(0, (best_bin[0], best_bin[1] + length))


@pytest.mark.parametrize(
    ("name", "by_word"), [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_tokenization(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 500)
    fragments = [
        *map(chr, range(256)),
        *" .,aAeSé" * 20,
        *"İΣς́ Å汉🧤",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TokenEncoder(tokenizer.to_str())
    assert encoder.keeps_words_apart == by_word
    for seed, lang in enumerate(("en", "de", "fr")):
        texts = [
            generate_text(seed, 300, lang),
            *("".join(rng.choices(fragments, k=length % 40)) for length in range(1000)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("added", ["pyspark", "machine learning", "spark.", "<tag>"])
def test_encoder_respects_added_tokens(path, added):
    tokenizer = Tokenizer.from_file(path)
    text = "Machine learning in PySpark. More pyspark <TAG>"
    tokenizer.add_tokens([added])
    ids, _ = TokenEncoder(tokenizer.to_str()).encode(pa.array([text]))
    assert (
        ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        and tokenizer.token_to_id(added) in ids
    )


def test_packing_query_matches_tokenizer_on_sample_documents(spark, small_dir, path):
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in values(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = enumerate(np.split(ids, range(4096, len(ids), 4096)))
        expected += [
            (doc_id, index, 4096 * index, len(chunk), zlib.crc32(chunk))
            for index, chunk in chunks
        ]
    assert (
        values(
            packed_pieces(spark, small_dir),
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
        )
        == expected
    )


def test_every_token_is_packed_exactly_once_without_gaps(spark, path, monkeypatch):
    monkeypatch.setattr("dugout.llm.packing._BYTES_PER_TASK", 5)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + num_words, "a " * num_words) for num_words in (511, 512, 1023)),
    ]
    packed_df = pack_documents(
        documents(spark, rows), path, end_id=1, capacity=512, open_bins=2
    )
    assert "Exchange" not in get_executed_plan(packed_df)
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = [
            (start, ids[start : start + 512]) for start in range(0, len(ids), 512)
        ]
        expected += [
            (doc_id, start // 512, start, len(chunk), chunk.tobytes())
            for start, chunk in chunks
        ]
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert len(sequence.ids) == 4 * sequence.length <= 4 * 512
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert piece.offset + piece.length in [*sequence.offsets, sequence.length]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_packing_efficiency_exceeds_99_percent(spark, path):
    rng = Random(1)
    rows = [(doc_id, "a " * int(rng.lognormvariate(3.5, 1))) for doc_id in range(3000)]
    packed_df = pack_documents(documents(spark, rows), path, end_id=1, capacity=256)
    assert (
        packed_df.selectExpr("sum(length) / 256 / count(DISTINCT sequence_id)").first()[
            0
        ]
        > 0.99
    )


def test_handles_empty_input(spark, path):
    assert not assemble_sequences(
        pack_documents(documents(spark, []), path, end_id=1)
    ).collect()
