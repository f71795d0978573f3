"""Tests for Hilbert curve sequence packing: lossless round trips and ordering properties."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lintel.llm import tokens
from lintel.llm.hilbert import compute_hilbert_keys
from lintel.llm.jobs import curve_packing
from lintel.llm.packing import assemble_sequences, pack_by_hilbert_order
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import documents, generate_fuzz_texts, generate_text


def get_tokenizer_path(name: str = tokens.DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts: list[str | None], name: str = tokens.DEFAULT_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    whitespace = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "\x1c",
        *"\x85\u00a0\u1680\u2003\u3000",
    ]
    fragments = [
        "a",
        "Word",
        "é",
        "×",
        "7",
        ".",
        ",",
        "'s",
        "'",
        "!",
        "\x00",
        "漢",
        "\U0001f600",
    ]
    texts = generate_fuzz_texts([*whitespace, *fragments, "<|endoftext|>"], 3000, 25)
    encoder = tokens.CachingEncoder(
        tokens.TokenizerSpec(get_tokenizer_path(name)), "<u2"
    )
    actual = []
    for batch in (texts[:1000], texts[1000:], [], [""]):
        ids, offsets = encoder.encode(
            pa.array([text.encode() for text in batch], pa.binary())
        )
        actual += [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == reference_token_ids([*texts, ""], name)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_segments_fill_sequences_and_cover_each_token_once(
    spark, corpus_dir, corpus_rows, many_partitions
):
    all_ids = reference_token_ids([row[1] for row in corpus_rows])
    ids_by_doc = {
        row[0]: [*token_ids, 1] for row, token_ids in zip(corpus_rows, all_ids)
    }
    position, next_start, completed_docs = 0, 0, []
    segments = (
        curve_packing(spark, corpus_dir).orderBy("sequence_id", "offset").collect()
    )
    for segment in segments:
        token_ids = ids_by_doc[segment.doc_id]
        assert (segment.sequence_id, segment.offset) == divmod(position, 2048)
        assert 0 < segment.length <= 2048 - segment.offset
        assert (segment.start, segment.doc_tokens) == (next_start, len(token_ids))
        assert segment.ids_crc32 == crc32(
            np.array(token_ids[segment.start :][: segment.length], "<u4")
        )
        position = position + segment.length
        next_start = (segment.start + segment.length) % len(token_ids)
        completed_docs += [] if next_start else [(segment.doc_id,)]
    assert_same_rows(completed_docs, [row[:1] for row in corpus_rows])
    assert [segment.curve_key for segment in segments] == sorted(
        segment.curve_key for segment in segments
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [None, "", *(generate_text(seed, 5 * seed) for seed in range(12))]
    segments_df = pack_by_hilbert_order(
        documents(spark, texts), sequence_length=64, end_id=70_000
    )
    restored = defaultdict(list)
    for sequence in (
        assemble_sequences(segments_df, 64, pad_id=-1).orderBy("sequence_id").collect()
    ):
        *segments, padding = np.split(sequence.ids, np.cumsum(sequence.lengths))
        assert len(sequence.ids) == 64 and set(padding) <= {-1}
        for doc_id, segment in zip(sequence.doc_ids, segments):
            restored[doc_id] += segment.tolist()
    assert restored == {
        doc_id: [*ids, 70_000] for doc_id, ids in enumerate(reference_token_ids(texts))
    }


def test_result_is_independent_of_partitioning(spark, many_partitions):
    docs_df = documents(spark, [generate_text(seed % 7, 30) for seed in range(60)])
    single_partition_df, multi_partition_df = (
        pack_by_hilbert_order(docs_df.repartition(n), sequence_length=50)
        for n in (1, 5)
    )
    assert_same_rows(single_partition_df, to_tuples(multi_partition_df))


def test_adjacent_documents_mostly_share_a_language(spark, sample_dir, corpus_rows):
    lang_by_doc = {row[0]: row[2] for row in corpus_rows}
    first_segments_df = (
        curve_packing(spark, sample_dir)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    ordered_langs = np.array(
        [lang_by_doc[segment.doc_id] for segment in first_segments_df.collect()]
    )
    random_baseline = sum(
        np.mean(ordered_langs == lang) ** 2 for lang in set(ordered_langs)
    )
    assert np.mean(ordered_langs[1:] == ordered_langs[:-1]) > (1 + random_baseline) / 2


def test_empty_input(spark, empty_corpus_dir):
    assert curve_packing(spark, empty_corpus_dir).count() == 0
