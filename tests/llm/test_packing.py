"""Tests that sequence packing preserves the tokenizer's token IDs exactly and leaves little padding."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    generate_edge_case_texts,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows
from waybill.llm.packing import (
    TOKENIZER_FILE,
    PackingSettings,
    _Encoder,
    assemble_sequences,
    pack_documents,
    packed_pieces,
)
from waybill.session import materialize

pytestmark = pytest.mark.concurrent


def tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_ids(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def get_validated_sequence_lengths(pieces):
    """Assert that each sequence's pieces are contiguous from offset 0 and return the sorted sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_every_token_is_packed_exactly_once(spark, name):
    rng = random.Random(0)
    rows = generate_edge_case_texts() + [
        (100 + i, generate_random_text(rng, rng.randint(1, 90)) + " it's 42.\n")
        for i in range(300)
    ]
    settings = PackingSettings(
        capacity=128, open_windows=4, max_padding=3, merge_fan_in=2
    )
    documents = with_conflicting_columns(table(spark, rows)).repartition(7)
    pieces = pack_documents(documents, tokenizer_path(name), settings).collect()

    assert Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + position, token)
        for piece in pieces
        for position, token in enumerate(np.frombuffer(piece.token_ids, "<u4").tolist())
    ) == Counter(
        (doc_id, len(token_ids), position, token)
        for (doc_id, _), token_ids in zip(
            rows, reference_token_ids([text for _, text in rows], name)
        )
        for position, token in enumerate(token_ids)
    )
    _, *lengths_except_shortest = get_validated_sequence_lengths(pieces)
    assert 125 <= min(lengths_except_shortest) and max(lengths_except_shortest) <= 128


@pytest.mark.parametrize("rare", [[], ["\x01"]])
def test_per_word_encoding_matches_full_text_encoding(rare):
    # Fuzz with fragments that could span a word boundary: accents, contractions, whitespace and special tokens.
    fragments = [
        *"aJIsΣéß7東.,.,'!<|  \t\n\r\v\f\x00\x1c\x85\xa0\u0301\u0307\u030c\u2003",
        "'s",
        "'LL",
        "Word",
        *rare,
    ]
    fragments += ["<|endoftext|>", "<|Endoftext|>"]
    rng = random.Random(0)
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)),
    ]
    encoder = _Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))
    assert encoder.by_word and encoder.merges_forms
    for batch in (texts[:10_000], texts[10_000:]):
        token_ids, end_offsets = encoder.encode(pa.array(batch))
        assert [
            [*doc_token_ids.tolist(), 1]
            for doc_token_ids in np.split(token_ids, end_offsets[:-1])
        ] == reference_token_ids(batch)


def test_packing_uses_best_fit_and_emits_fullest_window(spark):
    # Each document has doc_id % 10 tokens, including the EOS token.
    rows = [(doc_id, "a " * (doc_id % 10 - 1)) for doc_id in (15, 27, 32, 46, 54, 65)]
    settings = PackingSettings(capacity=10, open_windows=2, max_padding=10)
    single_partition_docs = materialize(table(spark, rows).coalesce(1))
    sequences = assemble_sequences(
        pack_documents(single_partition_docs, settings=settings)
    )
    assert collect_sorted_rows(sequences, "doc_ids", "offsets") == [
        ([15, 65], [0, 5]),
        ([27, 32], [0, 7]),
        ([46, 54], [0, 6]),
    ]
    tokens_by_doc = dict(zip(dict(rows), reference_token_ids(dict(rows).values())))
    for sequence in sequences.collect():
        expected = [
            token for doc_id in sequence.doc_ids for token in tokens_by_doc[doc_id]
        ]
        assert np.frombuffer(sequence.token_ids, "<u4").tolist() == expected


def test_best_fit_tie_resolves_to_oldest_window(spark):
    rows = [(doc_id, "a " * (doc_id % 10 - 1)) for doc_id in (16, 26, 34, 44)]
    pieces = pack_documents(
        materialize(table(spark, rows).coalesce(1)),
        settings=PackingSettings(capacity=10),
    )
    assert collect_sorted_rows(assemble_sequences(pieces), "doc_ids") == [
        ([16, 34],),
        ([26, 44],),
    ]


def test_emitted_windows_match_reference_best_fit(spark):
    rng = random.Random(5)
    open_windows = []
    emitted = []
    sizes = [rng.randint(1, 29) for _ in range(400)]

    def count_tokens(window: list[int]) -> int:
        return sum(sizes[doc_id] for doc_id in window)

    for doc_id, size in enumerate(sizes):
        if all(count_tokens(window) + size > 30 for window in open_windows):
            if len(open_windows) == 4:
                emitted.append(
                    open_windows.pop(
                        open_windows.index(max(open_windows, key=count_tokens))
                    )
                )
            open_windows.append([])
        best_window = max(
            (window for window in open_windows if count_tokens(window) + size <= 30),
            key=count_tokens,
        )
        best_window.append(doc_id)
        if count_tokens(best_window) == 30:
            emitted.append(open_windows.pop(open_windows.index(best_window)))

    single_partition_docs = materialize(
        table(spark, [(i, "a " * (size - 1)) for i, size in enumerate(sizes)]).coalesce(
            1
        )
    )
    pieces = pack_documents(
        single_partition_docs,
        settings=PackingSettings(capacity=30, open_windows=4, max_padding=30),
    )
    pending_doc_ids = {doc_id for window in open_windows for doc_id in window}
    packed = [
        doc_ids
        for (doc_ids,) in collect_sorted_rows(assemble_sequences(pieces), "doc_ids")
        if pending_doc_ids.isdisjoint(doc_ids)
    ]
    assert packed == sorted(emitted)


def test_handles_blank_texts_and_empty_input(spark):
    assert collect_sorted_rows(
        pack_documents(table(spark, [(1, None), (2, " ")])), "doc_id", "length"
    ) == [(1, 1), (2, 1)]
    assert pack_documents(table(spark, [])).count() == 0


def test_query_has_correct_checksums_and_low_padding(spark, sample_dir):
    documents = read_rows(sample_dir, "documents")
    tokens_by_doc = dict(
        zip(
            (row["doc_id"] for row in documents),
            reference_token_ids(row["text"] for row in documents),
        )
    )
    pieces = packed_pieces(spark, sample_dir).orderBy("start").collect()
    packed_counts = Counter()
    for piece in pieces:
        token_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids.tobytes())
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = get_validated_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
