"""Test tokenizer alignment against a reference that encodes each full text and splits at shared token boundaries."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    generate_edge_case_texts,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, read_rows, collect_sorted_rows
from waybill.llm.alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    groups_digest,
    score_links,
    find_shared_boundaries,
    token_alignments,
)
from waybill.session import materialize

COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
]


@cache
def tokenizers():
    tokenizer_pair = TokenizerPair.read()
    byte_level = Tokenizer.from_str(tokenizer_pair.byte_level)
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_proto=tokenizer_pair.pieces)


def get_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    byte_level, sp_model = tokenizers()
    a_encoding = byte_level.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_model.encode(text)
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, sp_model.id_to_piece(b_ids))
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    # A byte-level token has one character per byte.
    a_ends, b_ends = (
        {
            end: count
            for count, end in enumerate(accumulate(map(len, tokens), initial=0))
        }
        for tokens in (a_encoding.tokens, b_bytes)
    )
    a_ids = a_encoding.ids
    spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    return [
        (a_ids[a_ends[start] : a_ends[stop]], b_ids[b_ends[start] : b_ends[stop]])
        for start, stop in spans
    ]


def count_group_links(groups) -> Counter:
    links = Counter()
    for a_ids, b_ids in groups:
        for a_id, b_id in product(set(a_ids), set(b_ids)):
            links[a_id, b_id] += a_ids.count(a_id) * b_ids.count(b_id)
    return links


def brute_force_alignment(rows) -> list[tuple]:
    aligned = [
        (doc_id, groups := get_alignment_groups(text), count_group_links(groups))
        for doc_id, text in rows
    ]
    doc_counts = Counter(pair for _, _, links in aligned for pair in links)
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)

    def summarize(doc_id, groups, links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                occurrences
                for pair, occurrences in links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            sum(occurrences * doc_counts[pair] for pair, occurrences in links.items()),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )

    return sort_rows(summarize(*document) for document in aligned)


def generate_whitespace_edge_cases() -> list[tuple]:
    """Generate texts that mix many kinds of whitespace with words, punctuation and special-token strings."""
    rng = random.Random(4)
    parts = [
        *" " * 8,
        *"\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000",
        "the",
        "'s",
        "é",
        "東京",
        "😀",
        "12",
    ]
    parts += [
        "…",
        "«",
        ".",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
        "\x00",
        "\ufffd",
    ]
    rows = [
        (100 + i, "".join(rng.choices(parts, k=rng.randint(1, 30))))
        for i in range(1_500)
    ]
    return [
        *rows,
        (90, "a ▁ that B reads as a space"),
        (91, "that B reads"),
        (92, " "),
        (93, "aB" * 3_000),
    ]


@pytest.mark.concurrent
@pytest.mark.parametrize("max_broadcast_pairs", [1_000_000, 100, 0])
def test_edge_cases_match_brute_force_for_any_broadcast_limit(
    spark, max_broadcast_pairs
):
    rows = generate_edge_case_texts() + generate_whitespace_edge_cases()
    aligned = materialize(
        align_tokens(with_conflicting_columns(table(spark, rows)).repartition(2))
    )
    with_digest = aligned.withColumn("groups_sha256", groups_digest())
    assert collect_sorted_rows(
        score_links(with_digest, count_links(aligned), max_broadcast_pairs), *COLUMNS
    ) == brute_force_alignment(rows)


@pytest.mark.concurrent
def test_packed_ids_and_boundaries_decode_to_alignment_groups(spark):
    text = generate_random_text(random.Random(1), 200)
    row = align_tokens(table(spark, [(1, text)])).first()

    def unpack_groups(side: str) -> list[list[int]]:
        ids = np.frombuffer(row[f"{side}_ids"], f"<u{row.id_bytes}")
        boundaries = np.flatnonzero(
            np.unpackbits(np.frombuffer(row[f"{side}_cuts"], np.uint8))
        )
        return [group.tolist() for group in np.split(ids, boundaries[:-1] + 1)]

    assert list(zip(unpack_groups("a"), unpack_groups("b"))) == get_alignment_groups(
        text
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("rows", [[], [(1, None), (2, b""), (3, b"not \xff UTF-8")]])
def test_handles_input_without_tokens(spark, rows):
    documents = table(spark, rows, "doc_id long, text binary").withColumn(
        "text", F.col("text").cast("string")
    )
    aligned = align_tokens(documents).withColumn("groups_sha256", groups_digest())
    expected = [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]
    assert (
        collect_sorted_rows(score_links(aligned, count_links(aligned)), *COLUMNS)
        == expected
    )


@given(
    st.lists(
        st.tuples(st.sets(st.integers(1, 59)), st.sets(st.integers(1, 59))), max_size=5
    )
)
def test_shared_boundaries_match_intersection_of_end_offsets(texts):
    ends = [
        [
            60 * i + end
            for i, text in enumerate(texts)
            for end in sorted(text[side] | {60})
        ]
        for side in (0, 1)
    ]
    counts = [[len(text[side]) + 1 for text in texts] for side in (0, 1)]
    boundary_masks = find_shared_boundaries(
        *(np.array(values, np.int64) for values in (*ends, *counts))
    )
    for side_ends, other_ends, is_boundary in zip(ends, reversed(ends), boundary_masks):
        assert is_boundary.tolist() == [end in other_ends for end in side_ends]


@pytest.mark.concurrent
def test_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    result = token_alignments(spark, sample_dir)
    assert result.columns == COLUMNS and collect_sorted_rows(
        result
    ) == brute_force_alignment(rows)
