"""Test BPE token IDs against tiktoken, offsets against ``tokenizers``, and lossless round trips."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import documents, prose
from voltrail.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, byte_characters, read_ranks
from voltrail.llm.queries import RANK_FILE, load_tokenizer

# Synthetic fragments for building edge-case text.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x00\x7f\x85\xa0 ᠎ ​ 　﻿",
    " ",
    " ",
    "\n",
    "a",
    "The",
    "'s",
    "'ll",
    "'",
    "1",
    "42",
    "é",
    "€",
    "«",
    "あ",
    "語",
    "😀",
    "́",
    ".",
    "!!",
    "<|endoftext|>",
]


def vocabulary_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def tokenizer(spark) -> ByteBpe:
    return load_tokenizer(spark)


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x32400)]
    unicode_text = "".join(
        f"a{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points
    )
    runs = " ".join(
        fragment * count for fragment in TEXT_FRAGMENTS for count in (2, 3, 7, 64, 999)
    )
    texts = [
        None,
        "",
        prose(random.Random(0), 400_000),
        unicode_text,
        runs,
        *generate_edge_case_texts(5000),
    ]
    encoded_df = tokenizer.encode(documents(spark, enumerate(texts)), offsets=False)
    actual = (
        encoded_df.withColumn("text", tokenizer.decode("ids"))
        .toArrow()
        .sort_by("doc_id")
    )

    ranks = read_ranks(vocabulary_file(RANK_FILE))
    reference = tiktoken.Encoding(
        "x", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for text, row in zip(texts, actual.to_pylist(), strict=True):
        ids = reference.encode_ordinary(text or "")
        is_match = (row["n_tokens"], row["ids"], row["text"]) == (
            len(ids),
            ids,
            text or "",
        )
        assert is_match, repr(text[:80])


def test_offsets_match_reference_tokenizer(spark, tokenizer):
    reference = Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json")))
    reference.encode_special_tokens, reference.post_processor = True, None
    texts = generate_edge_case_texts(500)
    for row in tokenizer.encode(documents(spark, enumerate(texts))).collect():
        expected = reference.encode(texts[row.doc_id], add_special_tokens=False)
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected.ids,
            expected.offsets,
        )


def test_decode_reassembles_or_replaces_multi_token_characters(spark, tokenizer):
    row = tokenizer.encode(documents(spark, [(1, "a😀")])).first()
    assert (row.starts, row.ends) == ([0, 1, 1], [1, 2, 2])
    id_lists = [row.ids, row.ids[:2], None, [], [None, -5, 10**6, row.ids[0]]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = ids_df.select(
        tokenizer.decode("ids"), tokenizer.decode_bytes("ids")
    ).collect()
    assert [text for text, _ in decoded] == ["a😀", "a�", "", "", "�" * 3 + "a"]
    assert bytes(decoded[1][1]) == "a😀".encode()[:-1]


def test_handles_edge_case_inputs(spark, tokenizer):
    docs = documents(spark, [(None, "a b"), (1, None), (1, None)]).withColumn(
        "ids", F.lit("mine")
    )
    assert sorted(map(tuple, tokenizer.count(docs).collect()), key=repr) == [
        (1, 0),
        (1, 0),
        (None, 2),
    ]
    assert tokenizer.encode(documents(spark, [])).collect() == []
    packed_df = tokenizer.encode_packed(documents(spark, [(1, ""), (2, None)]))
    assert (
        packed_df.select("packed_ids", tokenizer.decode("packed_ids")).collect()
        == [(b"", "")] * 2
    )
    invalid_utf8_df = tokenizer.encode(
        spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text")
    )
    assert invalid_utf8_df.select(tokenizer.decode("ids")).first()[0] == "a�"


def test_bytes_map_to_unique_printable_characters():
    characters = byte_characters()
    assert len(set(characters)) == 256
    assert [characters[ord(byte)] for byte in "A \n\xad"] == ["A", "Ġ", "Ċ", "Ń"]
