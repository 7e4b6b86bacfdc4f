import io
import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import AddedToken, Tokenizer

from daybrief.llm import tokenizing
from daybrief.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from daybrief.llm.token_files import read_tokens, write_tokens
from daybrief.llm.tokenizing import Encoder
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_documents,
    generate_prose,
    to_sorted_tuples,
)

END_ID = 2


def read_tokenizer_definition(filename="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def compute_reference_token_ids(texts, filename="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def read_tokenized_documents(spark, directory, doc_ids=None):
    rows = read_tokens(spark, str(directory), doc_ids).collect()
    return sorted(
        (row.start, row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in rows
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_whole_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 100)
    rng = random.Random(0)
    encoder = Encoder(read_tokenizer_definition(name))
    fragments = [*"     \n\n\t\r\x1c\x85\u00a0\u1680\u2003\u3000\0'.-7é漢😀“"]
    fragments += ["'s", "'ll", "the", "A", "<|endoftext|>"]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1500)
        ]
        encoded = encoder.encode([text.encode() for text in texts])
        assert [
            np.frombuffer(ids, "<u2").tolist() for ids in encoded
        ] == compute_reference_token_ids(texts, name)


@pytest.mark.parametrize("blank", ["  ", "\n\n"])
@pytest.mark.parametrize(
    "option", [None, "lstrip", "rstrip", "single_word", "normalized"]
)
def test_overlapping_added_tokens_match_reference_tokenizer(option, blank):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    custom_token = AddedToken(
        "<a>", **{"normalized": False, **({option: True} if option else {})}
    )
    tokenizer.add_tokens(
        [
            custom_token,
            *(
                AddedToken(text, normalized=False)
                for text in ("<a><b>", "a><", blank, "the")
            ),
        ]
    )
    fragments = ["<a>", "<b>", "<", "a>", " ", "\n", "the", "ory", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(3000)]
    encoded = Encoder(tokenizer.to_str()).encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == expected


def test_long_text_with_special_token_is_tokenized_in_chunks(monkeypatch):
    text = f"{generate_prose(0, 20_000)} <|endoftext|>{generate_prose(1, 20_000)}"
    encoder = Encoder(read_tokenizer_definition())
    tokenizer_inputs = []
    original_encode = encoder._ids
    monkeypatch.setattr(
        encoder,
        "_ids",
        lambda texts: tokenizer_inputs.extend(texts) or original_encode(texts),
    )
    assert [
        np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode([text.encode()])
    ] == compute_reference_token_ids([text])
    assert max(map(len, tokenizer_inputs)) < len(text) / 20


def test_edge_case_documents_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        *((n * 37 % 101, generate_prose(n, 20)) for n in range(101)),
    ]
    files_df = write_tokens(
        create_corpus_df(spark, rows),
        str(tmp_path),
        read_tokenizer_definition(),
        END_ID,
        file_bytes=1000,
    )
    actual = read_tokenized_documents(spark, tmp_path)

    reference_ids = compute_reference_token_ids(text for _, text in rows)
    expected = (
        (doc_id, [*token_ids, END_ID])
        for (doc_id, _), token_ids in zip(rows, reference_ids, strict=True)
    )
    assert to_sorted_tuples(row[1:] for row in actual) == to_sorted_tuples(expected)
    assert [row[1] for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row[0] for row in actual] == list(
        accumulate((len(row[2]) for row in actual[:-1]), initial=0)
    )

    filenames = [row.file for row in files_df.orderBy("task", "part").collect()]
    concatenated = io.BytesIO(
        b"".join((tmp_path / filename).read_bytes() for filename in filenames)
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert len(filenames) > 5
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for row in actual for token in row[2]
    ]


def test_only_requested_frames_are_decompressed(spark, tmp_path):
    write_tokens(
        create_corpus_df(
            spark, [(n, generate_prose(n)) for n in range(9)], partitions=1
        ),
        str(tmp_path),
        read_tokenizer_definition(),
        END_ID,
    )
    all_docs = read_tokenized_documents(spark, tmp_path)
    # Deliberately corrupt the first document's frame.
    first_file = min(tmp_path.glob("*.zst"))
    first_file.write_bytes(
        first_file.read_bytes()[:40] + b"damage" + first_file.read_bytes()[46:]
    )
    assert read_tokenized_documents(spark, tmp_path, [3, 4, 7, 99]) == [
        all_docs[3],
        all_docs[4],
        all_docs[7],
    ]
    assert read_tokenized_documents(spark, tmp_path, []) == []
    with pytest.raises(PythonException, match="CorruptFileError"):
        read_tokenized_documents(spark, tmp_path, [0])


def test_rerun_overwrites_files_even_with_empty_input(spark, tmp_path):
    for rows in ([(1, "a"), (2, "b")], [(3, "c")], []):
        write_tokens(
            create_corpus_df(spark, rows),
            str(tmp_path),
            read_tokenizer_definition(),
            END_ID,
        )
        assert [row[1] for row in read_tokenized_documents(spark, tmp_path)] == [
            doc_id for doc_id, _ in rows
        ]


def test_seekable_reader_never_returns_corrupt_data():
    stream = io.BytesIO()
    contents = [b"first " * 9, b"", b"third"]
    writer = SeekableWriter(stream)
    for content in contents:
        writer.add(content)
    writer.add_note(b"note")
    writer.finish()

    def read_frames(data):
        reader = SeekableReader(pa.BufferReader(data))
        return [*reader.contents(np.arange(3)), reader.note(3)]

    valid_bytes, rejected_count = stream.getvalue(), 0
    assert read_frames(valid_bytes) == [*contents, b"note"]
    for offset, byte in enumerate(valid_bytes):
        with pytest.raises(CorruptFileError):
            read_frames(valid_bytes[:offset])
        try:
            assert read_frames(
                valid_bytes[:offset] + bytes([byte ^ 0xFF]) + valid_bytes[offset + 1 :]
            ) == [*contents, b"note"]
        except CorruptFileError:
            rejected_count += 1
    assert rejected_count > 0.75 * len(valid_bytes)
