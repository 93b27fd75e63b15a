"""Packing, id files and token counts against the tokenizer libraries themselves."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesfact.llm.encoding import ChunkEncoder
from salesfact.llm.id_files import read_ids, write_ids
from salesfact.llm.packing import best_fit, pack_documents, pack_pieces
from salesfact.llm.range_coder import decode_blocks, encode_blocks
from salesfact.llm.token_counts import count_tokens
from salesfact.session import work_dir
from tests.llm.conftest import ODD_TEXTS


def direct_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_ids_are_those_of_the_whole_text(vocabularies, name):
    path = os.path.join(vocabularies, name)
    chance = random.Random(5)
    texts = ODD_TEXTS + ["".join(chance.choices("ab É,.'!9 \n\t\x1c ", k=60)) for _ in range(400)]
    for text, ids in zip(texts, ChunkEncoder(path).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == direct_ids(path, text)


def test_packing_keeps_every_id_in_few_sequences(odd_documents, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    rows = pack_documents(odd_documents, path, capacity=64, keep_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row.ids) == 4 * row.length and crc32(row.ids) == row.ids_crc32
        pieces[row.doc_id].append((row.start, row.piece, row.ids))
        sequences[row.sequence_id].append((row.offset, row.length))
    for number, text in enumerate(ODD_TEXTS):
        if number == 3:                 # given twice
            continue
        ids = b"".join(piece for _, _, piece in sorted(pieces[number]))
        assert np.frombuffer(ids, "<u4").tolist() == direct_ids(path, text) + [0]
    total = 0
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
        total += at
    assert len(sequences) <= -(-total // 64) + 1


def test_packing_in_several_rounds(spark, vocabularies, monkeypatch):
    monkeypatch.setattr("salesfact.llm.packing.GROUP_PIECES", 8)
    monkeypatch.setattr("salesfact.llm.packing.FAN_IN", 2)
    docs = spark.createDataFrame([(n, "cat " * (n % 37)) for n in range(300)],
                                 "doc_id long, text string")
    rows = pack_documents(docs, os.path.join(vocabularies, "word_bpe_49k.json"), 40).collect()
    assert sorted(r.doc_id for r in rows) == list(range(300))
    fill = defaultdict(int)
    for row in rows:
        fill[row.sequence_id] += row.length
    assert max(fill.values()) <= 40 and len(fill) < 1.2 * sum(fill.values()) / 40


def test_best_fit_takes_the_tightest_bin():
    where, offset, fill = best_fit(np.array([7, 6, 3, 4, 10]), 10)
    assert where[0] == where[2] and where[1] == where[3] and fill.tolist() == [10, 10, 10]
    assert offset.tolist() == [0, 0, 7, 6, 0]


def test_range_coder_round_trip():
    chance = np.random.default_rng(3)
    blocks = [chance.integers(0, 65536, n) for n in (0, 1, 2, 700)]
    blocks += [np.zeros(3000, int), np.full(5, 65535), np.tile([1, 2, 60_000], 900)]
    codes = encode_blocks(blocks)
    assert all((a == b).all() for a, b in zip(blocks, decode_blocks(codes, list(map(len, blocks)))))
    assert len(codes[4]) < 300      # what repeats is predicted
    assert decode_blocks(encode_blocks([]), []) == []
    with pytest.raises(ValueError):
        encode_blocks([np.array([65536])])


def test_id_files_round_trip(spark, odd_documents, no_documents, vocabularies):
    path, folder = os.path.join(vocabularies, "byte_bpe_50k.json"), work_dir(spark, "ids")
    write_ids(odd_documents, path, folder)
    rows = sorted(read_ids(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(ODD_TEXTS))]
    at = 0
    for row in rows:
        text = "no id" if row.doc_id is None else ODD_TEXTS[row.doc_id]
        assert np.frombuffer(row.ids, "<u4").tolist() == direct_ids(path, text) + [0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(row.ids) // 4, crc32(row.ids))
        at += row.n_tokens
    folder = work_dir(spark, "ids")
    write_ids(no_documents, path, folder)
    assert read_ids(spark, folder).count() == 0


def test_token_counts_equal_the_library(odd_documents, no_documents, vocabularies):
    model = os.path.join(vocabularies, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    for row in count_tokens(odd_documents, model).collect():
        text = "no id" if row.doc_id is None else ODD_TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert row.over_limit == (row.n_tokens > 4096)
    assert count_tokens(no_documents, model).count() == 0
    assert pack_documents(no_documents, os.path.join(vocabularies, "word_bpe_49k.json")).count() == 0


def test_only_pieces_of_sequences_left_open_move(spark):
    """Full sequences are final where their pieces were made, so few ids are shuffled or sent around."""
    lengths = [5 + n * 7 % 32 for n in range(4000)]
    rows = spark.createDataFrame([(n, size, bytes(4 * size)) for n, size in enumerate(lengths)],
                                 "doc_id long, length long, ids binary")
    packed = pack_pieces(rows, 40)
    found = packed.collect()
    fill = defaultdict(int)
    for row in found:
        fill[row.sequence_id] += row.length
    assert sorted(row.doc_id for row in found) == list(range(4000))
    assert max(fill.values()) <= 40 and len(fill) <= -(-sum(lengths) // 40) * 1.02
    # Numbers below zero are of sequences that were final at once.
    assert sum(row.sequence_id < 0 for row in found) > 3000
