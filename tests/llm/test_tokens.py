import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from exportlens.llm import pieces
from exportlens.llm.simple8b import pack, unpack
from exportlens.llm.storage import new_folder
from exportlens.llm.token_files import read_token_files, write_token_files

ODD = [None, "", " ", "\n", "It's 3 o'clock... “x”!? y. z", "<|endoftext|> a\tb", "ΣΑΣ. İ ǅ é ▁ \x00 汉字 😀", "a" * 3000, "two  spaces \n\n end "]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@settings(max_examples=80, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=2500))
def test_packed_ids_come_back(ids):
    ids = np.array(ids, np.uint64)
    assert np.array_equal(unpack(pack(ids)), ids)


def test_token_files_hold_the_tokenizers_ids_in_document_order(spark, table, prose, folder):
    path = f"{folder}/word_bpe_49k.json"
    rows = [(1000 - i, text) for i, text in enumerate(ODD + [prose(300, i).capitalize() + "." for i in range(40)])]
    written = new_folder(spark, "test-ids")
    write_token_files(table(rows), path, written, end_id=2)
    found = {r.doc_id: r for r in read_token_files(spark, written).collect()}
    start, tokenizer = 0, Tokenizer.from_file(path)
    for doc_id, text in sorted(rows):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (np.frombuffer(found[doc_id].ids, "<u4").tolist(), found[doc_id].start) == (expected, start)
        start += len(expected)


def test_pieces_decode_to_the_same_text(table, folder):
    model = f"{folder}/piece_bpe_32k.model"
    rows = list(enumerate(ODD))
    encoded = pieces.encode(table(rows), model)
    assert {r.doc_id: r.text for r in pieces.decode(encoded, model).collect()} == dict(rows)
    assert pieces.round_trip(table(rows), model).where("not restored").count() == 0
    assert pieces.round_trip(table([]), model).count() == 0


def test_segmentation_is_the_most_likely_one(prose, folder):
    table = pieces.Pieces(f"{folder}/piece_bpe_32k.model")
    scores = {table.texts[i]: s for i, s in zip(table.ids, table.scores)}
    units = [f" {word}" for word in prose(300, 3).split()]
    ids, counts = table.encode_units([unit.encode() for unit in units])
    for unit, own in zip(units, np.split(ids, np.cumsum(counts)[:-1])):
        best = [0.0] + [-1e9] * len(unit)
        for end in range(1, len(unit) + 1):
            for start in range(end):
                best[end] = max(best[end], best[start] + scores.get(unit[start:end].encode(), -1e9))
        assert sum(scores[table.texts[i]] for i in own) == pytest.approx(best[-1])


def test_runs_of_spaces_and_long_units_are_segmented_as_a_whole(prose, folder):
    table = pieces.Pieces(f"{folder}/piece_bpe_32k.model")
    scores = {table.texts[i]: s for i, s in zip(table.ids, table.scores)}
    for text in ("if x:\n        return  y", prose(150, 4).replace(" ", ""), "漢字かな" * 90 + "the" * 99):
        ids, _ = table.encode(pa.array([text]))
        whole = f" {text}"
        best = [0.0] + [-1e9] * len(whole)
        for end in range(1, len(whole) + 1):
            best[end] = best[end - 1] + pieces.BYTE_SCORE
            for start in range(max(0, end - table.longest), end):
                best[end] = max(best[end], best[start] + scores.get(whole[start:end].encode(), -1e9))
        plain = set(table.ids.tolist())
        unknown = sum(byte & 0xC0 != 0x80 for byte in (table.texts[i][0] for i in ids if i not in plain))  # characters written as bytes
        assert sum(scores[table.texts[i]] for i in ids if i in plain) + pieces.BYTE_SCORE * unknown == pytest.approx(best[-1])
