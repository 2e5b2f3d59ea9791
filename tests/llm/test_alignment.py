"""Alignment against the tokenizers' own ids of whole texts."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from exportlens.llm import alignment

ODD = [None, "", " ", "\n", "  two  spaces \n\n end ", "a\u00a0 b\u3000 c\x85 d\u2003  e", "It's 3 o'clock... “x”!? y.", "<|endoftext|></s> <0x41>",
       "ΣΑΣ. İ ǅ é \x00 汉字 😀" * 3, "a▁b", "b" * 4000, "漢字かな交じり文" * 300, "\t\tif x:\n        return  y\r\n"]


@pytest.fixture(scope="module")
def files():
    return [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def libraries(files):
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    return first, second, {v: k for k, v in first.get_vocab().items()}


def expected(text, libraries):
    """Groups of the ids of the whole text: ([a, ...], [b, ...]) each."""
    first, second, tokens = libraries
    if not text:
        return []
    letters = alignment._byte_of_letters()
    one = [(i, len(tokens[i])) for i in first.encode(" " + text, add_special_tokens=False).ids]
    other = [(i, 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())) for i in second.encode(text)]
    whole = (" " + text).encode()
    joined = b"".join(bytes(letters[c] for c in tokens[i]) for i, _ in one)
    pieces = b"".join(bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i, _ in other)
    if joined != whole or pieces != whole:
        return []
    ends = [dict(zip(np.cumsum([n for _, n in side]).tolist(), range(1, len(side) + 1))) for side in (one, other)]
    groups, a, b = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(([i for i, _ in one[a : ends[0][end]]], [i for i, _ in other[b : ends[1][end]]]))
        a, b = ends[0][end], ends[1][end]
    return groups


def listed(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab é.,'▁\n\t\u00a0\u3000漢1<😀 "), max_size=40), min_size=1, max_size=5))
def test_groups_of_any_text(files, libraries, texts):
    found = alignment._aligner(*files).align(pa.array(texts, pa.string()))
    assert found[3].to_pylist() == [listed(expected(text, libraries)) for text in texts]


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 300)), st.sets(st.integers(1, 300)))
def test_common_ends(first, second):
    first, second = (np.array(sorted({*ends, 301})) for ends in (first, second))
    assert alignment.common_ends(first, second).tolist() == np.flatnonzero(np.isin(first, second)).tolist()


def test_documents_and_link_counts(table, prose, files, libraries):
    texts = ODD + [prose(80, i) for i in range(30)] + [prose(80, 1)] * 3
    rows = list(enumerate(texts)) + [(3, "again"), (3, "again")]
    aligned = alignment.align(table(rows), *files)
    found = alignment.with_link_counts(aligned).collect()
    groups = [(doc_id, expected(text, libraries)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, parts in groups for a, b in parts)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    wanted = Counter()
    for doc_id, parts in groups:
        links = [counts[a[-1], b[-1]] for a, b in parts]
        best = sum(counts[a[-1], b[-1]] == most[b[-1]] for a, b in parts)
        wanted[doc_id, sum(len(a) for a, _ in parts), sum(len(b) for _, b in parts), len(parts), listed(parts), len(parts), best, sum(links)] += 1
    assert Counter((r.doc_id, r.n_first, r.n_second, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in found) == wanted


def test_rare_pairs_are_counted_too(table, prose, files, monkeypatch):
    rows = [(i, prose(60, i)) for i in range(20)]
    aligned = alignment.align(table(rows), *files)
    usual = sorted(tuple(r) for r in alignment.with_link_counts(aligned).collect())
    monkeypatch.setattr(alignment, "COMMON", 1 / 50)
    assert sorted(tuple(r) for r in alignment.with_link_counts(aligned).collect()) == usual


def test_empty_table(table, files):
    assert alignment.with_link_counts(alignment.align(table([]), *files)).count() == 0
