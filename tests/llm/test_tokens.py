"""Byte-pair encoding and packing, against the tokenizers library and the rules of packing."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freshet.llm.blocks import WordTable
from freshet.llm.byte_pairs import decode, default_vocabulary, encode, encoding_digests
from freshet.llm.packing import best_two_fit, pack, packed_texts, token_pieces

ODD = [None, "", " ", "  a", "I'll 'tis don't '' 's''s 're x  \n", "a <|endoftext|> b", "<|endoftext|>", "<|endof",
       "text|>", "é　 ü'd 中文 한국어 ½", "a" * 5000, "word " * 3000, "\U0001f600\U0001f468‍\U0001f469", "\t'sx\n\n'T",
       *("".join(letters[bin(i).count("1") % 2] for i in range(1024)) for letters in ("ab", "ba"))]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def made_up_texts():
    rng = random.Random(2)
    letters = " \n\t'abstrelvmd.,!1é中 <|> "
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(500)]


def test_ids_equal_the_library_and_decode_to_the_text(docs_of, library):
    texts = made_up_texts()
    coded = docs_of(texts).select("doc_id", encode(F.col("text")).alias("ids"))
    found = {r.doc_id: (r.ids, r.text) for r in coded.select("*", decode(F.col("ids")).alias("text")).collect()}
    for i, text in enumerate(texts):
        assert found[i] == (library.encode(text or "", add_special_tokens=False).ids, text or "")


def test_digests(docs_of, clashing, library):
    found = {r.doc_id: r for r in encoding_digests(clashing(docs_of(ODD))).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encoding_digests(docs_of([])).count() == 0


def test_sequences_hold_all_documents_without_gaps(docs_of, library):
    texts = made_up_texts() + ["x y z " * 4000]
    found = packed_texts(docs_of(texts)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 2048)))
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == 2048 for r in own[1:])
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
        assert sum(r.length for r in own) == len(ids)
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048


def test_two_shorter_pieces_replace_the_smallest():
    # Greedy filling takes 6 and 3 of the 10; 3 gives way to 2 and 2, which leave no gap.
    sequences, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequences[0] == sequences[2] == sequences[3] != sequences[1]


def test_few_sequences_are_needed():
    lengths = np.random.default_rng(0).integers(1, 2049, 20_000)
    sequences, _ = best_two_fit(lengths, 2048)
    assert sequences.max() + 1 <= 1.01 * lengths.sum() / 2048 + 1


def test_packing_of_groups_empty_tables_and_clashing_names(docs_of, clashing):
    texts = ["some words"] * 50
    pieces = token_pieces(docs_of(texts)).selectExpr("*", "1 `group`", "'x' sequence_id", "'y' offset")
    packed = pack(pieces, group_pieces=10).collect()
    assert len(packed) == 50 and len({(r.sequence_id, r.offset) for r in packed}) == 50
    assert packed_texts(clashing(docs_of([(None, "a"), (None, None)]))).count() == 2
    assert packed_texts(docs_of([])).count() == 0


@pytest.mark.parametrize("bound", [5, 1000])
def test_words_keep_their_numbers_when_hashes_begin_alike(bound):
    met, table = [], WordTable(bound)
    texts = [[1, 2, 1, 3], [3, 2, 1], [1 << 63, (1 << 63) + 1, 3], [0, 0, 2, 1 << 63], [1, 2, 3, 0]]
    for hashes in (np.array(text, np.uint64) for text in texts):
        numbers = table.find(hashes, met.clear, lambda at: met.extend(hashes[at]))
        assert [met[i] for i in numbers] == hashes.tolist()
        assert len(set(met)) == len(met) <= bound


def test_known_words_are_not_sorted_again(monkeypatch):
    hashes, table = np.arange(1, 100, dtype=np.uint64) << np.uint64(50), WordTable(1000)
    first = table.find(hashes, lambda: None, lambda at: None)
    monkeypatch.setattr(np, "unique", None)
    assert np.array_equal(table.find(hashes, lambda: None, lambda at: None), first)
