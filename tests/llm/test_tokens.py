"""Encoding, decoding and packing: round trips and exact comparison with the tokenizers library."""

from __future__ import annotations

import random
import zlib
from array import array
from collections import Counter, defaultdict
from types import SimpleNamespace

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from equilake.llm import bpe, packing

PARTS = [" ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "a", "é", "à", "12", ".", "'", "'s", "<|endoftext|>", "<|end", "漢", "🙂", "\r\n", "​"]


def test_cutting_at_every_boundary_changes_nothing(vocabulary):
    whole, tool, rng = Tokenizer.from_str(vocabulary), bpe.encoder(vocabulary), random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(14)))
        ids = whole.encode(text, add_special_tokens=False).ids
        assert tool.encode(text) == array("I", ids).tobytes()
        assert tool.decode(array("I", ids).tobytes()) == whole.decode(ids, skip_special_tokens=False)


def test_odd_texts_encode_as_a_whole(odd_documents, vocabulary):
    whole = Tokenizer.from_str(vocabulary)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    found = bpe.encode_texts(odd_documents, vocabulary, decoded=True).collect()
    assert len(found) == odd_documents.count()
    for r in found:
        assert list(array("I", bytes(r.ids))) == whole.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == texts[r.doc_id]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 30), max_size=12), st.integers(40, 60))
def test_planned_slots_are_gapless_and_fit(counts, room):
    runs, held = packing.plan_slots(counts, room), defaultdict(list)
    for i, (length, rank, each, first, offset) in enumerate(runs):
        end = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else counts[length]
        for at in range(end - rank):
            held[first + at // each].append((offset + at % each * length, length))
    assert Counter(n for s in held.values() for _, n in s) == Counter({k: v for k, v in counts.items() if v})
    for slots in held.values():
        filled = 0
        for offset, length in sorted(slots):
            assert offset == filled
            filled += length
        assert filled <= room
    total = sum(k * v for k, v in counts.items())
    assert len(held) <= 1 + 2 * total / room


def test_packed_documents_hold_every_token_once(odd_documents, vocabulary):
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    tokens = bpe.encode_texts(docs, vocabulary)
    ids = {r.doc_id: [*array("I", bytes(r.ids)), 0] for r in tokens.collect()}
    found, held = defaultdict(list), defaultdict(list)
    for r in packing.pack(tokens, room=64).collect():
        assert r.ids_crc32 == zlib.crc32(array("I", ids[r.doc_id][r.start : r.start + r.length]).tobytes())
        found[r.doc_id].append((r.piece, r.start, r.length))
        held[r.sequence_id].append((r.offset, r.length))
    for key, whole in ids.items():
        pieces = sorted(found[key])
        assert [p for p, _, _ in pieces] == list(range(len(pieces)))
        assert all(n == 64 for _, _, n in pieces[1:]) and sum(n for _, _, n in pieces) == len(whole)
        assert all(a[1] + a[2] == b[1] for a, b in zip(pieces, pieces[1:])) and pieces[0][1] == 0
    assert all(sum(n for _, n in s) <= 64 for s in held.values())
    assert packing.pack(tokens.where("false")).count() == 0
    assert packing.pack(tokens.union(tokens)).count() == 2 * packing.pack(tokens).count()


def test_new_words_are_encoded_together(vocabulary):
    tool, calls = bpe.FragmentEncoder(vocabulary), []
    ranked = tool.ranked
    tool.ranked = SimpleNamespace(encode_ordinary=lambda text: calls.append(text) or ranked.encode_ordinary(text))
    text = "start" + "".join(f" w{i}x" for i in range(5000))
    assert tool.encode_all([text, text]) == [array("I", ranked.encode_ordinary(text)).tobytes()] * 2
    assert len(calls) == 2
