"""Byte-pair encoding and decoding by forced boundaries.

Two neighbouring bytes that never stand side by side inside any vocabulary
token can never be merged, so the place between them is a certain token
boundary.  For byte-level vocabularies this holds wherever text turns from a
visible character to white space.  Texts are cut at every such place, the fragments
are encoded independently, and their ids are concatenated; the result equals encoding
the whole text at once.  Most fragments are words seen before, whose ids each worker
keeps.

Only cuts before white space are used: a cut elsewhere could change how the
tokenizer's own pre-splitting pattern reads the text next to it.  A vocabulary
without such cuts is still encoded correctly, as one fragment per text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A worker forgets the ids of its fragments once it holds more than so many; longer ones than so many bytes are not kept.
KNOWN, KNOWN_BYTES = 1 << 18, 64
#: Bytes of text that are encoded together.
TOGETHER = 1 << 21
#: How byte-level tokenizers split text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = b" \t\n\r\x0b\x0c"

_encoders: dict[str, FragmentEncoder] = {}


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, to be shipped to the executors (a few MB at most)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class FragmentEncoder:
    """Encodes and decodes texts with one tokenizer file of the ``tokenizers`` library."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(vocabulary)
        self.token_bytes = self._token_bytes(spec)
        self.ranked = self._ranked(spec)
        self.lengths = np.array([len(token) for token in self.token_bytes])
        self.special = re.compile(b"|".join(re.escape(t["content"].encode()) for t in spec.get("added_tokens", [])) or b"(?!)")
        self.fragment = re.compile(self._fragment())
        self.known = {b"": b""}

    def _token_bytes(self, spec: dict) -> list[bytes]:
        alphabet = byte_alphabet()
        added = {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
        out = [b""] * (max([*spec["model"]["vocab"].values(), *added]) + 1)
        for token, number in spec["model"]["vocab"].items():
            out[number] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        for number, content in added.items():
            out[number] = content
        return out

    def _ranked(self, spec: dict) -> tiktoken.Encoding | None:
        """A faster encoder of ordinary text, if ids follow the merge order and the usual byte-level pattern is used."""
        pre, vocab = spec.get("pre_tokenizer") or {}, spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        made = [vocab[a + b] for a, b in merges]
        plain = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
        if not plain or spec.get("normalizer") or made != sorted(made):
            return None
        ranks = {self.token_bytes[number]: number for number in vocab.values()}
        return tiktoken.Encoding("fragments", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _fragment(self) -> bytes:
        """Pattern of the text between two forced boundaries: white space starts a fragment unless a token may hold it and the byte before."""
        self.joined = {a for token in self.token_bytes for a, b in zip(token, token[1:]) if b in WHITE}.union(WHITE)
        inner = b"".join(b"\\x%02x" % a for a in sorted(self.joined))
        return b"[%s]*+[^%s]*+(?:(?<=[%s])[%s]++[^%s]*+)*+" % (WHITE, WHITE, inner, WHITE, WHITE)

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text; fragments not seen before are encoded together, each once."""
        if len(self.known) > KNOWN:
            self.known = {b"": b""}
        cut = [self.fragment.findall(text.encode()) for text in texts]
        new = set(chain.from_iterable(cut)).difference(self.known)
        self._learn(new)
        ids = [b"".join(map(self.known.__getitem__, fragments)) for fragments in cut]
        for fragment in new:
            if len(fragment) > KNOWN_BYTES:
                del self.known[fragment]
        return ids

    def _learn(self, fragments: Iterable[bytes]) -> None:
        """Keep the ids of ``fragments``.  Those with a forced boundary on both sides are encoded as one text, whose ids are then dealt out."""
        together = []
        for fragment in fragments:
            if self.ranked and fragment and fragment[0] in WHITE and fragment[-1] not in self.joined and not self.special.search(fragment):
                together.append(fragment)
            else:
                self.known[fragment] = self._encode_fragment(fragment)
        if together:
            ids = np.array(self.ranked.encode_ordinary(b"".join(together).decode()), "<u4")
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(f) for f in together])) + 1
            data, start = ids.tobytes(), 0
            for fragment, end in zip(together, (4 * ends).tolist()):
                self.known[fragment] = data[start:end]
                start = end

    def _encode_fragment(self, fragment: bytes) -> bytes:
        text = fragment.decode()
        if self.ranked and not self.special.search(fragment):
            return array("I", self.ranked.encode_ordinary(text)).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text that the ids stand for; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, array("I", ids))).decode("utf-8", "replace")


def encoder(vocabulary: str) -> FragmentEncoder:
    """The worker's encoder for this vocabulary, built once."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = FragmentEncoder(vocabulary)
    return _encoders[key]


def encode_texts(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """``key`` and ``ids``: the token ids of each whole text, little-endian unsigned 32-bit.

    ``vocabulary`` is the text of a tokenizer file (``read_vocabulary``); special
    tokens are recognised in texts as that library does, none are added.  With
    ``decoded`` a column ``decoded`` holds the text made again from the ids.
    NULL counts as an empty text, which has no ids; repeated keys stay repeated.
    """
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("ids", T.BinaryType())])
    if decoded:
        schema.add("decoded", T.StringType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(vocabulary)
        for batch in batches:
            for part in slices(batch, 1, TOGETHER):
                ids = tool.encode_all([t or "" for t in part.column(1).to_pylist()])
                columns = [part.column(0), pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array(map(tool.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(df[key], df[text]).mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: int, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``most`` bytes, so that long texts do not pile up."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)
