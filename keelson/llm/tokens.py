"""Token ids of whole texts from a public tokenizer file.

Encoding repeats the same words again and again, so texts are cut into pieces, each distinct piece of a
batch is looked up once, and a Python worker keeps the ids of pieces that it has met. That is exact because
cuts lie only where the splitting of byte-level tokenizers always cuts too: before white space that follows
other text, and between a letter and an ASCII character that is none. Any other tokenizer gets the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keelson.llm.rows import kept_in_stage

TOKENIZER_FILE = "byte_bpe_50k.json"
ID = np.dtype("<u4")
# Text bytes to encode in one call: enough for words to repeat, little enough to hold.
BATCH_BYTES = 2 << 20

_KEPT_PIECES = 400_000
_KEPT_LENGTH = 40
_JOINED_PIECES = 1000

_BYTES = np.arange(256)
_WHITE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_LETTER = np.isin(_BYTES | 0x20, np.arange(ord("a"), ord("z") + 1)) & (_BYTES < 0x80)
_NO_LETTER = (_BYTES < 0x80) & ~_LETTER
# First bytes of two-byte characters that are letters (Latin and Cyrillic), but for the signs of times and division.
_LETTER_LEAD = np.isin(_BYTES, [*range(0xC3, 0xCA), 0xD0, 0xD1])
# The last byte but one of every white space character outside ASCII, and of others.
_WHITE_LEAD = np.isin(_BYTES, [0xC2, 0x9A, 0x80, 0x81])


def _piece_starts(data: np.ndarray) -> np.ndarray:
    """Where the UTF-8 bytes of texts can be cut without a change to their tokens."""
    at = np.flatnonzero(_NO_LETTER[data])
    at = at[at > 0]
    last, lead = data[at - 1], data[at - 2]
    wide = last >= 0x80
    sign = (lead == 0xC3) & ((last == 0x97) | (last == 0xB7))
    after_letter = _LETTER[last] | (wide & _LETTER_LEAD[lead] & ~sign)
    after_text = ~_WHITE[last] & ~(wide & _WHITE_LEAD[lead])
    return at[after_letter | (_WHITE[data[at]] & after_text)]


class Encoder:
    """Turns texts into little-endian unsigned 32-bit token ids."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size(with_added_tokens=True)
        described = json.loads(self._tokenizer.to_str())
        splitter = described["pre_tokenizer"] or {}
        self._added = [token["content"] for token in described["added_tokens"]]
        self._by_piece = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", False)
            and not splitter.get("add_prefix_space", True)
            and not described["normalizer"]
            and not any(re.search(r"\s", token) for token in self._added)
        )
        self._known: dict[bytes, bytes] = {}
        # A byte-level token is written with one character for each of its bytes.
        tokens = map(self._tokenizer.id_to_token, range(self.vocabulary))
        self._lengths = np.array([len(token or "") for token in tokens])

    def __call__(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of every text; none for a null or empty text."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        if not self._by_piece:
            return self._encode(texts.to_pylist())
        # Tokens that were added to the vocabulary are found before a text is split.
        whole = np.zeros(len(texts), bool)
        for token in self._added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_by_piece(texts)
        ids = self._encode_by_piece(pc.if_else(pa.array(whole), "", texts))
        alone = np.flatnonzero(whole)
        for i, found in zip(alone, self._encode(texts.take(pa.array(alone)).to_pylist()), strict=True):
            ids[i] = found
        return ids

    def _encode_by_piece(self, texts: pa.Array) -> list[bytes]:
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts) or offsets[0] == offsets[-1]:
            return [b""] * len(texts)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        cut = np.zeros(len(data) + 1, bool)
        cut[_piece_starts(data)] = True
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        ids = pa.array(self._ids_of(distinct), pa.large_binary()).take(pieces.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(cuts, offsets)].tolist()
        packed = memoryview(ids.buffers()[2])
        return [bytes(packed[start:end]) for start, end in zip(ends, ends[1:], strict=False)]

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of distinct pieces; short ones are kept while there is room."""
        found = list(map(self._known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in self._encode_pieces(new, pieces):
            found[i] = ids
            if len(self._known) < _KEPT_PIECES and len(pieces[i]) <= _KEPT_LENGTH:
                self._known[pieces[i]] = ids
        return found

    def _encode_pieces(self, places: list[int], pieces: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """Encode the pieces at ``places`` in few calls: joined, then cut where each piece's bytes end."""
        texts = [pieces[i].decode() for i in places]
        joins = [text[0].isspace() and not text[-1].isspace() for text in texts]
        single = [i for i, join in zip(places, joins, strict=True) if not join]
        yield from zip(single, self._encode([text for text, join in zip(texts, joins, strict=True) if not join]), strict=True)
        joined = [i for i, join in zip(places, joins, strict=True) if join]
        for at in range(0, len(joined), _JOINED_PIECES):
            part = joined[at : at + _JOINED_PIECES]
            ids = np.frombuffer(self._encode([b"".join(pieces[i] for i in part).decode()])[0], ID)
            ends = np.cumsum([len(pieces[i]) for i in part])
            cuts = (np.searchsorted(np.cumsum(self._lengths[ids]), ends) + 1) * ID.itemsize
            packed = ids.tobytes()
            yield from zip(part, map(packed.__getitem__, map(slice, [0, *cuts[:-1]], cuts)), strict=True)

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, ID).tobytes() for x in encoded]


def encoder(path: str | None = None) -> Encoder:
    """This worker's encoder for a tokenizer file, by default one in ``$TOKENIZER_DIR``; kept for the tasks of one stage."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
    return kept_in_stage(Encoder, path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
