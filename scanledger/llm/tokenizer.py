"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scanledger.llm.tasks import chunk_slices
from scanledger.llm.words import word_hashes

# Concatenated token ids for a batch of texts, and their offsets (the start of each text, then the total length).
type Encoded = tuple[np.ndarray, np.ndarray]

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 56 << 20
_SLOT_BITS = 22

# Latin, Greek and Cyrillic code points, whose letters are normalized independently of context.
_ALPHABETS = range(0x530)

# Bytes that cannot start a UTF-8 whitespace character.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_VISIBLE = np.array([0x20 < byte < 0x7F for byte in range(256)])
_PROBE_TEXT = "  It's one of the  12 345 ΟΔΟΣ (a) , été, etc...\n\n b \n\t c   d 'll 中 文 x.y!\nÜber-all  "


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise LookupError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class DocumentEncoder:
    """Encode texts to the same ids as ``tokenizers``, adding no special tokens except ``end_id`` after each text.

    Most vocabularies never merge tokens across the space before a word or into the punctuation after it.
    For those, texts are split at these boundaries and each distinct word is encoded once and cached, which
    is several times faster. Compatibility is checked on a probe text of edge cases; incompatible
    vocabularies fall back to encoding whole texts.

    With ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str, end_id: int, plain_specials: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._plain_specials = plain_specials
        self.end_id = end_id

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, concatenated token ids and per-text token counts for each chunk of UTF-8 texts."""
        for row_slice in chunk_slices(texts):
            chunk = texts[row_slice].to_pylist()
            ids, offsets = (
                self._by_word(chunk) if self._cuts_at_words else self._whole(chunk)
            )
            yield row_slice, np.insert(ids, offsets[1:], self.end_id).astype(
                TOKEN_ID_DTYPE, copy=False
            ), np.diff(offsets) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so the library's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache()

    @cached_property
    def _cuts_at_words(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        matches_whitespace = any(
            token.lstrip or token.rstrip or re.search(r"\s", token.content)
            for token in added_tokens
        )
        if (
            self._tokenizer.pre_tokenizer is None
            or matches_whitespace
            or len(self._model_words("one, of the.")) != 5
        ):
            return False
        return np.array_equal(
            self._by_word([_PROBE_TEXT.encode()])[0],
            self._whole([_PROBE_TEXT.encode()])[0],
        )

    @cached_property
    def _ends_a_word(self) -> np.ndarray:
        """Lookup table of bytes that terminate a word: newline, and punctuation not used in any special token."""
        special_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return np.array(
            [
                char in f"{string.punctuation}\n" and char not in special_chars
                for char in map(chr, range(256))
            ]
        )

    @cached_property
    def _plain_words(self) -> tuple[re.Pattern, dict[int, str]]:
        """Regex for words that can be normalized per character, and the translation table for letters and a leading space."""
        pieces_by_letter = {
            code: self._model_words(chr(code))
            for code in _ALPHABETS
            if chr(code).isalpha()
        }
        char_map = {
            code: pieces[0]
            for code, pieces in pieces_by_letter.items()
            if len(pieces) == 1
        }
        space_prefix = "".join(self._model_words(" a")).removesuffix(char_map[ord("a")])
        return re.compile(f" ?[{''.join(map(chr, char_map))}]+"), {
            **char_map,
            ord(" "): space_prefix,
        }

    def _model_words(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _whole(self, texts: list[bytes]) -> Encoded:
        return _flatten_ids(_pack_ids(self._ids(text.decode()) for text in texts))

    def _new_words(self, words: pa.Array) -> pa.Array:
        (plain_word_pattern, char_map), tokenize = (
            self._plain_words,
            self._tokenizer.model.tokenize,
        )
        return _pack_ids(
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if plain_word_pattern.fullmatch(word)
                else self._ids(word)
            )
            for word in np.array(words.cast(pa.large_string()))
        )

    def _by_word(self, texts: list[bytes]) -> Encoded:
        buffer = b"".join([*texts, bytes(8)])
        data = np.frombuffer(buffer, np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        # Whitespace and common punctuation all precede "A" in ASCII.
        candidates = np.flatnonzero(data[: text_offsets[-1]] < ord("A"))
        prev_byte = data[candidates - 1]
        current_byte = data[candidates]
        next_byte = data[candidates + 1]
        is_boundary = np.zeros(len(data), bool)
        is_boundary[candidates] = (current_byte == ord(" ")) & _IS_WORD_START[
            next_byte
        ] | _IS_LETTER[prev_byte] & self._ends_a_word[current_byte]
        is_boundary[
            candidates[
                (current_byte == ord("\n"))
                & _IS_VISIBLE[prev_byte]
                & _IS_WORD_START[next_byte]
            ]
            + 1
        ] = True
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, token_offsets = _flatten_ids(
            self._cache.ids(buffer, boundaries, self._new_words)
        )
        return ids, token_offsets[np.searchsorted(boundaries, text_offsets)]


class _ByteStringBuffer:
    """Byte strings stored in one contiguous buffer that grows without a copy on every append."""

    def __init__(self):
        self._ends = array("q", [0, 0])
        self._data = bytearray()

    def __len__(self) -> int:
        return len(self._ends) - 1

    def size(self) -> int:
        return len(self._data) + len(self._ends) * self._ends.itemsize

    def take(self, indices: np.ndarray) -> pa.Array:
        return _to_binary_array(self._ends, self._data).take(indices)

    def extend(self, values: pa.Array) -> None:
        offsets = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)
        self._ends.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += values.buffers()[2][: offsets[-1]]

    def keep_first(self, count: int) -> None:
        del self._ends[count + 1 :], self._data[self._ends[-1] :]


class _WordCache:
    """Cache of token ids per word. Entries are looked up by hash and compared bytewise to rule out collisions."""

    def __init__(self):
        self._entry_of = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = _ByteStringBuffer()
        self._ids = _ByteStringBuffer()

    def ids(
        self,
        data: bytes,
        boundaries: np.ndarray,
        encode: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return packed token ids for the words delimited by ``boundaries``, encoding each distinct cache miss once."""
        self._make_room()
        words = _to_binary_array(boundaries, data)
        slots = (
            word_hashes(data, boundaries[:-1], boundaries[1:])
            >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._entry_of.take(slots)
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), words)
        ).to_numpy()
        if len(misses):
            new_words = words.take(misses).dictionary_encode()
            self._ids.extend(encode(new_words.dictionary))
            self._entry_of[slots[misses]] = entries[misses] = (
                new_words.indices.to_numpy() + len(self._words)
            )
            self._words.extend(new_words.dictionary)
        return self._ids.take(entries)

    def _make_room(self) -> None:
        """Evict the newer half of the entries when the cache is full, since frequent words tend to be cached early."""
        if self._words.size() + self._ids.size() > _CACHE_BYTES:
            n_retained = len(self._words) // 2 + 1
            self._entry_of[self._entry_of >= n_retained] = 0
            self._words.keep_first(n_retained)
            self._ids.keep_first(n_retained)


def _to_binary_array(offsets: Sequence[int], data: bytes | bytearray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _pack_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array([array("I", ids).tobytes() for ids in id_lists], pa.large_binary())


def _flatten_ids(packed: pa.Array) -> Encoded:
    offsets = (
        np.frombuffer(packed.buffers()[1], np.int64, len(packed) + 1)
        // TOKEN_ID_DTYPE.itemsize
    )
    return np.frombuffer(packed.buffers()[2], np.uint32, offsets[-1]), offsets
