"""Encoding texts to the token ids defined by a ``tokenizers`` JSON file, tokenizing each distinct word only once."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from formguide.llm.batches import utf8_buffers
from formguide.session import register_pickle_by_value

ID_TYPE = np.dtype("<u4")

# The pre-tokenization pattern of byte-level BPE, and the bytes that map to themselves in its vocabulary.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LONG_RUN_THRESHOLD = 500
_CACHE_BYTES = 12 * 2**20
_WORDS_PER_STRING = 128


def parse_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    )
    affixes = (model.get("continuing_subword_prefix"), model.get("end_of_word_suffix"))
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_plain = (
        not any(options)
        and not any(affixes)
        and all(map(_is_plain_token, config["added_tokens"]))
    )
    if not (is_byte_level and is_plain and "merges" in model):
        return None
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in (*char_to_byte, *merged_tokens)
    }


def _is_plain_token(token: dict) -> bool:
    """Return whether an added token matches exactly its own ASCII content and contains no word delimiter."""
    has_match_options = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        not has_match_options
        and token["content"].isascii()
        and not set(token["content"]) & set(" \n.,")
    )


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces, newlines, periods and commas that follow a Latin or Cyrillic letter."""
    prev_byte = np.roll(data, 1)
    case_folded = data | 0x20
    is_ascii_letter = (case_folded >= ord("a")) & (case_folded <= ord("z"))
    # U+00C0 to U+00FF are letters except for the signs U+00D7 and U+00F7, and so are U+0400 to U+047F.
    is_letter = (
        is_ascii_letter
        | ((prev_byte == 0xC3) & (case_folded != 0xB7))
        | (prev_byte == 0xD0)
        | (prev_byte == 0xD1)
    )
    is_delimiter = (
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    return is_delimiter & np.roll(is_letter, 1)


class Encoder:
    """Produces the same ids as ``tokenizers`` on whole texts, with a fast path given ranks from :func:`parse_merge_ranks`.

    On the fast path, a word spans from one word end to the next, and its ids are kept in a bounded cache.
    These words can be concatenated in any order without changing their ids, so uncached words are batched
    into strings and encoded by ``tiktoken`` with the same merges.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self._definition = tokenizer_json
        self._tokenizer = None
        self._quick = ranks and tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._added = {
            token["content"]: token["id"]
            for token in json.loads(tokenizer_json)["added_tokens"]
        }
        vocabulary = {**(ranks or {}), **self._added}
        self._token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's start offset plus the final end offset."""
        data, offsets = utf8_buffers(texts)
        is_word_end = np.append(_mark_word_ends(data) & bool(self._quick), False)
        is_word_end[offsets] = False
        is_boundary = is_word_end.copy()
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = _slice_bytes(data, boundaries)
        is_word = is_word_end[boundaries[:-1]] & is_word_end[boundaries[1:]]
        indices = np.empty(len(segments), np.int64)
        indices[is_word] = self._cached_places(segments.filter(is_word))
        non_word_ids = [ids.tobytes() for ids in self._ask(segments.filter(~is_word))]
        indices[~is_word] = len(self._ids) + np.arange(len(non_word_ids))
        ids, id_offsets = utf8_buffers(
            pa.concat_arrays(
                [self._ids, pa.array(non_word_ids, pa.large_binary())]
            ).take(indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.large_binary())

    def _cached_places(self, words: pa.Array) -> np.ndarray:
        """Add any missing words to the cache and return each word's cache index."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        data, offsets = utf8_buffers(dict_encoded.dictionary[num_cached:])
        strings = _slice_bytes(
            data, np.append(offsets[:-1:_WORDS_PER_STRING], offsets[-1])
        )
        ids = np.concatenate([np.empty(0, ID_TYPE), *self._ask(strings)])
        id_offsets = np.searchsorted(self._token_bytes[ids].cumsum(), offsets, "right")
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, _slice_bytes(ids, id_offsets * ID_TYPE.itemsize)]
        )
        return dict_encoded.indices.to_numpy()[num_cached:]

    def _ask(self, strings: pa.Array) -> Iterator[np.ndarray]:
        for string in map(bytes.decode, strings.to_pylist()):
            if (
                self._quick
                and not _has_long_run(string)
                and not any(token in string for token in self._added)
            ):
                yield self._quick.encode_to_numpy(string, disallowed_special=())
            else:
                yield np.array(
                    self._full_tokenizer().encode(string, add_special_tokens=False).ids,
                    ID_TYPE,
                )

    def _full_tokenizer(self) -> Tokenizer:
        """Return the full tokenizer, loaded lazily because it is large and rarely needed."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer


def _slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy byte slices of ``data`` between consecutive ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _has_long_run(text: str) -> bool:
    """Return whether a text may contain a word or whitespace run long enough to take quadratic time in ``tiktoken``."""
    ends = range(_LONG_RUN_THRESHOLD, len(text) + 1, _LONG_RUN_THRESHOLD)
    return any(
        len(text[end - _LONG_RUN_THRESHOLD : end].split(maxsplit=1)) < 2 for end in ends
    )


register_pickle_by_value(__name__)
