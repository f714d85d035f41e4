"""Text tokenization using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats. Texts are therefore pre-split at boundaries where the tokenizer
would split anyway, and each worker caches the token ids of the resulting pieces.
"""

import os
import string
from array import array
from functools import partial
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from volspark.llm.batches import as_binary, sizes_to_offsets, get_text_buffers
from volspark.llm.memo import MemoCache

WORDS_PER_CALL = 128
TOKENIZER_CHUNK_BYTES = 1 << 20


def _byte_mask(members: bytes) -> bytes:
    return bytes(value in members for value in range(256))


_WHITESPACE_MASK = _byte_mask(b" \n")
# Punctuation, excluding characters that follow a letter inside contractions and special tokens.
_PUNCTUATION_MASK = _byte_mask(string.punctuation.encode().translate(None, b"'_|>]"))
_LETTER_MASK = _byte_mask(string.ascii_letters.encode())
# Possible leading bytes of UTF-8 whitespace and of special tokens.
_POSSIBLE_NON_WORD_MASK = _byte_mask(bytes(range(33)) + b"\xc2\xe1\xe2\xe3" + b"<[")
# One sample of each character class that a pre-tokenizer or normalizer may treat differently.
_PROBE_PARTS = ("a", "É", "7", ".", "-", "'s", " ", "\n", "\u0301")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts exactly as ``encode(text, add_special_tokens=False)`` and appends ``end_id``.

    The tokenizer is loaded on the driver and broadcast. Pre-splitting is disabled if it changes
    the token ids of a probe string. With ``specials_as_text``, special token strings in the input
    are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_token_id = max(end_id, *tokenizer.get_vocab().values())
        self.dtype = np.dtype(np.uint16 if max_token_id < 1 << 16 else np.uint32)
        self._end_id = end_id
        self._specials_as_text = specials_as_text
        self._may_cut = _is_split_invariant(tokenizer)
        # Workers reuse broadcast values across tasks, so the cache stored in this dict persists too.
        self._shared = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. A null or empty text yields only ``end_id``."""
        data, text_offsets = get_text_buffers(texts)
        split_offsets = (
            _cuts(data, text_offsets) if self._may_cut else np.unique(text_offsets)
        )
        pieces = as_binary(data, split_offsets).dictionary_encode()
        worker_state = self._shared.value
        if "memo" not in worker_state:
            worker_state["memo"] = MemoCache()
            worker_state["tokenizer"].encode_special_tokens = self._specials_as_text
        encode_uncached = partial(
            _encode_pieces, worker_state["tokenizer"], self.dtype, self._may_cut
        )
        distinct_encodings = worker_state["memo"].apply(
            encode_uncached, pieces.dictionary
        )
        token_bytes, byte_offsets = get_text_buffers(
            distinct_encodings.take(pieces.indices)
        )
        offsets = (
            byte_offsets[np.searchsorted(split_offsets, text_offsets)]
            // self.dtype.itemsize
        )
        token_ids = np.insert(token_bytes.view(self.dtype), offsets[1:], self._end_id)
        return token_ids, offsets + np.arange(len(offsets))


def _encode_pieces(
    tokenizer: Tokenizer, dtype: np.dtype, may_cut: bool, pieces: pa.Array
) -> pa.Array:
    """Return the token ids of each piece as bytes.

    The per-call overhead is comparable to encoding a word, so plain words are batched. A batch's
    token ids are split by word only if the tokenizer's word count matches the number of pieces.
    """
    texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False)
    is_plain_word = np.array(
        [may_cut and text[0] == " " and text[1:].isalpha() for text in texts], bool
    )
    plain_idx = np.flatnonzero(is_plain_word).tolist()
    fallback_idx = np.flatnonzero(~is_plain_word).tolist()
    token_ids = array(dtype.char)
    sizes = []
    batched_idx = []
    for batch in map(list, batched(plain_idx, WORDS_PER_CALL)):
        encoded = tokenizer.encode("".join(texts[batch]), add_special_tokens=False)
        tokens_per_word = np.bincount(encoded.word_ids)
        if len(tokens_per_word) == len(batch):
            token_ids.extend(encoded.ids)
            sizes += tokens_per_word.tolist()
            batched_idx += batch
        else:
            fallback_idx += batch
    for i in fallback_idx:
        piece_token_ids = tokenizer.encode(texts[i], add_special_tokens=False).ids
        token_ids.extend(piece_token_ids)
        sizes.append(len(piece_token_ids))
    return as_binary(np.frombuffer(token_ids, dtype), sizes_to_offsets(sizes)).take(
        np.argsort(batched_idx + fallback_idx)
    )


def _cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts.

    These are text boundaries, the last whitespace before a word, and punctuation after a letter.
    """
    raw = data.tobytes()
    is_whitespace, is_possible_non_word, is_letter, is_punctuation = (
        np.frombuffer(raw.translate(mask), bool)
        for mask in (
            _WHITESPACE_MASK,
            _POSSIBLE_NON_WORD_MASK,
            _LETTER_MASK,
            _PUNCTUATION_MASK,
        )
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_whitespace[:-1] & ~is_possible_non_word[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    # Don't split at a text's last byte, where the lookahead reads into the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_split_invariant(tokenizer: Tokenizer) -> bool:
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    special_probes = [
        f"a{sep}{special}{sep}a" for special in special_tokens for sep in (" ", "\n\n")
    ]
    probe = "".join([*map("".join, product(_PROBE_PARTS, repeat=3)), *special_probes])
    data, text_offsets = get_text_buffers(pa.array([probe]))
    pieces = as_binary(data, _cuts(data, text_offsets)).cast(pa.string()).to_pylist()

    def encode_with_word_starts(texts: list[str]) -> list[tuple[int, bool]]:
        flagged_tokens = []
        for encoded in (
            tokenizer.encode(text, add_special_tokens=False) for text in texts
        ):
            flagged_tokens += zip(
                encoded.ids, np.diff(encoded.word_ids, prepend=-1) != 0
            )
        return flagged_tokens

    return encode_with_word_starts(pieces) == encode_with_word_starts([probe])
