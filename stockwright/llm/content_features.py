"""Word and byte-trigram frequency features, computed with feature hashing."""

import numpy as np

from stockwright.llm.text import WHITESPACE

# Words and byte trigrams each have 2 ** _BUCKET_BITS hash buckets.
_BUCKET_BITS = 8
NUM_CONTENT_FEATURES = 2 << _BUCKET_BITS

_WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE.encode(), b" " * len(WHITESPACE))
_SPACE = ord(" ")


def extract_content_features(texts: list[bytes]) -> np.ndarray:
    """Return one row per UTF-8 text: word bucket frequencies, then trigram bucket frequencies. ASCII case is ignored.

    Frequencies are relative, so they do not scale with text length. A text without words gives all zeros.
    """
    padded = [b" %b " % text.lower().translate(_WHITESPACE_TO_SPACE) for text in texts]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in padded]
    )[1:-1]
    byte_values = np.frombuffer(b"".join(padded), np.uint8).astype(np.uint32)
    in_word = byte_values[1:-1] != _SPACE
    trigram_hashes = _mix_hash(
        (byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:])[in_word]
    )
    # A word's hash combines the trigrams centred on its bytes, none of which extends past the adjacent spaces.
    text_indices = text_indices[in_word]
    word_starts = np.flatnonzero(byte_values[:-2][in_word] == _SPACE)
    word_hashes = _mix_hash(
        np.add.reduceat(trigram_hashes, word_starts, dtype=np.uint32)
    )
    return np.hstack(
        [
            _bucket_frequencies(word_hashes, text_indices[word_starts], len(texts)),
            _bucket_frequencies(trigram_hashes, text_indices, len(texts)),
        ]
    )


def scrambled(text: bytes) -> bytes:
    """Replace every letter a-z with a random one, preserving all other bytes. Deterministic for a given text."""
    byte_values = np.frombuffer(text, np.uint8)
    random_letters = np.random.default_rng(len(text)).integers(
        ord("a"), ord("z"), len(text), np.uint8, endpoint=True
    )
    return np.where(
        (byte_values >= ord("a")) & (byte_values <= ord("z")),
        random_letters,
        byte_values,
    ).tobytes()


def _mix_hash(codes: np.ndarray) -> np.ndarray:
    product = codes * np.uint32(0x9E3779B1)
    return product ^ product >> 15


def _bucket_frequencies(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    flat_indices = text_indices << _BUCKET_BITS | (hashes >> 32 - _BUCKET_BITS).astype(
        np.int32
    )
    counts = np.bincount(flat_indices, minlength=num_texts << _BUCKET_BITS).reshape(
        num_texts, -1
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
