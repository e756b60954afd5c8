"""Token ids of whole texts, from files of the `tokenizers` library.

Encoding each text with that library costs several times what the rest of a job
does.  `word_encoder` and `byte_encoder` give the same ids sooner, by running
the file's own merges in `tiktoken`.  A text that holds the string of a special token,
which gives that token's id, goes through the library as a whole.  None counts as empty.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: Letters and numbers of Latin-1, in lower case.
_LETTERS, _NUMBERS = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
#: What is merged on its own in words of those characters, one word a line.
_UNITS = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}\n]+"
)
#: All other characters, and the two of Latin-1 that are white space outside ASCII.
_FOREIGN = r"[^\x01-\x{ff}]|[\x{85}\x{a0}]"

#: How byte-level BPE splits a text before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others as the characters from U+0100 on, in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def _ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Tokens as bytes, with a zero byte for an end of word."""
    alphabet = _byte_alphabet()
    return {
        bytes(map(alphabet.__getitem__, token.removesuffix("</w>"))) + b"\0" * token.endswith("</w>"): i
        for token, i in vocabulary.items()
    }


def _finder_of_special(special: set[str]) -> Callable[[str], bool]:
    """Whether a text may hold one of the `special` strings, in any case of letters."""
    start = re.match("[^A-Za-z]*", os.path.commonprefix(sorted(special)))[0]
    anywhere = re.compile("|".join(map(re.escape, sorted(special))) or r"(?!)", re.IGNORECASE)
    return lambda text: start in text and anywhere.search(text) is not None


class WordEncoder:
    """Encodes texts for a tokenizer that drops white space and marks the end of
    a word in its tokens (`</w>`).

    No token reaches across white space, so a word has the same ids wherever it
    stands, and those of many texts are worked out once for each distinct word.
    Words in Latin letters go through `tiktoken`, with a zero byte for each end of
    word; all others go through `tokenizers`.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        special = {token.content for token in self._tokenizer.get_added_tokens_decoder().values()}
        self._has_special = _finder_of_special(special)
        vocabulary = self._tokenizer.get_vocab()
        ranks = _ranks({token: i for token, i in vocabulary.items() if token not in special})
        self._merges = tiktoken.Encoding(
            "words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={}
        )
        self._line_end = ranks[b"\n"]

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of_words(self, words: pa.Array) -> tuple[pa.LargeListArray, np.ndarray]:
        """Lists of ids, and the place of each word's list among them."""
        foreign = pc.match_substring_regex(words, _FOREIGN).to_numpy(zero_copy_only=False)
        latin = words.filter(pa.array(~foreign))
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(latin)], latin), "\n")[0].as_py()
        lines += "\n" * (len(latin) > 0)
        ids = self._merges.encode_to_numpy(_UNITS.sub("\\g<0>\0", lines.lower()))
        ends = np.flatnonzero(ids == self._line_end)
        others = self._library(words.filter(pa.array(foreign)).to_pylist())
        sizes = np.concatenate([np.diff(ends, prepend=-1) - 1, np.array([len(o) for o in others], np.int64)])
        ids = np.concatenate([np.delete(ids, ends), np.array([*itertools.chain(*others)], np.uint32)])
        place = np.empty(len(words), np.int64)
        place[np.argsort(foreign, kind="stable")] = np.arange(len(words))
        return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), ids), place

    def encode_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; the more texts at once, the less work for each."""
        texts = [text or "" for text in texts]
        whole = {i: self._library([text])[0] for i, text in enumerate(texts) if self._has_special(text)}
        rest = pa.array(["" if i in whole else text for i, text in enumerate(texts)], pa.string())
        words = pc.ascii_split_whitespace(rest)
        coded = words.values.dictionary_encode()
        lists, place = self._ids_of_words(coded.dictionary)
        found = lists.take(pa.array(place[coded.indices.to_numpy()]))
        ends = found.offsets.to_numpy()[words.offsets.to_numpy()]
        encoded = np.split(found.values.to_numpy(), ends[1:-1])
        for i, ids in whole.items():
            encoded[i] = np.array(ids, np.uint32)
        return encoded

    def __call__(self, text: str | None) -> np.ndarray:
        return self.encode_all([text])[0]


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a file whose tokens mark the ends of words."""
    return WordEncoder(tokenizer_file)


@functools.lru_cache(maxsize=1)
def byte_encoder(tokenizer_file: str) -> Callable[[str | None], np.ndarray]:
    """The worker's encoder for a byte-level BPE file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"] for token in spec["added_tokens"]}
    ranks = _ranks({token: i for token, i in spec["model"]["vocab"].items() if token not in special})
    encoding = tiktoken.Encoding(
        "byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    has_special = _finder_of_special(special)

    @functools.cache
    def library() -> Tokenizer:
        return Tokenizer.from_file(tokenizer_file)

    def encode(text: str | None) -> np.ndarray:
        text = text or ""
        if has_special(text):
            return np.array(library().encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(encoding.encode_ordinary(text), np.uint32)

    return encode
