"""Token ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator, Sequence
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lampworks.llm.storage import short_batches

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
_REMEMBERED_WORDS = 500_000

# A lower-case western word with the ASCII punctuation behind it; no digits, no apostrophe.
_PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _folded(text: str) -> str:
    """A western text in lower case, as the tokenizer would read it; others as they are.

    Fewer spellings are then to be remembered.  Special tokens are spelled in
    lower case, so a text that may name one stays as it is.
    """
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text if "<|" in text else text.lower()


_token_id = attrgetter("id")


class _Words(dict):
    """From a word (UTF-8) to its token ids (little-endian 32-bit), filled on first use."""

    def __init__(self, tokenizer):
        self._tokenizer, self._merge = tokenizer, tokenizer.model.tokenize
        letters = [chr(c) for c in (*range(97, 123), *range(223, 256)) if c != 247]
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = str.maketrans({c: spell(c)[0][0] for c in letters})

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():  # ASCII letters alone
            self[word] = codes = self._merged(word.decode())
            return codes
        text = word.decode()
        plain = _PLAIN_WORD.fullmatch(text.lower())
        if not plain:
            codes = _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
        elif plain[2]:
            codes = self[plain[1].encode()] + self[plain[2].encode()]
        elif plain[1] != text:
            codes = self[plain[1].encode()]
        else:
            codes = self._merged(text.translate(self._spelling))
        self[word] = codes
        return codes

    def _merged(self, letters: str) -> bytes:
        """One run of letters, which needs neither normalising nor splitting."""
        return _packed(tuple(map(_token_id, self._merge(letters))))


def _packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """A tokenizer that never joins across white space, with a memory for words.

    Most words of a text have been seen before, so each distinct word is
    tokenized once and texts are put together from the ids of their words.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._words = _Words(self._tokenizer)

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as little-endian 32-bit integers; null as empty."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._words = _Words(self._tokenizer)
        return b"".join(map(self._words.__getitem__, _folded(text or "").encode().split()))


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, length: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every text into pieces of at most ``length`` token ids.

    A text's ids end with ``END_OF_DOCUMENT``; null texts count as empty and
    give that id alone.  Returns the id column, ``piece`` (from 0), ``start``
    (ids before the piece), ``length`` and ``ids`` (unsigned 32-bit
    little-endian integers).  The tokenizer file lies in ``tokenizer_dir``, by
    default the folder that TOKENIZER_DIR names on each executor.
    """
    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
        end, size = _packed([END_OF_DOCUMENT]), 4 * length
        for frame in frames:
            for first in range(0, len(frame), 256):
                rows = []
                for key, text in frame.iloc[first:first + 256].itertuples(index=False):
                    ids = tokenizer.encode(text) + end
                    rows += [(key, at // size, at // 4, len(ids[at:at + size]) // 4, ids[at:at + size])
                             for at in range(0, len(ids), size)]
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])

    short_batches(docs)
    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInPandas(pieces, f"id {id_type}, piece int, start long, length long, ids binary")
            .withColumnRenamed("id", id_col))
