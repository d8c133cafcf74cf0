"""Byte-level BPE, applied to one pre-token at a time.

All operators pre-tokenize with the same regex, so their token counts agree for every code point. This also
handles whitespace runs that are too long for the encoder's built-in regex engine.
"""

from itertools import chain

import regex

from clicklens.llm.tables import PRE_TOKEN_PATTERN, byte_pair_encoding

PRE_TOKEN_REGEX = regex.compile(PRE_TOKEN_PATTERN)

_PRE_TOKEN_CACHE_SIZE = 2**18
_MAX_CACHED_LENGTH = 32


class _PreTokenCache(dict):
    """A bounded cache that maps each pre-token to ``summary`` applied to its token ids."""

    def __init__(self, rank_file: bytes, summary):
        self._encode = byte_pair_encoding(rank_file, pattern=r"(?s).+").encode_ordinary
        self._summary = summary

    def __missing__(self, pre_token: str):
        value = self._summary(self._encode(pre_token))
        if len(self) >= _PRE_TOKEN_CACHE_SIZE:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = value
        return value


class PreTokenCounts(_PreTokenCache):
    """A cache of the token count of each pre-token."""

    def __init__(self, rank_file: bytes):
        super().__init__(rank_file, len)


class BytePairEncoder(_PreTokenCache):
    def __init__(self, rank_file: bytes):
        super().__init__(rank_file, tuple)

    def encode(self, text: str) -> list[int]:
        return list(
            chain.from_iterable(map(self.__getitem__, PRE_TOKEN_REGEX.findall(text)))
        )
