"""Matching the tokens of a byte-level BPE (A) and a SentencePiece model (B) by their bytes, inside a task."""

import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cvelake.llm.arrays import (
    to_list_array,
    to_string_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    row_sums,
)
from cvelake.llm.encoding import (
    WordEncodingCache,
    build_byte_alphabet,
    supports_word_splitting,
    make_encode_fn,
    load_tokenizer,
    find_safe_split_points,
)

_SPACE_MARKER = "▁"
_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3
# A worker remembers the links of recent words, as two numbers each, in some 100 MB.
_MAX_CACHED_VALUES = 24_000_000


class TokenLinks(NamedTuple):
    """The overlapping tokens `a[i]` and `b[i]` in text order, and which of the two `ends` where the overlap does.

    They are listed once per distinct word: word `w` has those from `offsets[w]` on. Text `t` consists of
    the words `codes[text_offsets[t]:text_offsets[t + 1]]`.
    """

    a: np.ndarray
    b: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    text_offsets: np.ndarray

    @property
    def pairs(self) -> np.ndarray:
        """Both ids of each link in one number."""
        return self.a.astype(np.int64) << 32 | self.b

    @property
    def is_one_to_one(self) -> np.ndarray:
        closes = self.ends == _BOTH_END
        return closes & np.append(True, closes)[:-1]

    @property
    def occurrences(self) -> np.ndarray:
        """How often each link stands in the texts."""
        return np.repeat(
            np.bincount(self.codes, minlength=len(self.offsets) - 1),
            np.diff(self.offsets),
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """A value of each link, summed over each text."""
        return row_sums(
            np.add.reduceat(values, self.offsets[:-1], dtype=np.int64)[self.codes],
            self.text_offsets,
        )

    def sizes(self) -> dict[str, np.ndarray]:
        marks = dict(n_a=_A_ENDS, n_b=_B_ENDS, n_groups=_BOTH_END, n_links=0)
        return {
            name: self.per_text(self.ends & mark == mark)
            for name, mark in marks.items()
        }

    def pairs_per_text(self, is_wanted: np.ndarray) -> pa.ListArray:
        """The `pairs` of the wanted links, listed for each text."""
        by_word = to_list_array(
            self.pairs[is_wanted], lengths_to_offsets(is_wanted)[self.offsets]
        )
        return to_list_array(
            by_word.take(self.codes).flatten(),
            lengths_to_offsets(self.per_text(is_wanted)),
        )


class TokenizerPair:
    """Both tokenizers, and `twins`: for each A id the B id with the same bytes, or -1."""

    def __init__(self, a_file: bytes, b_file: bytes):
        definition = json.loads(a_file)
        tokenizer = load_tokenizer(a_file)
        tokenizer.encode_special_tokens = True
        self._pieces = SentencePieceProcessor(model_proto=b_file)
        a_bytes = _vocabulary_bytes(definition["model"]["vocab"])
        b_bytes = _sentencepiece_bytes(self._pieces)
        # A byte piece comes before the ordinary piece with the same bytes, which is the one that B uses.
        b_id_of = {spelling: index for index, spelling in enumerate(b_bytes)}
        self.twins = np.array(
            [b_id_of.get(spelling, -1) for spelling in a_bytes], np.int32
        )
        self._spellings = [
            pa.array(spellings, pa.large_binary()) for spellings in (a_bytes, b_bytes)
        ]

        keeps_spaces = (
            b"".join(b_bytes[index] for index in self._pieces.encode(" a  b "))
            == b"  a  b "
        )
        self._by_words = (
            supports_word_splitting(definition)
            and keeps_spaces
            and not any(re.search(b"[^ ] ", one) for one in b_bytes)
        )
        self._encoders = [
            make_encode_fn(tokenizer, self._by_words),
            self._encode_pieces,
        ]
        self._linked = (
            WordEncodingCache(self._link_words, _MAX_CACHED_VALUES)
            if self._by_words
            else self._link_words
        )
        self._width = max(len(a_bytes), len(b_bytes))
        self._labels = pa.array(
            [f"{index}{mark}" for mark in ",|;" for index in range(self._width)],
            pa.large_string(),
        )

    def link(self, texts: pa.Array) -> TokenLinks:
        """The links of a space and each text. An empty text has no words, nor has one whose tokens spell another."""
        words, codes, text_offsets = self._words(texts)
        numbers, offsets = flatten_lists(self._linked(words))
        is_linked = np.diff(offsets) > 0
        has_tokens = (row_sums(~is_linked[codes], text_offsets) == 0) & (
            np.diff(flatten_bytes(texts)[1]) > 0
        )
        lengths = np.diff(text_offsets)
        kept_codes = (np.cumsum(is_linked) - 1)[codes[np.repeat(has_tokens, lengths)]]
        a = numbers[::2]
        b = numbers[1::2] >> 2
        ends = (numbers[1::2] & _BOTH_END).astype(np.uint8)
        return TokenLinks(
            a,
            b,
            ends,
            offsets[np.append(is_linked, True)] // 2,
            kept_codes,
            lengths_to_offsets(lengths * has_tokens),
        )

    def groups(self, links: TokenLinks) -> pa.Array:
        """Each text's groups in order, written like `a1,a2|b1;a3|b2,b3`."""
        a_lasts = np.flatnonzero(links.ends & _A_ENDS > 0)
        b_lasts = np.flatnonzero(links.ends & _B_ENDS > 0)
        a_closes = links.ends[a_lasts] == _BOTH_END
        b_closes = links.ends[b_lasts] == _BOTH_END
        a_sizes, b_sizes = (
            np.diff(np.flatnonzero(closes), prepend=-1)
            for closes in (a_closes, b_closes)
        )
        is_b = np.repeat(
            np.tile([False, True], len(a_sizes)),
            np.column_stack([a_sizes, b_sizes]).ravel(),
        )
        labels = np.empty(len(is_b), np.int32)
        labels[np.flatnonzero(~is_b)] = links.a[a_lasts] + a_closes * np.int32(
            self._width
        )
        labels[np.flatnonzero(is_b)] = links.b[b_lasts] + b_closes * np.int32(
            2 * self._width
        )
        word_offsets = np.searchsorted(a_lasts, links.offsets) + np.searchsorted(
            b_lasts, links.offsets
        )
        by_word = _concat_by_offsets(self._labels.take(labels), word_offsets)
        return pc.ascii_rtrim(
            _concat_by_offsets(by_word.take(links.codes), links.text_offsets), ";"
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Cut where a run of spaces begins, if both tokenizers always end a token there."""
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        cuts = find_safe_split_points(data, offsets) if self._by_words else offsets
        cuts = cuts[np.append(data[cuts[:-1]] == ord(" "), True)]
        coded = pc.dictionary_encode(to_string_array(data, cuts))
        return (
            coded.dictionary,
            coded.indices.to_numpy(),
            np.searchsorted(cuts, offsets),
        )

    def _link_words(self, words: pa.Array) -> pa.ListArray:
        """For each link of a word its A id, then its B id with the two bits of `ends`. A misspelt word has none."""
        ids = [encode(words) for encode in self._encoders]
        a_spells, b_spells = (
            _tokens_match_words(spellings, lists, words)
            for spellings, lists in zip(self._spellings, ids)
        )
        is_spelt = a_spells & b_spells
        a, b, ends, offsets = self._overlaps(*(lists.filter(is_spelt) for lists in ids))
        return to_list_array(
            np.column_stack([a, b << 2 | ends]).ravel(),
            2 * offsets[lengths_to_offsets(is_spelt)],
        )

    def _encode_pieces(self, words: pa.Array) -> pa.ListArray:
        """B puts back the leading space, except in front of nothing."""
        lone_space = [self._pieces.piece_to_id(_SPACE_MARKER)]
        encoded = (
            self._pieces.encode([word[1:] for word in words.to_pylist()], num_threads=1)
            if len(words)
            else []
        )
        return pa.array([ids or lone_space for ids in encoded], pa.list_(pa.int32()))

    def _overlaps(self, a_lists: pa.Array, b_lists: pa.Array) -> tuple[np.ndarray, ...]:
        """Between two neighbouring token ends of either side, exactly one A token overlaps one B token."""
        (a, word_starts), (b, _) = flatten_lists(a_lists), flatten_lists(b_lists)
        a_ends, b_ends = (
            lengths_to_offsets(np.diff(flatten_bytes(some)[1])[ids])
            for some, ids in zip(self._spellings, (a, b))
        )
        marks = np.zeros(a_ends[-1] + 1, np.uint8)
        marks[a_ends[1:]] |= _A_ENDS
        marks[b_ends[1:]] |= _B_ENDS
        places = np.flatnonzero(marks)
        ends = marks[places]
        a_links = a[lengths_to_offsets(ends & _A_ENDS > 0)[:-1]]
        b_links = b[lengths_to_offsets(ends & _B_ENDS > 0)[:-1]]
        return (
            a_links,
            b_links,
            ends,
            np.searchsorted(places, a_ends[word_starts], side="right"),
        )


def _vocabulary_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    byte_of = build_byte_alphabet()
    spelling = {
        index: entry.translate(byte_of).encode("latin-1", "replace")
        for entry, index in vocabulary.items()
    }
    return [spelling.get(index, b"") for index in range(max(spelling) + 1)]


def _sentencepiece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    return [
        (
            bytes.fromhex(piece[3:5])
            if pieces.is_byte(index)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for index, piece in enumerate(map(pieces.id_to_piece, range(len(pieces))))
    ]


def _concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    data, part_offsets = flatten_bytes(parts)
    return to_string_array(data, part_offsets[offsets], parts.type)


def _tokens_match_words(
    spellings: pa.Array, id_lists: pa.Array, words: pa.Array
) -> np.ndarray:
    """Whether the tokens of each word have just its bytes."""
    ids, offsets = flatten_lists(id_lists)
    return pc.equal(
        _concat_by_offsets(spellings.take(ids), offsets), words.cast(spellings.type)
    ).to_numpy(zero_copy_only=False)
