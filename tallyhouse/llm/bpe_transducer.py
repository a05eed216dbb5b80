"""Streaming byte-level byte-pair encoding (BPE) transducer and incremental decoder.

Each stage consumes a stream of chunks and buffers only what later input could still change, so memory usage is
independent of both text length and word length. For a proof that bounded lookahead is sufficient, see Berglund and
van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import codecs
import json
import re
import sys
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, groupby, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

# Pre-tokenization regex that splits text into pieces before merging; L, N and S are letters, numbers and whitespace.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_MAX_CONTRACTION_LENGTH = 3
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")
# Bytes that represent themselves in a vocabulary file; the rest map, in order, to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

_MAX_CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 32


def compute_lookahead_bound(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    Future input can only affect earlier tokens through a chain of merges of increasing rank, each of which may consume
    the token to the left of the unstable suffix. ``max_span`` holds the length of the longest such suffix per token.
    """
    max_span = Counter()
    for left, right in merges:
        max_span[left] = max_span[left + right] = max(
            max_span[left], len(left) + max_span[right]
        )
    return max(max_span.values(), default=0)


def _compile_pretokenizer_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Compile a BMP-only pattern, whose character classes use fast bitmaps, and a full Unicode pattern.

    The character classes come from the ``tokenizers`` library itself because they vary between Unicode versions.
    """
    classes = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
    ranges_by_class = {name: [] for name in classes}
    for plane_start in range(0, sys.maxunicode, 1 << 16):
        plane = (
            "".join(map(chr, range(plane_start, plane_start + (1 << 16))))
            .encode(errors="ignore")
            .decode()
        )
        for name, class_pattern in classes.items():
            members = normalizers.Replace(
                Regex(f"[^{class_pattern}]+"), ""
            ).normalize_str(plane)
            runs = (
                list(run)
                for _, run in groupby(
                    enumerate(members), lambda member: ord(member[1]) - member[0]
                )
            )
            ranges_by_class[name].append(
                "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
            )
    bmp = _PRETOKENIZER_TEMPLATE.format_map(
        {name: planes[0] for name, planes in ranges_by_class.items()}
    )
    full = _PRETOKENIZER_TEMPLATE.format_map(
        {name: "".join(planes) for name, planes in ranges_by_class.items()}
    )
    return re.compile(bmp), re.compile(full)


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ["single_word", "lstrip", "rstrip"]
        ),
    ]
    settings = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return settings == ("BPE", "ByteLevel", True) and not any(unsupported_options)


class Transducer:
    """Streaming encoder and decoder for a byte-level BPE tokenizer file in the ``tokenizers`` format."""

    def __init__(self, tokenizer_file: str):
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer."
            )
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_map = dict(enumerate(non_printable, 256))
        vocab = spec["model"]["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]

        self._bytes_of = {
            id_: token.translate(byte_map).encode("latin-1", "replace")
            for token, id_ in vocab.items()
        }
        byte_to_id = {
            data[0]: id_ for id_, data in self._bytes_of.items() if len(data) == 1
        }
        self._id_of_byte = [byte_to_id[byte] for byte in range(256)]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merged = [vocab[left + right] for left, right in pairs]
        self.lookahead = compute_lookahead_bound(
            (self._bytes_of[a], self._bytes_of[b]) for a, b in self._ranks
        )
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._bytes_of.update(
            {id_: content.encode() for content, id_ in self._specials.items()}
        )
        # The trailing empty entry is a sentinel for all out-of-vocabulary ids.
        self._spellings = pa.array(
            [self._bytes_of.get(id_, b"") for id_ in range(max(self._bytes_of) + 2)]
        )
        ranked_pairs = sorted(self._ranks, key=self._ranks.get)
        self._pair_keys = pa.array(
            [left << 32 | right for left, right in ranked_pairs], pa.int64()
        )
        self._pair_tokens = np.array(
            [self._merged[self._ranks[pair]] for pair in ranked_pairs], np.int32
        )
        self._basic_pattern, self._full_pattern = _compile_pretokenizer_patterns()
        self._cache: dict[str, bytes] = {}

    def expect(self, words: str) -> None:
        """Warm the bounded cache with the pieces of words about to be encoded. This does not affect the output ids.

        Merging pieces in a vectorized batch is much faster than merging them one at a time.
        """
        pieces = set(self._pieces(words))
        if (
            len(self._cache) + len(uncached := pieces.difference(self._cache))
            > _MAX_CACHED_PIECES
        ):
            self._cache.clear()
            uncached = pieces
        cacheable = (
            piece for piece in uncached if len(piece) <= _MAX_CACHED_PIECE_LENGTH
        )
        self._cache.update(self._merge_together(islice(cacheable, _MAX_CACHED_PIECES)))

    def encode(self, chunks: Iterable[str]) -> Iterator[array]:
        """Encode a stream of text chunks, yielding token ids as soon as further input cannot change them."""
        remainder, pending_bytes = "", b""
        for text, special_ids in self._between_specials(chunks):
            pieces, partial_piece, remainder = self._settled_pieces(
                remainder + text, final=special_ids is not None
            )
            ids = array("i")
            if pending_bytes and pieces:
                ids.extend(self._merge(pending_bytes + pieces.pop(0).encode()))
                pending_bytes = b""
            get_cached = self._cache.get
            ids.frombytes(
                b"".join(
                    [get_cached(piece) or self._packed_ids(piece) for piece in pieces]
                )
            )
            if partial_piece:
                stable_ids, pending_bytes = self._stable_tokens(
                    pending_bytes + partial_piece.encode()
                )
                ids.extend(stable_ids)
            ids.extend(special_ids or [])
            yield ids

    def decode(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode a stream of token id chunks, skipping unknown ids and replacing invalid UTF-8 with U+FFFD.

        The only state carried between chunks is an incomplete UTF-8 sequence of at most three bytes.
        """
        pending_bytes = b""
        for ids in chunks:
            indices = np.minimum(
                np.asarray(ids, np.int64).view(np.uint64), len(self._spellings) - 1
            )
            data = (
                pending_bytes + self._spellings.take(indices).buffers()[2].to_pybytes()
            )
            text, consumed = codecs.utf_8_decode(data, "replace", False)
            pending_bytes = data[consumed:]
            yield text
        yield pending_bytes.decode(errors="replace")

    def _between_specials(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, list[int] | None]]:
        """Split on special tokens, yielding ``(text, [id])``; the ids are None if text may continue, [] at the end."""
        longest_first = sorted(self._specials, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        lookahead = max(map(len, self._specials), default=1) - 1
        buffer = ""
        for chunk, next_chunk in pairwise(chain(chunks, [None])):
            text, consumed = buffer + chunk, 0
            # Any special token that starts before this offset is fully contained in the text.
            safe_end = (
                len(text) if next_chunk is None else max(len(text) - lookahead, 0)
            )
            for match in special_pattern.finditer(text):
                if match.start() < safe_end:
                    yield text[consumed : match.start()], [self._specials[match[0]]]
                    consumed = match.end()
            yield text[consumed:safe_end], [] if next_chunk is None else None
            buffer = text[max(consumed, safe_end) :]

    def _pieces(self, text: str) -> list[str]:
        return (
            self._full_pattern if _NON_BMP_CHAR.search(text) else self._basic_pattern
        ).findall(text)

    def _settled_pieces(self, text: str, final: bool) -> tuple[list[str], str, str]:
        """Split text into complete pieces, the stable prefix of an incomplete piece, and a remainder to re-split."""
        pieces = self._pieces(text)
        if final or not pieces:
            return pieces, "", ""
        last = pieces.pop()
        if len(last) > _MAX_CONTRACTION_LENGTH:
            # A match resumed from the last two characters of a run ends where a match of the whole run would.
            return pieces, last[:-2], last[-2:]
        if pieces[-1:] == ["'"]:
            last = pieces.pop() + last
        return pieces, "", last

    def _stable_tokens(self, data: bytes) -> tuple[list[int], bytes]:
        """Return the tokens of an incomplete piece that have enough lookahead to be final, and the remaining bytes."""
        ids, num_pending = self._merge(data), 0
        while ids and num_pending < self.lookahead:
            num_pending += len(self._bytes_of[ids.pop()])
        return ids, data[len(data) - num_pending :]

    def _packed_ids(self, piece: str) -> bytes:
        packed = array("i", self._merge(piece.encode())).tobytes()
        if len(self._cache) == _MAX_CACHED_PIECES:
            self._cache.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self._cache[piece] = packed
        return packed

    def _merge(self, data: bytes) -> list[int]:
        """Apply BPE merges to ``data``, lowest rank first, breaking ties by leftmost position."""
        get_rank, end = self._ranks.get, len(data)
        # The trailing None is the sentinel for both ends of the linked list; None also marks merged-away tokens.
        tokens = [*map(self._id_of_byte.__getitem__, data), None]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(tokens)))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            removed_pos = next_pos[pos]
            if get_rank((tokens[pos], tokens[removed_pos])) != rank:
                continue
            token = tokens[pos] = self._merged[rank]
            tokens[removed_pos] = None
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((tokens[left], token))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((token, tokens[right]))) is not None:
                heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]

    def _merge_together(self, pieces: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each piece with its packed token ids, using a vectorized equivalent of :meth:`_merge`.

        Pieces with the same token count form the rows of a matrix. Each iteration merges one pair in every row that
        has a mergeable pair, then batches those rows with the pieces that are one byte shorter.
        """
        pieces_by_width = defaultdict(list)
        for piece in pieces:
            pieces_by_width[len(piece.encode())].append(piece)
        byte_to_id = np.array(self._id_of_byte, np.int32)
        no_rank = len(self._pair_keys)
        active_pieces = np.empty(0, object)
        tokens = np.empty(0, np.int32)
        for width in range(max(pieces_by_width, default=0), 0, -1):
            active_pieces = np.append(
                active_pieces, np.array(pieces_by_width[width], object)
            )
            data = np.frombuffer("".join(pieces_by_width[width]).encode(), np.uint8)
            tokens = np.append(tokens, byte_to_id[data]).reshape(-1, width)
            keys = tokens[:, :-1].astype(np.int64) << 32 | tokens[:, 1:]
            ranks = np.full(tokens.shape, no_rank, np.int32)
            ranks[:, :-1] = (
                pc.index_in(keys.ravel(), self._pair_keys)
                .fill_null(no_rank)
                .to_numpy()
                .reshape(keys.shape)
            )
            min_ranks = ranks.min(axis=1)
            done = min_ranks == no_rank
            yield from zip(
                active_pieces[done],
                tokens[done].view(f"V{tokens.itemsize * width}").ravel().tolist(),
            )
            active_pieces = active_pieces[~done]
            tokens = tokens[~done].ravel()
            positions = np.arange(len(active_pieces)) * width + ranks[~done].argmin(
                axis=1
            )
            tokens[positions] = self._pair_tokens[min_ranks[~done]]
            tokens = np.delete(tokens, positions + 1)
