"""Byte-level BPE encoding and decoding. Each task streams its own partition, with no shuffle.

``tokenizer_file`` is a local file in the format of the ``tokenizers`` library. It is read once on the driver, and its
lookup tables are serialized with the tasks.
"""

from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import SLICE_BYTES, add_columns, split_words, iter_strings
from tallyhouse.llm.bpe_transducer import Transducer

_CHUNK_LENGTH = 1 << 14


def _iter_chunks(items: Sequence) -> Iterator[Sequence]:
    return (
        items[start : start + _CHUNK_LENGTH]
        for start in range(0, len(items), _CHUNK_LENGTH)
    )


def _encode_batch(transducer: Transducer, texts: pa.Array) -> pa.ListArray:
    if texts.nbytes <= SLICE_BYTES:
        words = (
            split_words(texts)[0]
            .unique()
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        transducer.expect(b" ".join(words).decode(errors="replace"))
    ids, offsets = array("i"), [0]
    for text in iter_strings(texts):
        for chunk_ids in transducer.encode(_iter_chunks(text)):
            ids.extend(chunk_ids)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(offsets, np.asarray(ids))


def _decode_batch(transducer: Transducer, id_lists: pa.ListArray) -> list[str]:
    rows = (
        ids.values.drop_null().to_numpy() if ids.is_valid else [] for ids in id_lists
    )
    return ["".join(transducer.decode(_iter_chunks(ids))) for ids in rows]


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without truncation, padding or added special tokens.

    A special token that appears literally in the text maps to its own id. Null or empty text yields an empty array.
    Rows are encoded independently, so duplicates are preserved; other columns pass through, including nulls.
    """
    transducer = Transducer(tokenizer_file)
    return add_columns(
        docs,
        ["text"],
        lambda texts: [_encode_batch(transducer, texts)],
        "token_ids array<int>",
        ["text"],
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``, including special tokens.

    Null and unknown ids are skipped, a null array decodes to '', and invalid UTF-8 is replaced with U+FFFD.
    """
    transducer = Transducer(tokenizer_file)
    return add_columns(
        df,
        ["token_ids"],
        lambda ids: [_decode_batch(transducer, ids)],
        "text string",
        ["token_ids"],
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode in a single pass, replacing ``text`` with ``token_ids`` and ``decoded``."""
    transducer = Transducer(tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = _encode_batch(transducer, texts)
        return [ids, _decode_batch(transducer, ids)]

    return add_columns(
        docs,
        ["text"],
        encode_and_decode,
        "token_ids array<int>, decoded string",
        ["text"],
    )
