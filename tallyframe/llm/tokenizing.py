"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.functions.columns import column
from tallyframe.llm.batches import expand_ranges, group_into_lists, map_texts
from tallyframe.llm.columns import text_of, with_fields
from tallyframe.llm.words import WordCache, from_byte_buffers

_IDS = pa.list_(pa.uint32())
_PIECE = pa.struct(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)
_SPACING_PROBE = " It's  two\twords,\n\nthen 12 3 . more "


@lru_cache(maxsize=1)
def _get_encoder(
    tokenizer_json: str,
) -> Callable[[pa.Array], tuple[pa.ListArray, np.ndarray]]:
    """Return an encoder that produces lists of token ids and each text's offset into those lists.

    The encoder is cached per worker across tasks. If the tokenizer splits on whitespace and
    discards it, each distinct word only needs to be encoded once.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if encode([_SPACING_PROBE]) == [sum(encode(_SPACING_PROBE.split()), [])]:
        return WordCache(encode, _IDS).lookup
    return lambda texts: (
        pa.array(encode(texts.to_pylist()), _IDS),
        np.arange(len(texts) + 1),
    )


def _tokenize_into_pieces(
    tokenizer_json: str, max_tokens: int, eos_id: int, texts: pa.Array
) -> pa.Array:
    id_lists, offsets = _get_encoder(tokenizer_json)(texts)
    offsets = id_lists.offsets.to_numpy()[offsets].astype(np.int64)
    ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    token_counts = np.diff(offsets) + 1
    text_indices, piece_indices = expand_ranges(
        np.zeros_like(token_counts), -(-token_counts // max_tokens)
    )
    starts = piece_indices * max_tokens
    lengths = np.minimum(token_counts[text_indices] - starts, max_tokens)
    packed_ids = from_byte_buffers(ids, ids.itemsize * np.r_[0, np.cumsum(lengths)])
    fields = [piece_indices.astype(np.int32), starts, lengths, packed_ids]
    return group_into_lists(
        pa.StructArray.from_arrays(fields, type=_PIECE), text_indices, len(texts)
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int,
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece, replacing the text with ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded with the ``tokenizers`` file, without special tokens, and ``eos_id`` is
    appended. Only documents longer than ``max_tokens`` are split, into full-length pieces plus any
    remainder. ``start`` is the piece's token offset in the document, and ``ids`` holds
    little-endian unsigned 32-bit integers.

    Null or empty text encodes to just ``eos_id``. Texts are never truncated, and duplicate rows
    each produce their own pieces. The file is read on the driver, so executors don't need it.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for at least one token")
    tokenize = partial(
        _tokenize_into_pieces,
        Path(tokenizer_path).read_text("utf-8"),
        max_tokens,
        eos_id,
    )
    pieces = map_texts(tokenize, pa.list_(_PIECE), text_of(text_column))
    tokenized = docs.withColumn(text_column, pieces)
    return with_fields(tokenized, F.explode(column(text_column))).drop(text_column)
