"""Encoding texts to token ids and decoding ids to text, as the tokenizers library does both."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.store import documents
from starling.llm.tokens import TokenEncoder, encoder, tokenizer_file


class TokenDecoder:
    """Text of token ids, special tokens included; a tokenizer without a decoder puts a space between tokens."""

    def __init__(self, tokens: TokenEncoder):
        self.library = tokens.library
        self.pieces = None
        if self.library.decoder is None:
            size = self.library.get_vocab_size(with_added_tokens=True)
            self.pieces = [self.library.id_to_token(i) or "" for i in range(size)]

    def decode(self, ids: np.ndarray) -> str:
        if self.pieces is None:
            return self.library.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.pieces.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, text and its token ids; a null or empty text has no ids, repeated rows stay repeated."""
    path = tokenizer_file(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts = encoder(path).encode(batch.column("text").to_pylist())
            found = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, found.cast(pa.list_(pa.int32()))], ["doc_id", "text", "ids"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(encode, "doc_id long, text string, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Number of ids, and digests of the ids and of the text decoded from them, per document.

    Ids are digested as little-endian unsigned 32-bit integers, the decoded text as UTF-8. A null
    text counts as empty; every input row gives one row.
    """
    path = tokenizer_file(tokenizer)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(path)
        decoder = TokenDecoder(tokens)
        for batch in batches:
            ids, starts = tokens.encode(batch.column("text").to_pylist())
            each = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(starts)),
                    pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in each], pa.string()),
                    pa.array([hashlib.sha256(decoder.decode(x).encode()).hexdigest() for x in each], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """`round_trip_digests` of the whole documents table."""
    return round_trip_digests(documents(spark, root))
