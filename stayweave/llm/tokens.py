"""Encode documents as SentencePiece token ids and decode them, without a shuffle.

The model file is read on the driver and serialised with the tasks. Each Python worker compiles it
once. Token ids match those of the SentencePiece library, without BOS and EOS tokens.
"""

import os
from functools import lru_cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayweave.llm.batches import apply_arrow_udf, apply_text_udf, build_struct_array
from stayweave.llm.transducer import Transducer

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word is encoded once per chunk, so larger chunks save more work.
_CHUNK_BYTES = 2**21


def encode(
    documents: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Tokenize each text in full and add ``token_ids`` and ``n_tokens`` columns.

    With ``verify``, also add ``round_trip``: whether the ids decode to the original text. It is false
    only when normalisation is lossy, due to a character rule or a literal U+2581 (the space marker). The
    model defaults to ``DEFAULT_MODEL`` in the directory set by the TOKENIZER_DIR environment variable.

    Null text gives null ids and empty text an empty array; both have 0 tokens and pass the round trip.
    Duplicate rows are kept, columns with these names are overwritten, and empty input gives empty output.
    """
    model = _read_model(model_path)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = _compile_model(model).encode(texts)
        fields = {
            "token_ids": ids,
            "n_tokens": ids.value_lengths().fill_null(0).cast(pa.int64()),
        }
        if verify:
            fields["round_trip"] = pc.equal(
                _compile_model(model).decode(ids), texts
            ).fill_null(True)
        return build_struct_array(**fields)

    schema = {"token_ids": "array<int>", "n_tokens": "bigint"} | (
        {"round_trip": "boolean"} if verify else {}
    )
    result = apply_text_udf(
        encode_batch,
        ", ".join(map(" ".join, schema.items())),
        "text",
        piece_bytes=_CHUNK_BYTES,
    )
    temp_column = f"encoded_{uuid4().hex}"
    fields = {field: F.col(temp_column)[field] for field in schema}
    return (
        documents.withColumn(temp_column, result).withColumns(fields).drop(temp_column)
    )


def decode(sequences: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column, overwriting it if present.

    A null array gives null text. Control and null ids are skipped; an out-of-range id raises an error.
    """
    model = _read_model(model_path)
    text = apply_arrow_udf(
        lambda ids: _compile_model(model).decode(ids), "string", "token_ids"
    )
    return sequences.withColumn("text", text)


@lru_cache(maxsize=2)
def _compile_model(model: bytes) -> Transducer:
    return Transducer(model)


def _read_model(path: str | None) -> bytes:
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    _compile_model(
        model
    )  # Fail fast on the driver if the model is invalid, rather than in every task.
    return model
