"""Reduce tokenizer output to SHA-256 digests.

Spark evaluates chained UDFs in the same worker. Tokenizer output, which is several times larger than the text, is
therefore hashed where it is produced and never transferred.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factorloom.llm.arrays import counts_to_offsets
from factorloom.llm.frames import with_arrow_column
from factorloom.llm.pieces import PieceModel

_ROUND_TRIP_TYPE = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string, n_source_bytes: long>"


def with_hashed_field(df: DataFrame, column: str, field: str) -> DataFrame:
    """Replace a string field of a struct column with its SHA-256 hex digest."""

    def hash_field(values: pa.StructArray) -> pa.StructArray:
        fields = dict(zip(values.type.names, values.flatten(), strict=True)) | {
            field: _sha256(values.field(field))
        }
        return pa.record_batch(fields).to_struct_array()

    return with_arrow_column(
        df, column, df.schema[column].dataType.simpleString(), hash_field, column
    )


def with_round_trip(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``round_trip`` summary of ``pieces``: token count, digests of ids and decoded text, source byte count."""

    def summarize_pieces(pieces: pa.StructArray) -> pa.StructArray:
        token_ids, starts, ends = pieces.flatten()
        token_counts = pc.list_value_length(token_ids).to_numpy().astype(np.int64)
        fields = {
            "n_tokens": token_counts,
            "ids_sha256": _sha256(
                pc.binary_join(token_ids.cast(pa.list_(pa.string())), ",")
            ),
            "decoded_sha256": _sha256(model.texts(token_ids)),
            "n_source_bytes": np.diff(
                counts_to_offsets(pc.subtract(ends.flatten(), starts.flatten()))[
                    counts_to_offsets(token_counts)
                ]
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return with_arrow_column(
        encoded_df, "round_trip", _ROUND_TRIP_TYPE, summarize_pieces, "pieces"
    )


def _sha256(texts: pa.Array) -> pa.StringArray:
    return pa.array(
        [hashlib.sha256(text.as_buffer()).hexdigest() for text in texts], pa.string()
    )
