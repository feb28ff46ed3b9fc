"""Encode and decode a corpus with the streaming transducers. Neither operation requires a shuffle."""

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.frames import map_bytes, expand_struct
from riskweave.llm.transducer import Decoder, Encoder, Vocabulary
from riskweave.storage.files import Files

CHUNK_LENGTH = 1 << 16
ID_BYTES = 4


def read_vocabulary(
    spark: SparkSession, filename: str, directory: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The vocabulary tables are shipped with the tasks, so executors do not need the file. A path without a URI scheme
    is local to the machine that submits the job.
    """
    directory = directory or os.environ["TOKENIZER_DIR"]
    uri = directory if ":/" in directory else f"file:{os.path.abspath(directory)}"
    return Vocabulary(Files(spark).read_json(f"{uri}/{filename}"))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text``, adding ``token_ids`` (little-endian uint32 values) and ``n_tokens``.

    The ids match the tokenizers library without added special tokens; a special token's string in a text is encoded
    as that token. ``round_trip`` also adds the ``decoded`` column of :func:`decode` in the same pass.

    A null or empty text has no tokens, and invalid UTF-8 bytes are replaced with U+FFFD. Rows are processed
    independently, so duplicates are preserved, other columns pass through, and empty input returns an empty result.
    """

    def make_encode_fn() -> Callable[[bytes], tuple]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def encode_text(text: bytes) -> tuple:
            token_ids = b"".join(
                _transduce_in_chunks(encoder, text.decode(errors="replace"))
            )
            return (
                (token_ids, "".join(_transduce_in_chunks(decoder, token_ids)))
                if round_trip
                else (token_ids,)
            )

        return encode_text

    fields = {"token_ids": pa.binary()} | (
        {"decoded": pa.string()} if round_trip else {}
    )
    encoded = expand_struct(docs, map_bytes("text", make_encode_fn, pa.struct(fields)))
    return encoded.withColumn(
        "n_tokens", (F.length("token_ids") / ID_BYTES).cast("long")
    )


def decode(df: DataFrame, vocabulary: Vocabulary, readable: bool = False) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column with :class:`Decoder`. Null is treated as empty."""

    def make_decode_fn() -> Callable[[bytes], str]:
        decoder = Decoder(vocabulary, readable)
        return lambda token_ids: "".join(_transduce_in_chunks(decoder, token_ids))

    return df.withColumn("decoded", map_bytes("token_ids", make_decode_fn, pa.string()))


def _transduce_in_chunks(transducer: Encoder | Decoder, value: str | bytes) -> list:
    *chunk_starts, last_start = range(0, len(value) + 1, CHUNK_LENGTH)
    outputs = [
        transducer.feed(value[start : start + CHUNK_LENGTH]) for start in chunk_starts
    ]
    return [*outputs, transducer.finish(value[last_start:])]
