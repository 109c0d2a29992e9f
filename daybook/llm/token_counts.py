"""Count tokens per text without retaining the tokens."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daybook.llm.batches import add_columns, sizes_to_offsets
from daybook.llm.frames import clean_text_column
from daybook.llm.pieces import (
    TOKENIZER_BATCH_BYTES,
    PieceCache,
    split_texts,
    find_safe_delimiters,
)

_TokenCounter = Callable[[list[str]], pa.Array]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    batch_bytes: int = TOKENIZER_BATCH_BYTES,
) -> DataFrame:
    """Add ``n_tokens`` and ``n_bytes`` (UTF-8), computed over the full text without a shuffle.

    ``tokenizer_path`` is a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model``.
    No special tokens are added, and truncation and padding are disabled. Special-token strings
    within a text follow the library's default handling.

    Texts are split at boundaries that no token can span and processed in batches of
    ``batch_bytes``, so memory use does not scale with the longest text. Only distinct pieces are
    encoded, and only their token counts are cached. If the tokenizer has no such boundaries, texts
    are encoded unsplit.

    Null and empty texts have zero bytes and tokens. Duplicate rows are counted independently, and
    empty input produces empty output.
    """
    load_counter = (
        _load_sentencepiece_counter
        if str(tokenizer_path).endswith(".model")
        else _load_json_counter
    )
    model_file = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[list]:
        counter, delimiters = load_counter(model_file.value)
        cached_counter = PieceCache(counter)
        for texts in batches:
            totals = np.zeros(len(texts), np.int64)
            for pieces, offsets in split_texts(texts, delimiters, batch_bytes):
                totals += np.diff(
                    sizes_to_offsets(cached_counter(pieces).to_numpy())[offsets]
                )
            yield [totals]

    counts_df = add_columns(
        docs, clean_text_column(text), "n_tokens long", count_batch_tokens, batch_bytes
    )
    return counts_df.withColumn(
        "n_bytes", octet_length(clean_text_column(text)).cast("long")
    )


def _load_json_counter(model_file: bytes) -> tuple[_TokenCounter, bytes]:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_piece_tokens(pieces: list[str]) -> pa.Array:
        encoded = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return pa.array(map(len, encoded), pa.int32())

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return count_piece_tokens, find_safe_delimiters(
        lambda s: tokenizer.encode(s, add_special_tokens=False).ids, added_tokens
    )


def _load_sentencepiece_counter(model_file: bytes) -> tuple[_TokenCounter, bytes]:
    tokenizer = SentencePieceProcessor(model_proto=model_file)

    def count_piece_tokens(pieces: list[str]) -> pa.Array:
        return pa.array(map(len, tokenizer.encode(pieces, num_threads=1)), pa.int32())

    return count_piece_tokens, find_safe_delimiters(tokenizer.encode, [])
