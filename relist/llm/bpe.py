"""BPE encoding and decoding of a corpus, matching the output of the `tokenizers` library.

Words are tokenized by greedy longest match, and all adjacent token pairs are validated in bulk.
Only words that fail fall back to iterative merging; see `relist.llm.merges`. No shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relist.llm.arrays import TextArray, sizes_to_offsets, to_list_array
from relist.llm.batches import broadcast_object, apply_kernel
from relist.llm.frames import Corpus
from relist.llm.tokenizer import Tokenizer

ID_BYTES = 4


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    packed: bool = False,
    and_decode: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add `token_ids` and `n_tokens`, without adding special tokens, truncating or padding.

    The ids are an array of ints or, if `packed`, a binary value of little-endian 32-bit integers.
    Special tokens that appear literally in the text are encoded as their ids. `and_decode` also
    adds the output of `decode`, avoiding a second Python worker per task.

    Null and empty texts produce no tokens, and long texts are encoded in full. Rows are encoded
    independently, so duplicates are preserved and empty input produces empty output. Other columns
    pass through unless an output column overwrites them.
    """
    corpus = Corpus(docs)
    tokenizer_bc = broadcast_object(docs.sparkSession, tokenizer)

    def encode_batch(column: pa.Array) -> dict:
        texts = TextArray.of(column)
        encoding = tokenizer_bc.value.encode(texts)
        offsets = encoding.before(texts.bounds)
        if packed:
            ids = TextArray(encoding.ids.tobytes(), ID_BYTES * offsets).to_arrow()
        else:
            ids = to_list_array(encoding.ids, offsets)
        decoded = (
            tokenizer_bc.value.decode(encoding.ids, offsets) if and_decode else None
        )
        return {"token_ids": ids, "n_tokens": np.diff(offsets), "decoded": decoded}

    output_types = {
        "token_ids": "binary" if packed else "array<int>",
        "n_tokens": "long",
    }
    output_types |= {"decoded": "string"} if and_decode else {}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
    encoded_df = apply_kernel(corpus.rows, encode_batch, schema, corpus.text(text_col))
    return corpus.restore(encoded_df, *output_types)


def decode(
    df: DataFrame, tokenizer: Tokenizer, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed or array token ids into a `decoded` column, keeping special tokens.

    Null and empty sequences decode to an empty string. Null ids, unknown ids and the bytes of a
    truncated id are skipped, and invalid UTF-8 becomes U+FFFD. Long sequences, duplicate rows,
    empty input and other columns are handled as in `encode`.
    """
    corpus = Corpus(df)
    tokenizer_bc = broadcast_object(df.sparkSession, tokenizer)
    col_name = corpus.name(ids_col)
    packed = dict(corpus.rows.dtypes)[col_name] == "binary"

    def decode_batch(column: pa.Array) -> dict:
        if packed:
            texts = TextArray.of(column)
            ids = np.frombuffer(texts.raw, "<i4")
            offsets = texts.bounds // ID_BYTES
        else:
            ids = column.flatten().fill_null(-1).to_numpy()
            offsets = sizes_to_offsets(
                pc.list_value_length(column).fill_null(0).to_numpy()
            )
        return {"decoded": tokenizer_bc.value.decode(ids, offsets)}

    trim_sql = f"substring({col_name}, 1, length({col_name}) - length({col_name}) % {ID_BYTES})"
    ids = F.expr(trim_sql if packed else col_name)
    return corpus.restore(
        apply_kernel(corpus.rows, decode_batch, "decoded string", ids), "decoded"
    )
