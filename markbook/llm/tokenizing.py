"""Document encoding with a tokenizer broadcast to the executors."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from markbook.llm.documents import text_or_empty
from markbook.llm.kernels.batches import to_binary_array
from markbook.llm.kernels.encoder import CachingEncoder

# Storage dtype for the ``token_ids`` columns that operators return.
TOKEN_TYPE = np.dtype("<u4")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def encodable_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


class DocumentEncoder:
    """Encodes whole documents, appending ``end_id`` to each and adding no other special tokens.

    The file uses the ``tokenizers`` library format and is only needed on the driver; the vocabulary
    is a few megabytes and is broadcast. With ``literal_specials``, special token strings in the
    input are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        literal_specials: bool = False,
    ) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        max_token_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self.id_type = np.dtype("<u2") if max_token_id < 1 << 16 else TOKEN_TYPE
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast(
            {"arguments": (tokenizer_json, literal_specials)}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of packed `id_type` token IDs. Runs on executors."""
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(*state["arguments"])
        ids, offsets = state["encoder"].encode(texts)
        terminated_ids = np.insert(ids.astype(self.id_type), offsets[1:], self._end_id)
        return to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))
