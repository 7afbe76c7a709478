"""Token ids of whole texts by a byte-level BPE vocabulary file of the ``tokenizers`` library.

The file's tokens become ranks for ``tiktoken``, which merges the same pairs in
the same order several times faster.  Texts that hold one of the file's special
tokens go through ``tokenizers`` itself, so ids always equal those it gives.
"""

from __future__ import annotations

import json
import os
import sys
from array import array
from collections.abc import Iterator
from types import ModuleType

import pyarrow as pa
from pyspark.sql import DataFrame

from autovalue.llm.byte_pairs import PATTERN

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2


def vocabulary_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default vocabulary in the folder ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible ones for themselves, then others in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_ranks(vocabulary: dict) -> dict[bytes, int]:
    """Bytes and ids of all tokens; ids must ascend in the order of the merges, as ranks do."""
    ids, merges = vocabulary["model"]["vocab"], vocabulary["model"]["merges"]
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids do not follow the order of its merges")
    special, code = {t["content"] for t in vocabulary["added_tokens"]}, byte_alphabet()
    return {bytes(map(code.__getitem__, token)): i for token, i in ids.items() if token not in special}


class TextEncoder:
    """Encode texts as little-endian unsigned 32-bit token ids."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        parsed = json.loads(vocabulary)
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.ids = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=token_ranks(parsed), special_tokens={}).encode_ordinary

    def whole(self, text: str) -> list[int]:
        """The ids that ``tokenizers`` gives."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text; a null text has none."""
        for text in texts:
            text = text or ""
            yield array("I", self.whole(text) if any(s in text for s in self.special) else self.ids(text)).tobytes()


def worker_encoder(vocabulary: str) -> TextEncoder:
    """The encoder that this Python worker keeps between tasks, made anew for another vocabulary."""
    kept = sys.modules.setdefault("text_encoder_of_worker", ModuleType("text_encoder_of_worker"))
    if getattr(kept, "vocabulary", None) != vocabulary:
        kept.vocabulary, kept.encoder = vocabulary, TextEncoder(vocabulary)
    return kept.encoder


def map_token_ids(df: DataFrame, text: str, vocabulary: str, make, schema: str) -> DataFrame:
    """Encode the text column in Arrow tasks and build output batches.

    ``make(batch, ids, state)`` gets a record batch, the id bytes of its rows
    and a dict that lives as long as the task, and returns a record batch of
    ``schema``.  The vocabulary file is read once on
    the Spark driver and sent with the task (about 1.5 MB).
    """
    from autovalue.llm.text_arrays import chunks

    with open(vocabulary_path(vocabulary), encoding="utf-8") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, state = worker_encoder(shared.value), {}
        for batch in chunks(batches, text):
            yield make(batch, list(encoder.encode(batch.column(text).to_pylist())), state)

    return df.mapInArrow(encode, schema)
