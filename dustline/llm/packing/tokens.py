"""Tokenize documents and instructions into training examples.

Each example has ``ids``, a binary value of little-endian uint32 token ids, and ``prompt_tokens``, the
number of leading tokens excluded from the loss.
"""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

from dustline.llm.frames import with_text_metrics, text_or_empty
from dustline.llm.ragged import Ragged
from dustline.llm.words import NOT_SPACE, Words, byte_class_mask

TOKENIZED_SCHEMA = "ids binary, prompt_tokens long"
ID = np.dtype("<u4")
BYTES_PER_BATCH = 2**22
WORDS_PER_BATCH = 1024
CACHE_BYTES = 2**26


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``name`` in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def tokenize_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize the full ``text`` into ``ids`` and append ``end_id``.

    All tokens contribute to the loss. Null text is treated as empty.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        Encoder.from_file(tokenizer_path)
    )

    def encode(texts: pa.Array) -> tuple:
        return encoder.value.encode(texts).to_binary(), np.zeros(len(texts), np.int64)

    examples = with_text_metrics(
        documents,
        encode,
        TOKENIZED_SCHEMA,
        text_or_empty(),
        chunk_bytes=BYTES_PER_BATCH,
    )
    return _append_end_token(examples, end_id)


def tokenize_instructions(
    instructions: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize ``prompt`` followed by ``response`` into ``ids`` and append ``end_id``.

    Prompt tokens are excluded from the loss. Null text is treated as empty.
    """
    encoder = instructions.sparkSession.sparkContext.broadcast(
        Encoder.from_file(tokenizer_path)
    )

    def encode(responses: pa.Array, prompts: pa.Array) -> tuple:
        prompt_ids = encoder.value.encode(prompts)
        response_ids = encoder.value.encode(responses)
        return (
            pc.binary_join_element_wise(
                prompt_ids.to_binary(), response_ids.to_binary(), b""
            ),
            prompt_ids.lengths,
        )

    texts = text_or_empty("response"), text_or_empty("prompt")
    examples = with_text_metrics(
        instructions, encode, TOKENIZED_SCHEMA, *texts, chunk_bytes=BYTES_PER_BATCH
    )
    return _append_end_token(examples, end_id)


def _append_end_token(examples: DataFrame, end_id: int) -> DataFrame:
    return examples.withColumn(
        "ids", concat("ids", lit(np.array(end_id, ID).tobytes()))
    )


class Encoder:
    """Tokenizer wrapper that is serialized as its JSON definition and loaded lazily.

    Vocabularies with an end-of-word suffix never merge tokens across words, so each distinct word is encoded once
    and cached until the cache exceeds ``CACHE_BYTES``. With other vocabularies, each text is encoded in full.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.has_word_ends = bool(
            json.loads(definition)["model"].get("end_of_word_suffix")
        )
        self._forget()

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        return cls(Path(path).read_text(encoding="utf-8"))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Ragged:
        if not self.has_word_ends:
            ids = [
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in _decode_texts(texts)
            ]
            return Ragged.of_lengths(
                np.fromiter(chain.from_iterable(ids), ID),
                np.fromiter(map(len, ids), np.int64),
            )
        words = Words.split(Ragged.from_binary(texts))
        word_bytes = words.data[byte_class_mask(words.data, NOT_SPACE)]
        dict_encoded = (
            Ragged.of_lengths(word_bytes, words.stops - words.starts)
            .to_binary()
            .dictionary_encode()
        )
        ids = Ragged.from_binary(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices), ID
        )
        # Arrow's memory pool would otherwise retain the buffers freed each time the cache grows.
        pa.default_memory_pool().release_unused()
        return Ragged(ids.values, ids.bounds[words.bounds])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        batches = [
            words.take(misses[i : i + WORDS_PER_BATCH])
            for i in range(0, len(misses), WORDS_PER_BATCH)
        ]
        self._words, self._ids = (
            pa.concat_arrays([self._words, *batches]),
            pa.concat_arrays([self._ids, *map(self._encode_words, batches)]),
        )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self.tokenizer.encode(
            _decode_texts(words), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return Ragged.of_lengths(np.array(encoding.ids, ID), lengths).to_binary()

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.binary())


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).fill_null(b"").to_numpy(False)
    ]
