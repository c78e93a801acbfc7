"""Run pretrained tokenizers in Spark tasks, with a per-worker cache that is reused across a job's tasks."""

import json
import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemill.functions.matrices import ArrowColumn, to_numpy
from tidemill.llm.arrays import byte_view, from_bytes, lengths_to_offsets, to_lists
from tidemill.llm.documents import text_or_empty
from tidemill.llm.pretokens import (
    ByteLevelSplitter,
    SlotTable,
    encode_keys,
    whole_texts,
)

CACHE_SLOTS = 1 << 20
CACHED_IDS = 11

_ENCODE_BATCH_SIZE = 64
_JOIN_BATCH_SIZE = 256


def default_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encodable_text() -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain = (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
    )
    return pre_tokenizer.get("type") == "ByteLevel" and is_plain


class Encoder:
    """Wraps a ``tokenizers`` (.json) or ``sentencepiece`` (.model) model, without special tokens, padding or truncation.

    Token ids always match the underlying library's. Plain byte-level BPE encodes each pre-token independently,
    so its results can be cached; other tokenizers use context across whitespace and receive whole texts.
    """

    def __init__(self, definition: bytes, suffix: str, cache_slots: int = CACHE_SLOTS):
        self.cut, self._token_bytes = whole_texts, None
        if suffix == ".model":
            processor = SentencePieceProcessor(model_proto=definition)
            self._library = lambda texts: processor.encode(texts, num_threads=1)
            vocab_size = len(processor)
        elif suffix == ".json":
            tokenizer = Tokenizer.from_buffer(definition)
            config = json.loads(definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._library = lambda texts: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            vocabulary = tokenizer.get_vocab()
            vocab_size = max(vocabulary.values()) + 1
            if _is_plain_byte_level(config):
                self.cut = ByteLevelSplitter(
                    [token["content"] for token in config.get("added_tokens", [])]
                )
                # A byte-level vocabulary represents each byte as one character.
                self._token_bytes = np.bincount(
                    list(vocabulary.values()), list(map(len, vocabulary))
                ).astype(np.int32)
        else:
            raise ValueError(
                f"a tokenizer file ends in .json or .model, not in {suffix!r}"
            )
        self.id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        # Each cache row stores the token count followed by the token ids.
        self._cache = SlotTable.empty((cache_slots, 1 + CACHED_IDS), self.id_type)

    def _ask_library(self, pretokens: pa.Array) -> pa.ListArray:
        texts = to_numpy(pretokens.cast(pa.large_string()))
        ids = chain.from_iterable(
            self._library(list(batch)) for batch in batched(texts, _ENCODE_BATCH_SIZE)
        )
        return pa.array(list(ids), pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _encode_missed(self, pretokens: pa.Array) -> pa.ListArray:
        """Encode cache misses, concatenating pre-tokens at guaranteed split points to reduce per-text overhead."""
        if self._token_bytes is None:
            return self._ask_library(pretokens)
        data, offsets = byte_view(pretokens)
        is_text_boundary = ~self.cut.sure_cuts(data)[offsets]
        is_text_boundary[::_JOIN_BATCH_SIZE] = True
        ids = self._ask_library(from_bytes(data, offsets[is_text_boundary])).flatten()
        token_offsets = lengths_to_offsets(self._token_bytes[to_numpy(ids)])
        if token_offsets[-1] != len(data):
            # A token (e.g. an added token) covers more bytes than it has characters, so ids cannot be split by length.
            return self._ask_library(pretokens)
        return to_lists(ids, np.diff(np.searchsorted(token_offsets, offsets)))

    def _remember(self, keys: np.ndarray, ids: pa.ListArray) -> None:
        counts = to_numpy(ids.value_lengths())
        is_cacheable = counts <= CACHED_IDS
        rows = np.zeros((is_cacheable.sum(), 1 + CACHED_IDS), self.id_type)
        rows[:, 0] = counts[is_cacheable]
        rows[:, 1:][np.arange(CACHED_IDS) < rows[:, :1]] = to_numpy(
            ids.filter(is_cacheable).flatten()
        )
        self._cache.put(keys[is_cacheable], rows)

    def encode_pretokens(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token, falling back to the tokenizer on a cache miss."""
        short_indices, keys = encode_keys(pretokens)
        slots, is_hit = self._cache.find(keys)
        rows = self._cache.values.take(slots[is_hit], axis=0)
        cached = to_lists(
            rows[:, 1:][np.arange(CACHED_IDS, dtype=self.id_type) < rows[:, :1]],
            rows[:, 0],
        )
        misses = np.delete(np.arange(len(pretokens)), short_indices[is_hit])
        inverse_order = np.empty(len(pretokens), np.int64)
        inverse_order[np.concatenate([short_indices[is_hit], misses])] = np.arange(
            len(pretokens)
        )
        ids = pa.concat_arrays(
            [cached, self._encode_missed(pretokens.take(misses))]
        ).take(inverse_order)
        self._remember(keys[~is_hit], ids.take(short_indices[~is_hit]))
        return ids

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into a flat array of token ids and the offsets that delimit each text."""
        pretokens, pretoken_indices, offsets = self.cut(texts)
        ids = self.encode_pretokens(pretokens).take(pretoken_indices)
        return to_numpy(ids.flatten()), to_numpy(ids.offsets)[offsets].astype(np.int64)


class BroadcastTokenizer:
    """A vocabulary file read on the driver and broadcast to executors. Its size does not depend on the corpus."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = Path(path or default_tokenizer_path())
        self._shared = spark.sparkContext.broadcast(
            {"definition": file.read_bytes(), "suffix": file.suffix}
        )

    def encoder(self) -> Encoder:
        """Return this process's encoder, cached on the broadcast value so that it outlives a task but not the job."""
        state = self._shared.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"], state["suffix"])
        return state["encoder"]
