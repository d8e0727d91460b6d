"""Text encoding with a ``tokenizers`` file that is read once on the driver and sent to the executors."""

import itertools
import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from blotter.llm.arrays import to_list_array, lengths_to_offsets
from blotter.llm.words import WordCache

_TEXTS_PER_CALL = 2048

# The two preprocessing configurations known never to depend on context across a ``pretokenize`` boundary.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_STEPS = {"normalizer": None, "pre_tokenizer": _BYTE_LEVEL}
_LOWER_CASE_WORD_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
}


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory) / name)


class TextEncoder:
    """Encodes texts without truncation, padding or extra tokens. Special tokens in the text map to their ids.

    If the tokenizer supports per-word encoding, each distinct word is encoded once and cached.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        preprocessing = {name: config[name] for name in _BYTE_LEVEL_STEPS}
        is_cacheable = not config["model"].get("dropout") and all(
            map(_is_unsplittable, config["added_tokens"])
        )
        self.special_strings = [token["content"] for token in config["added_tokens"]]
        self.is_byte_level_bpe = (
            is_cacheable
            and preprocessing == _BYTE_LEVEL_STEPS
            and config["model"]["type"] == "BPE"
        )
        self._works_by_word = is_cacheable and preprocessing in (
            _BYTE_LEVEL_STEPS,
            _LOWER_CASE_WORD_STEPS,
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("library", "_memo")
        }

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying ``tokenizers.Tokenizer``, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each text."""
        return (
            self._memo(texts, self._encode_each)
            if self._works_by_word
            else self._encode_each(texts.to_pylist())
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache()

    def _encode_each(self, texts: list[str]) -> pa.LargeListArray:
        ids, lengths = [], []
        for batch in itertools.batched(texts, _TEXTS_PER_CALL):
            for encoding in self.library.encode_batch_fast(
                list(batch), add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return to_list_array(np.array(ids, np.int32), lengths_to_offsets(lengths))


def _is_unsplittable(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[option] for option in ("single_word", "lstrip", "rstrip")
    )
    return not is_context_sensitive and not re.search(r"[\s.,]", added_token["content"])
