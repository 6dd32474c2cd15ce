"""Byte-level BPE vocabularies, loaded on the driver and shipped to executors with each task."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers


@dataclass(frozen=True)
class Vocabulary:
    """A JSON definition for the tokenizers library, and the raw bytes of each token by id."""

    definition: str
    token_bytes: pa.Array


def bytes_to_unicode() -> list[str]:
    """Return the Unicode character that represents each byte in a vocabulary.

    Visible Latin-1 characters map to themselves. Other bytes map to U+0100 onwards.
    """
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load a tokenizers ``.json`` definition or a ``.tiktoken`` rank file.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``. Texts are pre-tokenized with
    the standard byte-level pattern of contractions, letters, digits, symbols and whitespace; a
    definition with a different pre-tokenizer or any normalizer is rejected. A definition's special
    tokens are matched where they appear literally in the text, as in the tokenizers library. Rank
    files have no special tokens.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    content = path.read_text(encoding="utf-8")
    if path.suffix == ".tiktoken":
        entries = map(str.split, content.splitlines())
        return from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )
    return _from_tokenizer(Tokenizer.from_str(content))


def from_ranks(ranks: dict[bytes, int]) -> Vocabulary:
    """Build a vocabulary that always merges the adjacent pair forming the lowest-rank token.

    Every split of a token into two known tokens becomes a merge rule, in rank order.
    """
    byte_to_char = bytes_to_unicode()
    token_strings = {
        token: "".join(byte_to_char[byte] for byte in token) for token in ranks
    }
    merges = [
        (token_strings[token[:split]], token_strings[token[split:]])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    token_to_id = {token_strings[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return _from_tokenizer(tokenizer)


def _from_tokenizer(tokenizer: Tokenizer) -> Vocabulary:
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = tokenizer.to_str()
    config = json.loads(definition)
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    uses_standard_split = (
        expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
    )
    if config["normalizer"] or not uses_standard_split:
        raise ValueError(
            "not a byte-level vocabulary with the usual split and no normaliser"
        )
    char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
    special_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    id_to_bytes = special_tokens | {
        token_id: bytes(char_to_byte[char] for char in token_string)
        for token_string, token_id in config["model"]["vocab"].items()
        if token_id not in special_tokens
    }
    token_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    return Vocabulary(definition, pa.array(token_bytes, pa.large_binary()))
