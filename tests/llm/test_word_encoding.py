"""Encoding distinct words: many go to the tokenizer at once, and each keeps its own ids."""

import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from rentwise.llm.bpe import encode_words


class Counted:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode(self, text, **options):
        return self.tokenizer.encode(text, **options)

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_words_are_encoded_many_at_a_time_and_keep_their_own_ids():
    pieces = {piece: i for i, piece in enumerate(["\x01", "a", "b", "ab", "."])}
    tokenizer = Tokenizer(models.BPE(pieces, [("a", "b")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    plain = ["ab" * (i % 7) + "." * (i // 7 + 1) for i in range(200)]
    counted = Counted(tokenizer)
    assert encode_words(counted, pa.array(plain)).to_pylist() == [tokenizer.encode(w).ids for w in plain]
    assert counted.texts <= len(plain) / 10
    # Control characters made up for the test: words that hold the mark put between words.
    marked = ["a\x01", "\x01", "b", "\x01\x01a", "ab."]
    assert encode_words(tokenizer, pa.array(marked)).to_pylist() == [tokenizer.encode(w).ids for w in marked]
    assert encode_words(tokenizer, pa.array([], pa.string())).to_pylist() == []
