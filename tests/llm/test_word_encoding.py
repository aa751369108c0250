"""Word-by-word encoding against whole texts, on words made up for the test."""

import os

from pricelens.llm import word_encoding

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encoded_together_have_the_ids_of_whole_texts(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(word_encoding, "WORDS_AT_ONCE", 3)
    monkeypatch.setattr(word_encoding, "REMEMBERED_WORDS", 4)
    encoder, whole = word_encoding.TextEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    texts = ["one Two three four", "five \x01 six x\x01y seven", "", None, "\x01", "<|endoftext|> eight'll e\u0301 \u0301nine", "one ten"]
    passed = []
    packed = encoder._packed
    monkeypatch.setattr(encoder, "_packed", lambda lot: passed.extend(lot) or packed(lot))
    for text in texts:
        [ids] = encoder.encode([text])
        assert memoryview(ids).cast("I").tolist() == whole.encode(text or "", add_special_tokens=False).ids
    assert max(len(lot.split()) for lot in passed) > 1
