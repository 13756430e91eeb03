import os

from tokenizers import Tokenizer

from tallyspark.llm.bpe import VOCABULARY, decode, encode, encode_and_decode, vocabulary
from tests.llm.rows import ODD_TEXTS, documents, prose, with_clashes

# Odd spellings made up for this test.
TEXTS = ["It's THE end, isn't it? 12,345 <b>x</b>", "a<|endoftext|>b <|startoftext|> c", "é ́x ẛ̣ İI ΣΑΣ", "a b c​d\x1ce\x85f",
         "naïve 🙂🙂 👨‍👩‍👧 日本語です", "x" * 5000, "...!!! ---\n\n\t 's 'll", "﻿\x00\x01 z", prose(4, 2000)]


def test_same_ids_and_text_as_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = [*TEXTS, *ODD_TEXTS]
    docs = with_clashes(documents(spark, texts))
    found = decode(encode(docs, vocabulary()), vocabulary())
    assert found.columns == [*docs.columns, "token_ids", "decoded"]
    for r in found.collect():
        ids = tokenizer.encode(texts[r.doc_id - 1] or "", add_special_tokens=False).ids
        assert (r.doc_id, r.token_ids) == (r.doc_id, ids)
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert encode_and_decode(docs, vocabulary()).orderBy("doc_id").collect() == found.orderBy("doc_id").collect()
    assert encode(docs.where("false"), vocabulary()).count() == 0
