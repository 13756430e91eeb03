import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tallyspark.llm.tokenizer_alignment import align, vocabularies, weigh_links
from tests.llm.rows import ODD_TEXTS, documents, prose, same_rows, with_clashes

# Odd spellings made up for this test.
TEXTS = ["It's the end, isn't it?  12,345", " leads\twith space\r\n", "<|endoftext|> <s> </s> <unk> <0x41>", "naïve 🙂👨‍👩‍👧 日本語です",
         "a▁b", "nul \x00 here", "ﬁ é é x y z", "   ", "x" * 3000, "ab " * 2000, prose(3, 500)]


def byte_letters():
    """The letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_letters()

    def piece(i):
        name = two.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if two.is_byte(i) else name.replace("▁", " ").encode()

    docs = []
    for text in texts:
        a = [(i, bytes(letters[x] for x in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, piece(i)) for i in two.encode(text)] if text else []
        if not text or {b"".join(x for _, x in a), b"".join(x for _, x in b)} != {(" " + text).encode()}:
            a, b = [], []
        ends = [{}, {}]
        for side, tokens in enumerate((a, b)):
            at = 0
            for i, x in tokens:
                at += len(x)
                ends[side][at] = i
        groups, links, before = [], [], 0
        for at in sorted(ends[0].keys() & ends[1].keys()):
            groups.append("|".join(",".join(str(i) for end, i in side.items() if before < end <= at) for side in ends))
            links.append((ends[0][at], ends[1][at]))
            before = at
        docs.append((len(a), len(b), groups, links))
    times = Counter(link for doc in docs for link in doc[3])
    most = {}
    for (_, b), n in times.items():
        most[b] = max(n, most.get(b, 0))
    return [(k, a, b, len(groups), ";".join(groups), len(links), sum(times[x] == most[x[1]] for x in links), sum(times[x] for x in links))
            for k, (a, b, groups, links) in enumerate(docs, 1)]


def test_equals_comparing_all_token_ends(spark):
    texts = [*TEXTS, *ODD_TEXTS, TEXTS[0], *(prose(i, 40, 60) for i in range(20))]
    docs = with_clashes(documents(spark, texts))
    found = weigh_links(align(docs, *vocabularies()))
    rows = expected(texts)
    assert sum(r[1] == 0 for r in rows) == 3  # null, empty, and a text that the piece side changes
    same_rows(found.collect(), rows)
    assert weigh_links(align(docs.where("false"), *vocabularies())).count() == 0
