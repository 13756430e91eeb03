import random

from tallyspark.llm.line_dedup import SHORTEST, remove_repeated_lines
from tests.llm.rows import ODD_TEXTS, documents, same_rows, with_clashes


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(texts):
    seen, out = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip():
                kept.append(line)
                continue
            if not any(line == x or min(len(line), len(x)) >= SHORTEST and one_edit(line, x) for x in seen):
                kept.append(line)
            seen.append(line)
        left = "\n".join(kept)
        out.append(text if text is None or left == text else left if left.strip() else "")
    return out


def test_equals_comparing_all_lines(spark):
    pick = random.Random(3)
    letters = "abcdefgh "
    bases = ["".join(pick.choice(letters) for _ in range(n)) for n in [*range(19, 42), 63, 64]]

    def changed(line):
        i, kind = pick.randrange(len(line)), pick.randrange(4)
        return [line, line[:i] + "X" + line[i + 1:], line[:i] + line[i + 1:], line[:i] + "Y" + line[i:]][kind]

    texts = ["\n".join(changed(pick.choice(bases)) for _ in range(4)) for _ in range(60)] + ODD_TEXTS[:7]
    docs = documents(spark, texts)
    same_rows(remove_repeated_lines(docs).select("doc_id", "text").collect(), list(enumerate(expected(texts), 1)))


def test_crowds_of_form_letters(spark):
    # One place differs, by up to two characters: near copies and others in one crowd.
    texts = [f"Dear customer {i % 90:02d}, your order has been sent." for i in range(0, 180, 3)]
    texts += [f"Dear customer {i}, your order has been sent." for i in range(0, 300, 7)]
    docs = documents(spark, texts)
    same_rows(remove_repeated_lines(docs).select("doc_id", "text").collect(), list(enumerate(expected(texts), 1)))


def test_short_lines_of_a_copy_go_too(spark):
    text = "Heading\n\nA line that is long enough for near copies.\nYes."
    docs = documents(spark, [text, text, "Yes.\n\nYet."])
    same_rows(remove_repeated_lines(docs).select("doc_id", "text").collect(), [(1, text), (2, ""), (3, "\nYet.")])


def test_odd_rows_and_columns(spark):
    line = "a line that is long enough to count"
    docs = with_clashes(documents(spark, [line, line, None, "", line + "\nshort"], ids=[None, 5, 2, 3, 4]))
    found = remove_repeated_lines(docs)
    assert found.columns == docs.columns
    same_rows(found.select("doc_id", "text", "n_chars").collect(),
              [(None, "", 0), (5, "", 0), (2, None, None), (3, "", 0), (4, line + "\nshort", 41)])
    assert remove_repeated_lines(docs.where("false")).count() == 0
