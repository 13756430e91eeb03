import re
import textwrap

from tallyspark.llm.licenses import known_licenses, license_texts, scan_licenses
from tests.llm.rows import ODD_TEXTS, documents, with_clashes

MIT = "Copyright (c) 2021 A. Person\n\nReleased under the MIT License."


def test_equivalent_wordings_are_found(spark):
    texts = [MIT, "Some prose.\nLICENSED UNDER  the Apache Licence, v2.0\nMore prose.", "This work is licensed under Creative Commons BY 4.0.",
             "Available under the MIT license!", "I wrote about the MIT License once.", "licensed under CC-BY-NC 4.0\nReleased under CC0 1.0."]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts), known_licenses(spark)).collect()}
    assert [rows[i].licenses for i in range(1, 7)] == [
        ["MIT"], ["Apache-2.0"], ["CC-BY-4.0"], ["MIT"], [], ["CC-BY-NC-4.0", "CC0-1.0"]]
    assert [rows[i].is_license for i in range(1, 7)] == [True, False, True, True, False, False]
    assert rows[6].n_statements == 2


def test_whole_licence_texts(spark):
    body = "Permission is granted to anyone to use this software, " * 50 + "\nprovided that this notice stays."
    known = known_licenses(spark, [("Own-1.0", body)])
    found = scan_licenses(documents(spark, ["Copyright 1999 X\n" + body.upper(), body + " Not quite."]), known)
    assert sorted((r.doc_id, r.licenses, r.is_license) for r in found.collect()) == [(1, ["Own-1.0"], True), (2, [], False)]


def test_full_texts_and_headers_are_known(spark):
    texts = license_texts()
    assert {"MIT", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0"} <= {name for name, text in texts if text.count("\n") > 10}
    # Each text as it is, and wrapped anew inside a longer document.
    wrapped = ["\n\n".join(textwrap.fill(" ".join(p.split()), 66) for p in re.split(r"\n[^\w]*\n", text)) for _, text in texts]
    docs = documents(spark, [text for _, text in texts] + [f"My program\n\n{text}\n\nHow to use it." for text in wrapped])
    rows = {r.doc_id: r for r in scan_licenses(docs, known_licenses(spark)).collect()}
    assert [name for i, (name, _) in enumerate(texts, 1) if not (rows[i].is_license and name in rows[i].licenses)] == []
    assert {tuple(rows[i].licenses) for i, (name, _) in enumerate(texts, 1) if name.startswith("BSD")} == {("BSD-2-Clause",), ("BSD-3-Clause",)}
    assert [name for i, (name, _) in enumerate(texts, len(texts) + 1) if name not in rows[i].licenses or rows[i].is_license] == []


def test_notices_in_longer_documents(spark):
    header = "# Copyright 2020 A. Person\n#\n# Licensed under the Apache\n# License, Version 2.0.\n#\n\nimport os"
    mit = dict(license_texts())["MIT"]
    docs = documents(spark, [header, "The MIT License (MIT)\n\nCopyright (c) 2020 B\n\n" + mit, mit.split("\n\n")[0] + "\n\nNot the rest."])
    found = scan_licenses(docs, known_licenses(spark)).collect()
    assert sorted((r.doc_id, r.licenses, r.is_license) for r in found) == [(1, ["Apache-2.0"], False), (2, ["MIT"], True), (3, [], False)]


def test_odd_rows(spark):
    docs = with_clashes(documents(spark, [*ODD_TEXTS, MIT, MIT], ids=[None, *range(1, len(ODD_TEXTS)), 50, 50]))
    found = scan_licenses(docs, known_licenses(spark)).collect()
    assert len(found) == len(ODD_TEXTS) + 2
    assert sum(r.licenses == ["MIT"] for r in found) == 2
    assert scan_licenses(docs.where("false"), known_licenses(spark)).count() == 0
