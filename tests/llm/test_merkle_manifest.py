"""Every row's proof leads to the root that plain level-by-level digesting gives."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from rentlake.llm.merkle_manifest import digest_of, merkle_manifest, root_from


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0]


def test_roots_and_proofs(spark):
    sizes = {"en": 4100, "de": 9, None: 1, "": 8, "é": 65, "fr": 4096}
    rows = [(1000 * k + i, lang, f"text {i}\n" if i else None) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(1, "en", "text 1\n"), (None, "de", "no id"), (3, "en", "same id, other text")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns({"row": F.lit("another meaning"), "proof": F.lit(0)})
    leaves = docs.drop("proof").withColumn("leaf", digest_of("doc_id", "lang", "text")).repartition(5)
    proved = merkle_manifest(leaves, "leaf", "lang", "doc_id")
    found = proved.withColumn("folded", root_from("leaf", "proof")).withColumn("other", root_from(F.sha2("leaf", 256), "proof")).collect()
    assert len(found) == len(rows)

    subroots = {}
    for lang in sizes:
        own = [(i is not None, i or 0, leaf(i, la, text)) for i, la, text in rows if la == lang]
        subroots[lang] = root([d for *_, d in sorted(own)])
    expected = root([subroots[lang] for lang in sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))])
    for row in found:
        assert row.leaf == leaf(row.doc_id, row.lang, row.text)
        assert row.subroot == subroots[row.lang]
        assert row.root == row.folded == expected != row.other


def test_one_row_and_none(spark):
    one = spark.range(1).select("id", F.lit("x").alias("lang"), digest_of("id").alias("leaf"))
    row = merkle_manifest(one, "leaf", "lang", "id").first()
    assert (row.proof, row.subroot, row.root) == ([], row.leaf, row.leaf)
    assert merkle_manifest(one.where("id > 0"), "leaf", "lang", "id").count() == 0
