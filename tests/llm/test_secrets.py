"""Secret findings and the forest on made-up findings and keys."""

import hashlib

from tickerlake.llm.secret_findings import confirmed_secrets, find_keys, train_forest


def _hex(i: int) -> str:
    return hashlib.sha256(str(i).encode()).hexdigest()[:40]


def test_forest_tells_tokens_from_checksums(spark):
    rows = [(_hex(i), "token =", "src", True) if i % 2 else (_hex(i), "commit", "src", False) for i in range(400)]
    forest = train_forest(spark.createDataFrame(rows, "finding string, beside string, path string, is_secret boolean"))
    docs = spark.createDataFrame(
        [(1, f"my token = {_hex(1001)} here", "src"), (2, f"see commit {_hex(1002)} for", "src"), (3, None, None), (4, "", "src"),
         (5, "averyveryverylongwordwithoutdigits", "src")], "doc_id long, text string, source string")
    found = {row["doc_id"]: row["is_secret"] for row in confirmed_secrets(docs, forest).collect()}
    assert found == {1: True, 2: False}
    assert find_keys(docs.limit(0)).count() == 0


def test_assigned_values_of_any_length_are_findings(spark):
    # Made-up passwords and tokens.
    texts = ['set password = "Tr0ub4dor3", then go', "api_token: qwhgtzuioplkjhgfdsayxcvb", 'db.passwd="a b"', f"key={_hex(1)}!x and {_hex(2)}",
             "the secret of a password is its length", "password =", "secret:\n\nxyz", "Passwort = no", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = sorted((r.doc_id, r.finding) for r in find_keys(docs).collect())
    assert found == sorted([(0, "Tr0ub4dor3"), (1, "qwhgtzuioplkjhgfdsayxcvb"), (2, "a"), (3, _hex(2)), (3, f"{_hex(1)}!x"), (6, "xyz")])
    beside = {r.doc_id: r.beside for r in find_keys(docs).collect()}
    assert "password" in beside[0] and "tr0ub4dor3" not in beside[0] and "passwd" in beside[2]


def test_columns_of_the_caller_survive(spark):
    rows = [(_hex(i), "token =", "src", i % 2 == 0) for i in range(20)]
    forest = train_forest(spark.createDataFrame(rows, "finding string, beside string, path string, is_secret boolean"))
    docs = spark.createDataFrame([(1, f"token = {_hex(5)}", None, "mine", 7, "old")],
                                 "doc_id int, text string, source string, features string, digits int, is_secret string")
    row = confirmed_secrets(docs, forest).first()
    assert (row.features, row.digits, row.finding) == ("mine", 7, _hex(5)) and isinstance(row.is_secret, bool)
